"""Test the command-line interface and resolution of the shared scratch directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import to_sorted_tuples
from tickerloom import cli
from tickerloom.jobs import get_all_jobs
from tickerloom.runtime import get_shared_dir


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    monkeypatch.setattr(cli.signal, "signal", lambda *_: None)
    return lambda *args: cli.main(args)


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in get_all_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert (
            exc_info.value.code == 0 and "usage: tickerloom" in capsys.readouterr().out
        )


def test_save_option_writes_result(spark, run, odd_dir, out_dir):
    assert (
        run(
            "stream_bar_upsert",
            odd_dir,
            "--tickers",
            "other",
            "--save",
            out_dir,
            "--format",
            "csv",
        )
        == 0
    )
    assert to_sorted_tuples(
        spark.read.csv(out_dir, header=True), "ticker", "messages"
    ) == [("OTHER", "1")]


def test_failed_steps_return_nonzero_exit_code(run, odd_dir):
    skip_flags = ["--skip-news", "--skip-economic", "--skip-twitter", "--skip-reddit"]
    assert run("full_ingest_run", odd_dir, "--tickers", "WALK", *skip_flags) == 0
    assert run("full_ingest_run", odd_dir, "--tickers", "GONE", *skip_flags) == 1


def test_logs_error_for_missing_input_or_existing_output(run, odd_dir, out_dir, caplog):
    assert run("latest_bars", out_dir) == 1 and "Path does not exist" in caplog.text
    assert (
        run("latest_bars", odd_dir, "--save", odd_dir) == 1
        and "already exists" in caplog.text
    )


def make_stub_session(master: str, conf: dict):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))
