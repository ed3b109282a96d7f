"""CLI: `python -m tickerloom JOB DATA_DIR [options]`. A job's keyword-only parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tickerloom.functions.json_values import WRITE_OPTIONS
from tickerloom.jobs import Job, get_all_jobs
from tickerloom.models.saved import ModelError
from tickerloom.plans.full_ingest import StepsFailedError
from tickerloom.session import build_session
from tickerloom.sinks.mongodb import write_collection
from tickerloom.sinks.store import CSV_OPTIONS
from tickerloom.streaming.runner import StreamSchedule

log = logging.getLogger("tickerloom")

SCHEDULE_OPTIONS = {
    "interval": (
        float,
        "seconds between batches; without one, read what is there and end",
    ),
    "duration": (float, "stop after so many seconds"),
    "files_per_batch": (int, "read at most so many input files in one batch"),
}
FILE_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS, "json": WRITE_OPTIONS}
FORMATS = (*FILE_OPTIONS, "mongodb")
# Callers rely on the exit code, so failed steps must raise. They can also stop a stream, so no time limit is needed.
COMMAND_LINE_DEFAULTS = {"raise_on_failure": True, "duration": None}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    option_type = option.annotation
    if option_type is StreamSchedule:
        for name, (value_type, help_text) in SCHEDULE_OPTIONS.items():
            default = COMMAND_LINE_DEFAULTS.get(name, getattr(option.default, name))
            parser.add_argument(
                _to_cli_flag(name), type=value_type, default=default, help=help_text
            )
        return
    if isinstance(option_type, UnionType):
        (option_type,) = set(typing.get_args(option_type)) - {NoneType}

    if option_type is bool:
        argparse_kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(option_type) is Sequence:
        argparse_kwargs = {"type": typing.get_args(option_type)[0], "nargs": "+"}
    else:
        argparse_kwargs = {
            "type": date.fromisoformat if option_type is date else option_type
        }
    if option.default is option.empty:
        parser.add_argument(_to_cli_flag(option.name), required=True, **argparse_kwargs)
    else:
        default = COMMAND_LINE_DEFAULTS.get(option.name, option.default)
        parser.add_argument(
            _to_cli_flag(option.name),
            default=default,
            help="default: %(default)s",
            **argparse_kwargs,
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job. Defaults to the market-data jobs."""
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Market-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--save",
            metavar="TARGET",
            help="write the result to a new folder or DATABASE.COLLECTION",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=FORMATS, help="for --save"
        )
        subparser.add_argument(
            "--keys",
            nargs="+",
            default=(),
            help="the columns by which to upsert into MongoDB",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def _build_stoppable_schedule(arguments: argparse.Namespace) -> StreamSchedule:
    """Build the stream schedule and register SIGINT/SIGTERM handlers that stop it after the current micro-batch."""
    schedule = StreamSchedule(
        **{name: getattr(arguments, name) for name in SCHEDULE_OPTIONS}
    )
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: schedule.stop.set())
    return schedule


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if not arguments.save:
        result_df.show(truncate=40)
    elif arguments.format == "mongodb":
        database, _, collection = arguments.save.partition(".")
        write_collection(result_df, database, collection, arguments.keys)
    else:
        result_df.write.save(
            arguments.save, arguments.format, **FILE_OPTIONS[arguments.format]
        )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit code."""
    arguments = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(arguments.master)
    if "interval" in arguments:
        arguments.schedule = _build_stoppable_schedule(arguments)
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    try:
        _output_result(arguments.job(spark, arguments.data_dir, **options), arguments)
    except (AnalysisException, ModelError, StepsFailedError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
