"""Scalability tests: physical plan shape, and load balance under skew (one key holding a third of the rows)."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tests.odd_market import message, make_tick
from tests.support import NOON, day, append_input_file, create_input_tables
from tickerloom.jobs import get_all_jobs
from tickerloom.operators.long_series import apply_window_in_blocks
from tickerloom.runtime import create_local_df
from tickerloom.sources import market
from tickerloom.sources.market import MarketData

JOBS = get_all_jobs()
UNSCALABLE_PLAN_PATTERN = (
    "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython"
)


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_rolling_stddev_is_computed_once(spark, odd_dir, plan_of):
    assert plan_of(JOBS["indicator_signals"](spark, odd_dir)).count("stddev_samp(") == 1


def test_text_input_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, odd_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(market, "TRIVIAL_BYTES", 0)
    assert "Exchange" in plan_of(MarketData(spark, odd_dir).price_files())
    monkeypatch.setattr(market, "ROW_GROUP_BYTES", 1)
    assert "Exchange" not in plan_of(MarketData(spark, odd_dir).price_files())


@pytest.mark.parametrize(
    "hot_tick",
    [
        pytest.param(lambda i: (-i, NOON + timedelta(seconds=i)), id="one symbol"),
        pytest.param(lambda i: (-i, NOON), id="one instant"),
        pytest.param(lambda i: (-1, NOON), id="copies of one tick"),
    ],
)
def test_window_partition_size_is_bounded_under_skew(spark, hot_tick):
    rows = [("HOT", *hot_tick(i)) for i in range(1, 3001)] + [
        (f"S{i % 60}", i, NOON) for i in range(6000)
    ]
    ticks_df = create_local_df(
        spark, rows, "symbol string, tick_id bigint, quoted_at timestamp"
    )

    def with_window_size(ordered_df, partition_cols, _):
        return ordered_df.withColumn(
            "size", expr(f"count(*) OVER (PARTITION BY {', '.join(partition_cols)})")
        )

    sized_df = apply_window_in_blocks(
        ticks_df,
        "symbol",
        ["quoted_at", "tick_id"],
        19,
        with_window_size,
        block_rows=200,
    )
    row_count, max_window_size = sized_df.agg(count("*"), F.max("size")).first()
    assert row_count == len(set(rows)) and max_window_size <= 219


def count_rows_read(spark, log_dir: Path, action) -> int:
    """Run an action with event logging enabled and return the number of rows its tasks read from files."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    counts = re.findall(
        r'"Input Metrics":\{"Bytes Read":\d+,"Records Read":(\d+)',
        (log_dir / "test").read_text(),
    )
    return sum(map(int, counts))


def make_feed_row(table: str, index: int) -> dict:
    """Build the row at the given index of an unbounded synthetic feed that cycles through 100 tickers."""
    ticker, step = f"T{index % 100}", index // 100
    if table == "daily_bars":
        return {
            "bar_id": index,
            "ticker": ticker,
            "trade_date": day(step),
            "close_price": 10.0 + index % 7,
        }
    if table == "quote_ticks":
        return make_tick(
            index,
            step * 60,
            10.0,
            90_000 if step % 25 == 0 else 100 + index % 7,
            symbol=ticker,
        )
    payload = {"date": str(day(step)), "close": 1} if index % 2 else {"price": 1}
    return message(f"stock_data_{ticker}", step, payload) | {
        "sent_at": NOON + timedelta(seconds=step * 30)
    }


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_indicator_refresh", "daily_bars"),
        ("stream_volume_alerts", "quote_ticks"),
        ("stream_quote_dedup", "quote_ticks"),
        ("stream_quote_bars", "quote_ticks"),
        ("stream_store_consumer", "stream_messages"),
    ],
)
def test_incremental_batch_reads_similar_row_count_with_10x_history(
    spark, tmp_path, name, table
):
    def measure_rows_read(history_rows: int) -> int:
        run_dir = tmp_path / str(history_rows)
        data_dir = create_input_tables(
            run_dir / "input",
            **{table: [make_feed_row(table, i) for i in range(history_rows)]},
        )
        JOBS[name](spark, data_dir, out_dir=str(run_dir / "output"))
        append_input_file(
            Path(data_dir),
            table,
            [
                make_feed_row(table, i)
                for i in range(history_rows - 50, history_rows + 100)
            ],
        )
        return count_rows_read(
            spark,
            run_dir / "events",
            lambda: JOBS[name](spark, data_dir, out_dir=str(run_dir / "output")),
        )

    assert 150 < measure_rows_read(120_000) < 2 * measure_rows_read(12_000)
