"""Streaming jobs that deduplicate intraday quotes and aggregate them into OHLCV bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickerloom.functions.numbers import zero_if_null, parse_percent
from tickerloom.functions.times import (
    tumbling_window_index,
    tumbling_window_start,
    seconds_between,
)
from tickerloom.operators.selection import filter_by_tickers
from tickerloom.operators.ticks import TICK_COLUMNS, TICK_ORDER, is_real_tick
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey
from tickerloom.sources.market import MarketData
from tickerloom.streaming.runner import (
    AVAILABLE_NOW,
    StreamSchedule,
    run_stream,
    with_deduplication,
)

# A quote that takes longer than this to arrive is late.
MAX_DELAY_SECONDS = 600
BAR_SECONDS = 300

WINDOW_KEY = ("symbol", "window_start")
# Bars are updated incrementally, so each also stores its first and last tick and the count of excluded late ticks.
WINDOW_SCHEMA = """
    symbol string, window_start timestamp, open_price double, high_price double, low_price double, close_price double,
    volume bigint, ticks bigint, late_ticks bigint, period bigint,
    first_tick struct<quoted_at: timestamp, tick_id: bigint>, last_tick struct<quoted_at: timestamp, tick_id: bigint>"""


def read_quotes(data: MarketData, schedule: StreamSchedule) -> DataFrame:
    """Read the quote stream, adding the five-minute window index `period` and an `is_late` flag."""
    quotes_df = filter_by_tickers(
        data.stream("quote_ticks", files_per_batch=schedule.files_per_batch),
        data.tickers,
        "symbol",
    )
    is_late = seconds_between("quoted_at", "received_at") > MAX_DELAY_SECONDS
    return quotes_df.withColumns(
        {"period": tumbling_window_index("quoted_at", BAR_SECONDS), "is_late": is_late}
    )


def stream_quote_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
) -> DataFrame:
    """Write each streamed quote to `live_quotes` exactly once, regardless of how far apart duplicates arrive."""
    store = Store(spark, out_dir)
    quotes_df = read_quotes(MarketData(spark, data_dir, tickers), schedule).select(
        "tick_id",
        "symbol",
        "quoted_at",
        "price",
        parse_percent(col("change_percent")).alias("change_pct"),
        "volume",
        coalesce("simulated", lit(False)).alias("simulated"),
        "is_late",
        "period",
    )
    table = store.table(
        "live_quotes",
        ["tick_id"],
        quotes_df.schema,
        clustered_by="period",
        insert_only=True,
    )
    run_stream(quotes_df, with_deduplication(table), store, "live_quotes", schedule)
    return table.read().drop("period")


def _ticks_to_bars(ticks_df: DataFrame) -> DataFrame:
    """Convert each tick to a partial bar. A late tick contributes only to `late_ticks`."""

    def null_if_late(value: Column) -> Column:
        return when(~col("is_late"), value)

    return ticks_df.select(
        "symbol",
        tumbling_window_start("quoted_at", BAR_SECONDS).alias("window_start"),
        *(
            null_if_late(col("price")).alias(name)
            for name in ("open_price", "high_price", "low_price", "close_price")
        ),
        zero_if_null(null_if_late(col("volume"))).alias("volume"),
        (~col("is_late")).cast("bigint").alias("ticks"),
        col("is_late").cast("bigint").alias("late_ticks"),
        "period",
        *(
            null_if_late(struct(*TICK_ORDER)).alias(name)
            for name in ("first_tick", "last_tick")
        ),
    )


def _merge_partial_bars(partial_bars_df: DataFrame) -> DataFrame:
    return partial_bars_df.groupBy(*WINDOW_KEY, "period").agg(
        min_by("open_price", "first_tick").alias("open_price"),
        max_by("close_price", "last_tick").alias("close_price"),
        *(F.min(name).alias(name) for name in ("low_price", "first_tick")),
        *(F.max(name).alias(name) for name in ("high_price", "last_tick")),
        *(F.sum(name).alias(name) for name in ("volume", "ticks", "late_ticks")),
    )


def stream_quote_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain five-minute event-time bars in `quote_bars`. Late ticks are excluded and counted separately.

    Lateness depends only on each tick's own delay, so a replay in any order produces the same bars as the live run.
    """
    store = Store(spark, out_dir)
    bars_table = store.table(
        "quote_bars", WINDOW_KEY, WINDOW_SCHEMA, clustered_by="period"
    )
    ticks_df = (
        read_quotes(MarketData(spark, data_dir, tickers), schedule)
        .filter(is_real_tick())
        .select(*TICK_COLUMNS, "period", "is_late")
        .observe("lateness", count_if("is_late").alias("late_deliveries"))
    )

    def upsert_bars(new_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        partial_bars_df = _ticks_to_bars(new_df)
        bars_table.write(
            _merge_partial_bars(
                bars_table.lookup(partial_bars_df).unionByName(partial_bars_df)
            ),
            idempotency_key,
        )

    inbox_table = store.table(
        "inbox/quote_bars",
        ["tick_id"],
        ticks_df.schema,
        clustered_by="period",
        insert_only=True,
    )
    run_stream(
        ticks_df,
        with_deduplication(inbox_table, upsert_bars),
        store,
        "quote_bars",
        schedule,
    )
    return (
        bars_table.read()
        .filter("ticks > 0")
        .drop("late_ticks", "period", "first_tick", "last_tick")
    )
