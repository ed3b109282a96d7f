"""Incremental indicator refresh from the stream of daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, when

from tickerloom.functions.indicators import RSI_PERIOD
from tickerloom.functions.topics import resolve_topic
from tickerloom.functions.trailing import ticker_date_window
from tickerloom.operators.columns import BAR_KEY
from tickerloom.operators.indicators import with_daily_indicators
from tickerloom.operators.selection import filter_by_tickers
from tickerloom.runtime import cached
from tickerloom.sinks.messages import as_messages, publish
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey
from tickerloom.sources.market import MarketData, get_latest_valid_bars
from tickerloom.streaming.runner import AVAILABLE_NOW, StreamSchedule, run_stream
from tickerloom.streaming.series import SeriesTable

BAR_COLUMNS = (*BAR_KEY, "close_price", "bar_id")
INDICATOR_SCHEMA = """
    ticker string, trade_date date, close_price double, bar_id bigint, sma_10 double, ema_10 double,
    daily_return double, volatility_10 double, rsi_14 double"""


def recompute_indicators(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge incoming bars with recent stored rows, recompute indicators and flag new or corrected bars as `is_new`."""
    combined_df = stored_df.withColumn("stored_id", col("bar_id")).unionByName(
        incoming_df, allowMissingColumns=True
    )
    bars_df = combined_df.groupBy(*BAR_KEY).agg(
        max_by("close_price", "bar_id").alias("close_price"),
        F.max("bar_id").alias("bar_id"),
        F.max("ema_10").alias("average"),
        (~F.max("bar_id").eqNullSafe(F.max("stored_id"))).alias("is_new"),
    )
    use_stored_ema = (row_number().over(ticker_date_window()) == 1) & ~col("is_new")
    seeded_df = bars_df.withColumn(
        "average", when(use_stored_ema, col("average")).otherwise(col("close_price"))
    )
    return with_daily_indicators(seeded_df, ema_input="average")


def stream_indicator_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Refresh `live_indicators` as bars are stored, including late and corrected bars, and publish the changes.

    Each micro-batch recomputes a ticker from its earliest new or corrected date onward, with a 14-bar lookback. The
    refreshed rows are published to each ticker's indicators topic.
    """
    store = Store(spark, out_dir)
    table = SeriesTable(store, "live_indicators", INDICATOR_SCHEMA, RSI_PERIOD)
    bars_df = MarketData(spark, data_dir).stream(
        "daily_bars", files_per_batch=schedule.files_per_batch
    )

    def refresh_indicators(
        batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        with cached(get_latest_valid_bars(batch_df, ["close_price"])) as incoming_df:
            refreshed_df = table.write(
                recompute_indicators(table.around(incoming_df), incoming_df),
                idempotency_key,
            ).drop("bar_id")
        publish(
            store,
            "indicators",
            as_messages(refreshed_df, resolve_topic("indicators", "ticker"), "ticker"),
            brokers,
            idempotency_key,
        )

    run_stream(
        filter_by_tickers(bars_df, tickers).select(*BAR_COLUMNS),
        refresh_indicators,
        store,
        "live_indicators",
        schedule,
    )
    return table.rows.read().drop("bar_id", "context_from")
