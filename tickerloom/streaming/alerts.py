"""Volume anomaly alerts for streamed quotes.

Each tick is scored against the preceding ticks in event time, so an out-of-order tick also changes the scores of the
ticks just after it. Each micro-batch therefore rescores the periods it touches, plus the neighboring periods within
the rolling window, and retracts alerts that no longer apply. Per-period tick counts determine which periods to include.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tickerloom.functions.numbers import exceeds
from tickerloom.operators.joins import union_all
from tickerloom.operators.selection import build_pushdown_filter
from tickerloom.operators.ticks import WINDOW_TICKS, is_real_tick, with_volume_z
from tickerloom.runtime import reliable_checkpoint
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey
from tickerloom.sources.market import MarketData
from tickerloom.streaming.quotes import read_quotes
from tickerloom.streaming.runner import (
    AVAILABLE_NOW,
    StreamSchedule,
    run_stream,
    with_deduplication,
)
from tickerloom.streaming.series import SeriesTable

PERIOD_KEY = ["symbol", "period"]
PERIOD_SCHEMA = "symbol string, period bigint, count bigint"
ALERT_SCHEMA = """
    tick_id bigint, symbol string, quoted_at timestamp, volume bigint, volume_z double, is_active boolean,
    period bigint"""


def select_periods_to_score(counts: DataFrame) -> DataFrame:
    """Return the periods needed for rescoring, with `is_affected` set where their own scores may have changed.

    `counts` holds the tick count per period, with `is_new` set for periods that received ticks in this batch.
    """
    lookback_ticks = WINDOW_TICKS - 1
    ascending_window = (
        Window.partitionBy("symbol")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    descending_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("period"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_tick = col("last_tick")
    first_tick = last_tick - col("count") + 1
    last_updated_tick = F.max(when(col("is_new"), last_tick)).over(ascending_window)
    next_affected_tick = F.min(when(col("is_affected"), first_tick)).over(
        descending_window
    )
    return (
        counts.withColumn("last_tick", F.sum("count").over(ascending_window))
        .withColumn("is_affected", first_tick - last_updated_tick <= lookback_ticks)
        .withColumn("is_needed", next_affected_tick - last_tick <= lookback_ticks)
        .filter("is_needed")
        .select(*PERIOD_KEY, "is_affected")
    )


def _score_ticks(ticks: DataFrame, periods: DataFrame, threshold: float) -> DataFrame:
    """Return the ticks in affected periods with their volume z-score and alert status."""
    is_active = coalesce(exceeds(F.abs("volume_z"), threshold), lit(False))
    return (
        with_volume_z(ticks.join(periods, PERIOD_KEY))
        .filter("is_affected")
        .withColumn("is_active", is_active)
    )


def stream_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    threshold: float = 3.0,
) -> DataFrame:
    """Alert on quotes whose absolute volume z-score over their symbol's last 20 ticks exceeds the threshold.

    Late quotes are excluded. Writes `volume_alerts`, where retracted alerts are kept with `is_active` set to false.
    """
    store = Store(spark, out_dir)
    ticks = (
        read_quotes(MarketData(spark, data_dir, tickers), schedule)
        .filter(is_real_tick() & col("volume").isNotNull() & ~col("is_late"))
        .select("tick_id", "symbol", "quoted_at", "volume", "period")
    )
    inbox_table = store.table(
        "inbox/volume_alerts",
        ["tick_id"],
        ticks.schema,
        clustered_by="period",
        insert_only=True,
    )
    periods_table = SeriesTable(
        store, "volume_alert_periods", PERIOD_SCHEMA, WINDOW_TICKS - 1
    )
    alerts_table = store.table(
        "volume_alerts", ["tick_id"], ALERT_SCHEMA, clustered_by="period"
    )

    def update_alerts(new_ticks: DataFrame, idempotency_key: IdempotencyKey) -> None:
        partial_counts = union_all(
            [
                periods_table.around(new_ticks),
                new_ticks.selectExpr(*PERIOD_KEY, "1L AS count", "true AS is_new"),
            ]
        )
        aggregations = F.sum("count").alias("count"), F.max("is_new").alias("is_new")
        counts = reliable_checkpoint(
            partial_counts.groupBy(*PERIOD_KEY).agg(*aggregations)
        )
        periods_to_score = reliable_checkpoint(select_periods_to_score(counts))
        period_filter = build_pushdown_filter(periods_to_score, "period")
        active_alerts = (
            alerts_table.read(period_filter)
            .filter("is_active")
            .select("tick_id", col("volume_z").alias("raised_z"))
        )
        has_changed = ~when(col("is_active"), col("volume_z")).eqNullSafe(
            col("raised_z")
        )
        scored_ticks = _score_ticks(
            inbox_table.read(period_filter), periods_to_score, threshold
        )
        alerts_table.write(
            scored_ticks.join(active_alerts, "tick_id", "left").filter(has_changed),
            idempotency_key,
        )
        # Write the counts last so that a retried batch reads the same counts as the first attempt.
        periods_table.write(counts, idempotency_key)

    run_stream(
        ticks,
        with_deduplication(inbox_table, update_alerts),
        store,
        "volume_alerts",
        schedule,
    )
    return alerts_table.read().filter("is_active").drop("is_active", "period")
