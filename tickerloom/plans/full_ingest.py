"""Batch ingestion pipeline for all sources."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tickerloom.operators.joins import Lookup, union_all
from tickerloom.plans.feeds import MACRO, NEWS, REDDIT, TWITTER, ingest_feed
from tickerloom.plans.prices import (
    export_indicators,
    prepare_bar_upsert,
    get_stock_table,
)
from tickerloom.runtime import run_concurrently, create_local_df
from tickerloom.sinks.store import Store
from tickerloom.sources.market import MarketData
from tickerloom.sources.price_files import ticker_from_file_name, column_presence_flags

log = logging.getLogger(__name__)

PRICE_STEPS = ("load", "indicators", "store")
TICKER_FEEDS = {"news": NEWS, "twitter": TWITTER, "reddit": REDDIT}
# An empty news search is normal, but a search that returns no posts at all indicates a broken feed.
STEPS_REQUIRING_ROWS = ("twitter", "reddit")
STATUS_SCHEMA = "ticker string, step string, status string, row_count bigint"
LOG_SCHEMA = f"{STATUS_SCHEMA}, started_at timestamp, error string"
ALL_TICKERS = "*"


class StepsFailedError(RuntimeError):
    """Raised when some steps of a run failed. The other steps still ran, and the run log has every step's status."""


def _build_status_rows(
    tickers: DataFrame, step: str, status: Column, row_count: Column
) -> DataFrame:
    """Build a step's status row for each ticker. Tickers without bars fail the load step and skip all others."""
    has_bars = col("bars") > 0
    return tickers.select(
        "ticker",
        lit(step).alias("step"),
        when(has_bars, status)
        .otherwise("failed" if step == "load" else "skipped")
        .alias("status"),
        row_count.cast("bigint").alias("row_count"),
    )


def _count_bars(data: MarketData, bars: DataFrame) -> DataFrame:
    """Count the loaded bars for every ticker that has a price file or a search response."""
    ticker_dfs = [data.price_files().select(ticker_from_file_name().alias("ticker"))]
    ticker_dfs += [
        data.responses(feed).selectExpr("subject AS ticker") for feed in TICKER_FEEDS
    ]
    combined_df = union_all([bars.select("ticker", "trade_date"), *ticker_dfs])
    return combined_df.groupBy("ticker").agg(count("trade_date").alias("bars"))


def _store_prices(store: Store, bars: DataFrame, tickers: DataFrame) -> DataFrame:
    get_stock_table(store).upsert(
        export_indicators(store, bars), column_presence_flags()
    )
    return union_all(
        _build_status_rows(tickers, step, lit("ok"), col("bars"))
        for step in PRICE_STEPS
    )


def _ingest_posts(
    data: MarketData, store: Store, tickers: Lookup, step: str
) -> DataFrame:
    subject_lookup = tickers.narrowed(
        lambda df: df.withColumnRenamed("ticker", "subject")
    )
    responses_df = subject_lookup.attach_to(
        data.responses(step), "subject", spread_by=["response_id"]
    )
    _, outcomes = ingest_feed(
        data, store, TICKER_FEEDS[step], responses_df.filter("bars > 0").drop("bars")
    )
    counts_df = tickers.rows.join(
        outcomes.groupBy("ticker").count(), "ticker", "left"
    ).fillna(0, "count")
    is_failed = (col("count") == 0) & lit(step in STEPS_REQUIRING_ROWS)
    return _build_status_rows(
        counts_df, step, when(is_failed, "failed").otherwise("ok"), col("count")
    )


def _ingest_economic(data: MarketData, store: Store) -> DataFrame:
    _, outcomes = ingest_feed(data, store, MACRO, data.responses(MACRO.name))
    return create_local_df(
        data.spark, [(ALL_TICKERS, "economic", "ok", outcomes.count())], STATUS_SCHEMA
    )


def _build_incomplete_status(tickers: DataFrame, step: str, status: str) -> DataFrame:
    if step in TICKER_FEEDS:
        return _build_status_rows(tickers, step, lit(status), lit(0))
    return create_local_df(
        tickers.sparkSession, [(ALL_TICKERS, step, status, 0)], STATUS_SCHEMA
    )


def _run_optional_step(
    data: MarketData, store: Store, tickers: Lookup, step: str, skip: bool
) -> DataFrame:
    """Run a step, recording any exception as a failed status so the other steps can continue."""
    if skip:
        return _build_incomplete_status(tickers.rows, step, "skipped")
    try:
        return (
            _ingest_posts(data, store, tickers, step)
            if step in TICKER_FEEDS
            else _ingest_economic(data, store)
        )
    except Exception as error:
        log.exception("the %s step failed", step)
        return _build_incomplete_status(tickers.rows, step, "failed").withColumn(
            "error", lit(str(error).partition("\n\tat ")[0])
        )


def full_ingest_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    skip_news: bool = False,
    skip_economic: bool = False,
    skip_twitter: bool = False,
    skip_reddit: bool = False,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Ingest prices, indicators, news, economic series, tweets and forum posts, with a status per ticker and step.

    Nothing is stored for a ticker without a valid price. Any other source may fail without stopping the rest. Statuses
    are appended to `run_log`, including the error message of any step that raised. Failures are logged, or raised as
    `StepsFailedError` at the end of the run if `raise_on_failure` is set, as it is by the CLI.
    """
    data = MarketData(spark, data_dir, tickers)
    store = Store(spark, out_dir)
    started_at = datetime.now(UTC)
    bars = prepare_bar_upsert(data, store)
    ticker_lookup = Lookup.computed(_count_bars(data, bars))

    skip_flags = {
        "news": skip_news,
        "economic": skip_economic,
        "twitter": skip_twitter,
        "reddit": skip_reddit,
    }
    steps = [partial(_store_prices, store, bars, ticker_lookup.rows)]
    steps += [
        partial(_run_optional_step, data, store, ticker_lookup, step, skip)
        for step, skip in skip_flags.items()
    ]
    statuses = union_all(run_concurrently(spark, steps)).withColumn(
        "started_at", lit(started_at)
    )
    run_log = store.table("run_log", schema=LOG_SCHEMA)
    logged_statuses = run_log.write(statuses.to(run_log.schema)).drop(
        "started_at", "error"
    )

    if failures := dict(
        logged_statuses.filter("status = 'failed'").groupBy("step").count().collect()
    ):
        message = f"failures per step: {failures}; see {store.path('run_log')}"
        if raise_on_failure:
            raise StepsFailedError(message)
        log.error(message)
    return logged_statuses
