"""Batch jobs for intraday quotes. None requires a symbol's full time series to fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from tickerloom.operators.anomalies import CONTAMINATION
from tickerloom.operators.long_series import asof_join
from tickerloom.operators.ticks import (
    TICK_ORDER,
    daily_bars,
    compute_price_moves,
    real_ticks,
    with_running_indicators,
)
from tickerloom.sources.market import MarketData

PRICE_COLUMNS = ("tick_id", "symbol", "quoted_at", "price")
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def quote_daily_bars(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate intraday quotes into daily OHLCV bars."""
    return daily_bars(real_ticks(MarketData(spark, data_dir, tickers).quotes()))


def quote_running_indicators(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Compute moving averages, MACD and z-scores over each symbol's full intraday series."""
    ticks_df = with_running_indicators(
        real_ticks(MarketData(spark, data_dir, tickers).quotes(), PRICE_COLUMNS)
    )
    indicator_cols = ("sma_20", "price_z", "ema_20", "macd", "macd_signal")
    return ticks_df.select(
        "tick_id", "symbol", col("position").alias("tick_no"), "price", *indicator_cols
    )


def tweets_asof_quotes(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Join each tweet's sentiment to the latest quote for its ticker as of the time it was posted."""
    data = MarketData(spark, data_dir, tickers)
    tweets_df = data.posts("twitter").selectExpr(
        "doc_id", "ticker", "posted_at AS created_at", "sentiment_polarity"
    )
    ticks_df = real_ticks(data.quotes(), PRICE_COLUMNS).withColumnRenamed(
        "symbol", "ticker"
    )
    joined_df = asof_join(
        tweets_df, ticks_df, "ticker", ("created_at", "doc_id"), TICK_ORDER
    )
    return joined_df.select(*tweets_df.columns, "tick_id", "quoted_at", "price")


def approx_anomaly_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Estimate the anomaly threshold (the `1 - contamination` quantile of price moves) per symbol and market-wide ('*')."""
    moves_df = compute_price_moves(
        real_ticks(MarketData(spark, data_dir, tickers).quotes(), PRICE_COLUMNS)
    )
    return (
        moves_df.selectExpr(
            "stack(2, 'symbol', symbol, 'market', '*') AS (scope, symbol)", "move"
        )
        .groupBy("scope", "symbol")
        .agg(
            count("*").alias("moves"),
            percentile_approx("move", 1 - contamination, PERCENTILE_ACCURACY).alias(
                "cutoff"
            ),
            F.max("move").alias("max_move"),
        )
    )
