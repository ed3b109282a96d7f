"""Operators on intraday quotes: daily bars, running indicators and price moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, try_divide

from tickerloom.functions.indicators import MACD_SPANS, macd, momentum, z_score
from tickerloom.functions.numbers import is_price, zero_if_null
from tickerloom.functions.times import utc_day
from tickerloom.functions.trailing import WindowSeries
from tickerloom.operators.ema import ema_warmup_rows, with_emas
from tickerloom.operators.long_series import BLOCK_ROWS, apply_window_in_blocks

TICK_COLUMNS = ("tick_id", "symbol", "quoted_at", "price", "volume")
TICK_ORDER = ("quoted_at", "tick_id")
WINDOW_TICKS = 20


def is_real_tick() -> Column:
    """Check whether a quote has a valid price and was not simulated by the poller."""
    simulated = col("simulated")
    return is_price("price") & (simulated.isNull() | ~simulated)


def real_ticks(quotes: DataFrame, columns: Sequence[str] = TICK_COLUMNS) -> DataFrame:
    """Filter to valid, non-simulated quotes.

    Redelivered quotes remain as exact duplicates, which the operators in this module count only once.
    """
    return quotes.filter(is_real_tick()).select(*columns)


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one OHLCV bar per symbol and UTC day."""
    sort_key = struct(*TICK_ORDER)
    grouped = ticks.distinct().groupBy(
        "symbol", utc_day("quoted_at").alias("trade_date")
    )
    return grouped.agg(
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        zero_if_null(F.sum("volume")).alias("volume"),
        count("*").alias("ticks"),
    )


def _build_window_series(
    value_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSeries:
    return WindowSeries(
        value_col, Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )


def with_running_indicators(
    ticks: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add `position`, `sma_20`, `price_z`, `ema_20` and the MACD columns, computed over each symbol's full series."""
    spans = (WINDOW_TICKS, *MACD_SPANS)

    def add_indicators(
        df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        price = _build_window_series("price", partition_cols, order_cols)
        stats_df = df.withColumns(
            {
                "sma_20": price.mean(WINDOW_TICKS),
                "_std": price.std(WINDOW_TICKS, partial=True),
            }
        )
        z_score_df = stats_df.withColumn(
            "price_z", try_divide(price.value - col("sma_20"), "_std")
        ).drop("_std")
        return with_emas(
            z_score_df, "price", spans, partition_cols, order_cols
        ).withColumns(macd())

    return apply_window_in_blocks(
        ticks,
        "symbol",
        TICK_ORDER,
        ema_warmup_rows(max(spans)),
        add_indicators,
        block_rows,
    )


def with_volume_z(ticks: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add `volume_z`, the rolling z-score of tick volume for each symbol."""

    def add_volume_z(
        df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        return df.withColumn(
            "volume_z",
            z_score(
                _build_window_series("volume", partition_cols, order_cols), WINDOW_TICKS
            ),
        )

    return apply_window_in_blocks(
        ticks, "symbol", TICK_ORDER, WINDOW_TICKS - 1, add_volume_z, block_rows
    )


def compute_price_moves(ticks: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add `move`, the absolute relative price change from the previous tick, and drop each symbol's first tick."""

    def add_move(
        df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        return df.withColumn(
            "move",
            F.abs(momentum(_build_window_series("price", partition_cols, order_cols))),
        )

    return apply_window_in_blocks(
        ticks, "symbol", TICK_ORDER, 1, add_move, block_rows
    ).filter(col("move").isNotNull())
