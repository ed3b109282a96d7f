"""Jobs that process macroeconomic series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.keyed import keep_latest
from tickerloom.operators.macro import (
    COLLECTED_SERIES,
    attach_same_day,
    attach_series,
    widen,
)
from tickerloom.sources.market import MarketData


def macro_wide_table(
    spark: SparkSession, data_dir: str, *, codes: Sequence[str] = COLLECTED_SERIES
) -> DataFrame:
    """Pivot economic observations from long to wide format, with one row per date and one column per series."""
    return widen(MarketData(spark, data_dir).table("macro_observations"), codes)


def macro_asof_join(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    codes: Sequence[str] = COLLECTED_SERIES,
) -> DataFrame:
    """As-of join each bar to the latest known value of each economic series, regardless of its frequency."""
    data = MarketData(spark, data_dir, tickers)
    return attach_series(
        data.bars(["close_price"]),
        data.table("macro_observations"),
        codes,
        data.bar_writes(),
    )


def macro_same_day_join(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    codes: Sequence[str] = COLLECTED_SERIES,
) -> DataFrame:
    """Join each bar only to economic observations from the same date, to show prices on the days a series updates."""
    data = MarketData(spark, data_dir, tickers)
    return attach_same_day(
        data.bars(["close_price"]), data.table("macro_observations"), codes
    )


def macro_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation of each economic series, even if its value is missing."""
    return keep_latest(
        MarketData(spark, data_dir).table("macro_observations"),
        ["indicator_code"],
        "obs_date",
    )
