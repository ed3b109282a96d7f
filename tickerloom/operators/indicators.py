"""Technical indicators for storage and charting. Input bars must be unique by ticker and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from tickerloom.functions.indicators import (
    MACD_SPANS,
    macd,
    momentum,
    rsi,
    coefficient_of_variation_pct,
)
from tickerloom.functions.trailing import WindowSeries
from tickerloom.operators.ema import with_emas
from tickerloom.runtime import repartition_for_compute

DAILY_INDICATORS = ("sma_10", "ema_10", "daily_return", "volatility_10", "rsi_14")
CHART_INDICATORS = (
    *("ma5", "ma20", "bb_upper", "bb_lower", "volatility_pct", "change_pct", "rsi"),
    *("macd", "macd_signal", "macd_hist"),
)


def with_daily_indicators(bars: DataFrame, ema_input: str = "close_price") -> DataFrame:
    """Add the indicators that are stored with every bar.

    To resume from a stored EMA, set `ema_input` to a column with that EMA in the first row and close prices after it.
    """
    close = WindowSeries("close_price")
    indicators = {
        "sma_10": close.mean(10),
        "daily_return": momentum(close),
        "volatility_10": WindowSeries(momentum(close)).std(10),
        "rsi_14": rsi(close),
    }
    ema_df = with_emas(
        repartition_for_compute(bars, "ticker").withColumns(indicators), ema_input, [10]
    )
    return ema_df.select(*bars.columns, *DAILY_INDICATORS)


def with_bollinger_bands(
    bars: DataFrame, period: int = 20, width: float = 2.0
) -> DataFrame:
    """Add bb_middle (the moving average), bb_std, and bb_lower and bb_upper at `width` standard deviations from it."""
    close = WindowSeries("close_price")
    middle = col("bb_middle")
    band_offset = col("bb_std") * width
    stats_df = repartition_for_compute(bars, "ticker").withColumns(
        {"bb_middle": close.mean(period), "bb_std": close.std(period)}
    )
    return stats_df.withColumns(
        {"bb_lower": middle - band_offset, "bb_upper": middle + band_offset}
    )


def with_chart_indicators(bars: DataFrame) -> DataFrame:
    """Add the technical chart indicators: moving averages, Bollinger bands, volatility, RSI and MACD."""
    close = WindowSeries("close_price")
    window_cols = {
        "ma5": close.mean(5),
        "change_pct": momentum(close) * 100,
        "rsi": rsi(close, zero_loss="epsilon"),
    }
    derived_cols = {
        "ma20": col("bb_middle"),
        "volatility_pct": coefficient_of_variation_pct(col("bb_middle"), col("bb_std")),
    }
    ema_df = with_emas(
        with_bollinger_bands(bars).withColumns(window_cols), "close_price", MACD_SPANS
    )
    return ema_df.withColumns(derived_cols | macd()).select(
        *bars.columns, *CHART_INDICATORS
    )


def high_low_spread_columns() -> dict[str, Column]:
    """Return expressions for the high-low spread, in absolute terms and as a percentage of the close."""
    spread = col("high_price") - col("low_price")
    return {
        "hl_spread": spread,
        "hl_spread_pct": try_divide(spread, "close_price") * 100,
    }
