"""Technical indicators computed over a `RollingSeries`."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from tickerloom.functions.numbers import exceeds, zero_if_null, relative_change
from tickerloom.functions.trailing import RollingSeries

RSI_PERIOD = 14
RSI_OVERBOUGHT, RSI_OVERSOLD = 70, 30
# Replaces an average loss of zero in the RSI when `zero_loss` is "epsilon".
RSI_MIN_LOSS = 0.001
# The spans of the MACD's fast, slow and signal EMAs.
MACD_SPANS = (12, 26, 9)


def momentum(series: RollingSeries, periods: int = 1) -> Column:
    """Return the relative change over `periods` rows."""
    return relative_change(series.value, series.lag(periods))


def z_score(series: RollingSeries, window_size: int) -> Column:
    """Return the rolling z-score, or null if the window is incomplete or has zero variance."""
    return try_divide(
        series.value - series.mean(window_size, partial=True), series.std(window_size)
    )


def coefficient_of_variation_pct(mean: Column, std: Column) -> Column:
    """Return the rolling standard deviation as a percentage of the rolling mean."""
    return try_divide(std, mean) * 100


def band_side(value: Column, lower: Column, upper: Column) -> Column:
    """Return 'above' or 'below' for a value outside the band, otherwise null."""
    return when(exceeds(value, upper), "above").when(exceeds(lower, value), "below")


def rsi(
    series: RollingSeries,
    window_size: int = RSI_PERIOD,
    zero_loss: Literal["saturate", "null", "epsilon"] = "saturate",
) -> Column:
    """Compute the relative strength index: gains as a percentage of the total absolute change in the window.

    The first row of a series counts as zero change. `zero_loss` controls the result for a window with no losses:
    "saturate" returns 100, or null if there are no gains either; "null" returns null; "epsilon" substitutes a very
    small loss so that charts have no gaps.
    """
    avg_gain = series.moves(lambda delta: greatest(delta, lit(0.0))).mean(window_size)
    if zero_loss == "saturate":
        return (
            try_divide(
                avg_gain,
                series.moves(lambda delta: zero_if_null(F.abs(delta))).mean(
                    window_size, partial=True
                ),
            )
            * 100
        )
    avg_loss = series.moves(lambda delta: greatest(-delta, lit(0.0))).mean(
        window_size, partial=True
    )
    if zero_loss == "epsilon":
        avg_loss = when(avg_loss == 0, RSI_MIN_LOSS).otherwise(avg_loss)
    elif zero_loss != "null":
        raise ValueError(f"unknown zero_loss rule {zero_loss!r}")
    return 100 - 100 / (1 + try_divide(avg_gain, avg_loss))


def rsi_zone(value: Column) -> Column:
    """Classify an RSI value as 'overbought', 'oversold' or 'neutral'."""
    return (
        when(exceeds(value, RSI_OVERBOUGHT), "overbought")
        .when(exceeds(lit(RSI_OVERSOLD), value), "oversold")
        .when(value.isNotNull(), "neutral")
    )


def ema_alpha(span: int) -> float:
    """Return the smoothing factor of an exponential moving average (EMA) with the given span."""
    return 2 / (span + 1)


def macd(spans: tuple[int, int, int] = MACD_SPANS) -> dict[str, Column]:
    """Compute the MACD line, signal line and histogram from the `ema_<span>` columns of the three spans.

    The signal line is an EMA of EMAs. By partial fractions, an EMA with smoothing factor b applied to an EMA with
    factor a equals ema_b + b(1-a)/(b-a) * (ema_a - ema_b), which avoids a second pass over the series.
    """
    fast, slow, signal = spans
    if signal in (fast, slow):
        raise ValueError("the signal span must differ from the fast and the slow span")

    def compute_signal_term(span: int) -> Column:
        a, b = ema_alpha(span), ema_alpha(signal)
        return (col(f"ema_{span}") - col(f"ema_{signal}")) * (b * (1 - a) / (b - a))

    macd_line = col(f"ema_{fast}") - col(f"ema_{slow}")
    signal_line = compute_signal_term(fast) - compute_signal_term(slow)
    return {
        "macd": macd_line,
        "macd_signal": signal_line,
        "macd_hist": macd_line - signal_line,
    }
