"""Jobs that build datasets for charts, screeners and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from tickerloom.functions.indicators import band_side, rsi_zone
from tickerloom.functions.numbers import exceeds
from tickerloom.operators.columns import BAR_KEY
from tickerloom.operators.indicators import with_bollinger_bands, with_chart_indicators
from tickerloom.operators.keyed import keep_latest
from tickerloom.operators.trend import history_and_trend, trend_summary
from tickerloom.plans.datasets import load_bars_with_text_sentiment
from tickerloom.sinks.store import Store
from tickerloom.sources.market import MarketData


def technical_chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Compute price, volume, moving averages, RSI, MACD and Bollinger bands for every ticker and day.

    The lookback filter is applied last, so even a short chart starts with warmed-up indicators. Writes `chart_series`.
    """
    indicators_df = with_chart_indicators(MarketData(spark, data_dir, tickers).bars())
    recent_df = MarketData(spark, data_dir, tickers, lookback_days).recent(
        indicators_df
    )
    return Store(spark, out_dir).save("chart_series", recent_df)


def bollinger_band_breaches(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """List the days on which the close is outside its Bollinger bands."""
    bands_df = with_bollinger_bands(
        MarketData(spark, data_dir, tickers).bars(["close_price"])
    )
    side = band_side(col("close_price"), col("bb_lower"), col("bb_upper")).alias("side")
    return bands_df.select(
        *BAR_KEY, "close_price", "bb_lower", "bb_middle", "bb_upper", side
    ).dropna(subset="side")


def _with_signals(indicators_df: DataFrame) -> DataFrame:
    signals = {
        "rsi_zone": rsi_zone(col("rsi")),
        "macd_above_signal": exceeds(col("macd_hist"), 0),
    }
    return indicators_df.withColumns(signals)


def indicator_signals(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Label every bar with its chart signals: RSI zone, MACD sign and Bollinger band breach."""
    signals_df = _with_signals(
        with_chart_indicators(MarketData(spark, data_dir, tickers).bars())
    )
    side = band_side(col("close_price"), col("bb_lower"), col("bb_upper")).alias(
        "band_side"
    )
    return signals_df.select(
        *BAR_KEY,
        "close_price",
        "rsi",
        "rsi_zone",
        "macd_hist",
        "macd_above_signal",
        side,
    )


def latest_indicator_snapshot(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return each ticker's latest close with its RSI zone, MACD sign and staleness in days, for market screening."""
    data = MarketData(spark, data_dir, tickers)
    output_cols = ("close_price", "change_pct", "ma20", "rsi", "macd_hist")
    latest_df = keep_latest(
        with_chart_indicators(data.bars()).select(*BAR_KEY, *output_cols),
        ["ticker"],
        "trade_date",
    )
    return _with_signals(latest_df).withColumn(
        "days_behind", datediff(lit(data.last_day), "trade_date")
    )


def sentiment_price_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Export daily prices joined with daily forum sentiment scores, with gaps forward- and backward-filled.

    Writes CSV files to `sentiment_price_csv`.
    """
    merged_df = load_bars_with_text_sentiment(
        MarketData(spark, data_dir, tickers, lookback_days)
    )
    return (
        Store(spark, out_dir)
        .export_csv("sentiment_price_csv", merged_df)
        .fillna("", "ticker")
    )


def history_with_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    days: int = 5,
    history_bars: int = 30,
) -> DataFrame:
    """Build one chart series per ticker: its latest closes, followed by its trend forecast."""
    bars = MarketData(spark, data_dir, tickers).bars(["close_price"])
    return history_and_trend(trend_summary(bars, history_bars), days)
