"""Feature set definitions and the functions that build per-bar feature tables for model training."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide

from tickerloom.functions.indicators import MACD_SPANS, macd, momentum, rsi
from tickerloom.functions.numbers import percent_change
from tickerloom.functions.trailing import RollingSeries, WindowSeries
from tickerloom.operators.columns import BAR_KEY, alias_columns, nullify_non_finite
from tickerloom.operators.ema import with_emas
from tickerloom.operators.fusion import SENTIMENT_COLUMNS, join_daily
from tickerloom.operators.indicators import high_low_spread_columns
from tickerloom.operators.macro import ANALYSED_SERIES
from tickerloom.operators.posts import aggregate_daily, polarity
from tickerloom.operators.splits import time_split
from tickerloom.runtime import repartition_for_compute

LABEL_COLUMN = "target"
CLOSE_COLUMN = "close_price"
LAGS = range(1, 6)
LAG_NAMES = tuple(f"close_lag_{lag}" for lag in LAGS)
ECONOMIC_FEATURES = tuple(code.lower() for code in ANALYSED_SERIES)
SENTIMENT_FEATURES = tuple(SENTIMENT_COLUMNS.values())


@dataclass(frozen=True)
class FeatureSet:
    """A model's input features and the metadata needed to roll them forward one day in a forecast."""

    # Price-denominated features, and the one used as the ticker's reference price level.
    in_money: tuple[str, ...]
    price_level: str
    # The remaining features: ratios, counts and scores.
    others: tuple[str, ...]
    # Builds the features derived from close prices. `ema_spans` lists the EMAs used as features or as their inputs.
    from_closes: Callable[[RollingSeries], dict[str, Column]]
    ema_spans: tuple[int, ...] = ()
    # Columns unknown at forecast time, held constant at their last non-null value or their value on the latest bar.
    held: tuple[str, ...] = ()
    holds_last_known: bool = True
    # The column whose future value is predicted. Only models that predict the close can be used for forecasting.
    target: str = CLOSE_COLUMN

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in feature vector order."""
        return self.in_money + self.others

    def without(self, *excluded: str) -> FeatureSet:
        """Return a copy of the feature set without the given held features."""
        others, held = (
            tuple(name for name in names if name not in excluded)
            for names in (self.others, self.held)
        )
        return replace(self, others=others, held=held)


def _price_change_columns(close: RollingSeries) -> dict[str, Column]:
    return {
        "price_change": close.value - close.lag(),
        "price_change_pct": percent_change(close.value, close.lag()),
    }


def _lag_columns(close: RollingSeries) -> dict[str, Column]:
    return {name: close.lag(lag) for name, lag in zip(LAG_NAMES, LAGS, strict=True)}


def _next_close_columns(close: RollingSeries) -> dict[str, Column]:
    return {
        "ma5": close.mean(5, partial=True),
        "ma20": close.mean(20, partial=True),
        "volatility": close.std(20, partial=True),
        "close_lag1": close.lag(1),
        "close_lag2": close.lag(2),
        **_price_change_columns(close),
    }


NEXT_CLOSE_FEATURE_SET = FeatureSet(
    in_money=(
        "close_price",
        "ma5",
        "ma20",
        "volatility",
        "close_lag1",
        "close_lag2",
        "price_change",
    ),
    price_level="close_price",
    others=(
        "price_change_pct",
        "volume_ma5",
        "volume_ratio",
        "avg_sentiment",
        "sentiment_count",
    ),
    from_closes=_next_close_columns,
    held=("volume_ma5", "volume_ratio", "avg_sentiment", "sentiment_count"),
)


def build_next_close_features(bars: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the twelve `NEXT_CLOSE_FEATURE_SET` features for each bar. Sentiment is 0 on days without posts."""
    sentiment_aggs = {
        "avg_sentiment": avg(polarity()),
        "sentiment_count": count(polarity()),
    }
    volume = WindowSeries("volume")
    columns = {
        **_next_close_columns(WindowSeries("close_price")),
        "volume_ma5": volume.mean(5, partial=True),
        "volume_ratio": try_divide(volume.value, volume.mean(20, partial=True)),
    }
    daily_df = join_daily(bars, aggregate_daily(posts, sentiment_aggs)).fillna(
        0, list(sentiment_aggs)
    )
    return daily_df.select(
        *BAR_KEY, "close_price", *alias_columns(columns), *sentiment_aggs
    )


def _lag_window_columns(close: RollingSeries) -> dict[str, Column]:
    return {
        **{
            f"ma_{period}": close.mean(period, partial=True)
            for period in (5, 10, 20, 50)
        },
        **{
            f"volatility_{period}": close.std(period, partial=True)
            for period in (5, 20)
        },
        **_lag_columns(close),
        **_price_change_columns(close),
    }


LAG_WINDOW_FEATURE_SET = FeatureSet(
    in_money=(
        *("ma_5", "ma_10", "ma_20", "ma_50", "volatility_5", "volatility_20"),
        *(*LAG_NAMES, "price_change", "hl_spread"),
    ),
    price_level="close_lag_1",
    others=(
        "price_change_pct",
        "hl_spread_pct",
        "post_count",
        "avg_sentiment",
        "sentiment_volatility",
    ),
    from_closes=_lag_window_columns,
    held=(
        "hl_spread",
        "hl_spread_pct",
        "post_count",
        "avg_sentiment",
        "sentiment_volatility",
    ),
)


def build_lag_window_features(bars: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each bar's close and `LAG_WINDOW_FEATURE_SET` features. `bars` must include high and low prices."""
    sentiment_aggs = {
        "post_count": count("*"),
        "avg_sentiment": avg(polarity()),
        "sentiment_volatility": stddev_samp(polarity()),
    }
    columns = (
        _lag_window_columns(WindowSeries("close_price")) | high_low_spread_columns()
    )
    daily_df = join_daily(
        nullify_non_finite(bars, ["high_price", "low_price"]),
        aggregate_daily(posts, sentiment_aggs),
    )
    return daily_df.fillna(0, list(sentiment_aggs)).select(
        *BAR_KEY, "close_price", *alias_columns(columns), *sentiment_aggs
    )


MOMENTUM_EMA_SPANS = (5, 10, 20, *MACD_SPANS)
MOMENTUM_FEATURES = (
    *(
        "sma_5",
        "sma_10",
        "sma_20",
        "ema_5",
        "ema_10",
        "ema_20",
        "momentum_1",
        "momentum_5",
        "momentum_10",
    ),
    *("volatility_5", "volatility_10", "rsi_14", "macd", "macd_signal", "macd_hist"),
    *("volume_change", "volume_ma_5", "price_volume_ratio"),
)


def _momentum_columns(close: RollingSeries) -> dict[str, Column]:
    return {
        **{f"sma_{period}": close.mean(period) for period in (5, 10, 20)},
        **{f"momentum_{period}": momentum(close, period) for period in (1, 5, 10)},
        **{f"volatility_{period}": close.std(period) for period in (5, 10)},
        "rsi_14": rsi(close, zero_loss="null"),
        "price_volume_ratio": try_divide(close.value, "traded_volume"),
    }


def with_momentum_features(bars: DataFrame) -> DataFrame:
    """Add `MOMENTUM_FEATURES`. Volume features use `traded_volume`, the raw volume before gap filling."""
    volume = WindowSeries("traded_volume")
    columns = _momentum_columns(WindowSeries("close_price"))
    columns |= {"volume_change": momentum(volume), "volume_ma_5": volume.mean(5)}
    return with_emas(
        repartition_for_compute(bars, "ticker").withColumns(columns),
        "close_price",
        MOMENTUM_EMA_SPANS,
    ).withColumns(macd())


ALL_SOURCES_FEATURE_SET = FeatureSet(
    in_money=(
        *("sma_5", "sma_10", "sma_20", "ema_5", "ema_10", "ema_20"),
        *("volatility_5", "volatility_10", "macd", "macd_signal", "macd_hist"),
    ),
    price_level="ema_5",
    others=(
        *("momentum_1", "momentum_5", "momentum_10", "rsi_14"),
        *("volume", "volume_change", "volume_ma_5", "price_volume_ratio"),
        *SENTIMENT_FEATURES,
        *ECONOMIC_FEATURES,
    ),
    from_closes=lambda close: _momentum_columns(close) | macd(),
    ema_spans=MOMENTUM_EMA_SPANS,
    held=(
        "volume",
        "traded_volume",
        "volume_change",
        "volume_ma_5",
        *SENTIMENT_FEATURES,
        *ECONOMIC_FEATURES,
    ),
    holds_last_known=False,
)
FEATURES_BY_SOURCE = {
    "price": tuple(
        name
        for name in ALL_SOURCES_FEATURE_SET.names
        if name not in SENTIMENT_FEATURES + ECONOMIC_FEATURES
    ),
    "sentiment": SENTIMENT_FEATURES,
    "economic": ECONOMIC_FEATURES,
}


def _text_sentiment_columns(close: RollingSeries) -> dict[str, Column]:
    return {
        "ma5": close.mean(5),
        "ma20": close.mean(20),
        **_lag_columns(close),
        "rsi": rsi(close),
    }


TEXT_SENTIMENT_FEATURE_SET = FeatureSet(
    in_money=(
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "ma5",
        "ma20",
        *LAG_NAMES,
    ),
    price_level="close_price",
    others=("volume", "avg_sentiment", "rsi"),
    from_closes=_text_sentiment_columns,
    held=("open_price", "high_price", "low_price", "volume", "avg_sentiment"),
)


def build_text_sentiment_features(merged_df: DataFrame) -> DataFrame:
    """Add the `TEXT_SENTIMENT_FEATURE_SET` features to bars joined with post sentiment. Null held columns become 0."""
    return merged_df.fillna(0, list(TEXT_SENTIMENT_FEATURE_SET.held)).withColumns(
        _text_sentiment_columns(WindowSeries("close_price"))
    )


def with_label(
    df: DataFrame, horizon: int = 1, target_col: str = CLOSE_COLUMN
) -> DataFrame:
    """Add the label column: the value of `target_col` `horizon` bars ahead."""
    if horizon < 1:
        raise ValueError("the label must lie at least one bar ahead")
    return df.withColumn(
        LABEL_COLUMN, WindowSeries(target_col).lead(horizon).cast("double")
    )


def is_sample(feature_set: FeatureSet) -> Column:
    """Return a condition that is true when all features and the label are non-null."""
    return reduce(
        and_, (col(name).isNotNull() for name in (*feature_set.names, LABEL_COLUMN))
    )


def with_label_and_split(df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Add the next close as the label and a chronological `split`, which is null if a feature or label is missing."""
    return with_label(df).withColumn("split", time_split(is_sample(feature_set)))
