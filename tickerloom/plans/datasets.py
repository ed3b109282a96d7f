"""Daily datasets shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.numbers import finite
from tickerloom.models import features
from tickerloom.operators.columns import BAR_VALUES
from tickerloom.operators.fusion import with_platform_sentiment, with_text_sentiment
from tickerloom.operators.macro import ANALYSED_SERIES, attach_series
from tickerloom.operators.selection import filter_by_min_rows
from tickerloom.operators.splits import NUM_FOLDS, is_train
from tickerloom.options import validate_choices
from tickerloom.runtime import reliable_checkpoint
from tickerloom.sources.market import MarketData


def merge_all_sources(data: MarketData, bars: DataFrame) -> DataFrame:
    """Join bars with sentiment from all platforms and the economic series in `ANALYSED_SERIES`."""
    daily_df = with_platform_sentiment(bars, data.posts())
    return attach_series(
        daily_df,
        data.table("macro_observations"),
        ANALYSED_SERIES,
        calendar=data.bar_writes(),
    )


def load_bars_with_text_sentiment(data: MarketData) -> DataFrame:
    """Load bars with all value columns, joined with daily sentiment scored from forum text."""
    return with_text_sentiment(
        data.bars(BAR_VALUES), data.posts("reddit", for_scoring=True), data.lexicon
    )


def build_text_sentiment_dataset(data: MarketData) -> DataFrame:
    """Return all bars with the features for the price and forum text sentiment model."""
    return features.build_text_sentiment_features(load_bars_with_text_sentiment(data))


def build_next_close_dataset(data: MarketData) -> DataFrame:
    """Return all bars with the next-close features, label and train/test split."""
    return features.with_label_and_split(
        features.build_next_close_features(data.bars(), data.posts("reddit")),
        features.NEXT_CLOSE_FEATURE_SET,
    )


def build_next_close_samples(data: MarketData) -> DataFrame:
    """Return only the bars that have all next-close features and a label."""
    return build_next_close_dataset(data).dropna(subset="split")


def build_lag_window_dataset(data: MarketData) -> DataFrame:
    """Return all bars with the lag and window features."""
    return features.build_lag_window_features(
        data.bars(["close_price", "high_price", "low_price"]), data.posts("reddit")
    )


def filter_trainable_tickers(df: DataFrame) -> DataFrame:
    """Keep tickers that have training rows (and therefore test rows), and checkpoint the result for reuse."""
    return reliable_checkpoint(filter_by_min_rows(df, 1, is_train()))


def build_all_sources_dataset(
    data: MarketData, horizon: int = 1, target: str = features.CLOSE_COLUMN
) -> DataFrame:
    """Build and checkpoint all features and the label for tickers with enough samples for every fold."""
    validate_choices("target", [target], BAR_VALUES)
    bars = data.bars(
        [
            name
            for name in BAR_VALUES
            if name in (features.CLOSE_COLUMN, "volume", target)
        ]
    )
    # The merge fills gaps, so copy the original volume and target to avoid treating imputed values as observed.
    merged_df = merge_all_sources(
        data,
        bars.withColumns({"traded_volume": col("volume"), "own_value": finite(target)}),
    )
    labelled_df = features.with_label(
        merged_df.fillna(0, list(features.SENTIMENT_FEATURES)), horizon, "own_value"
    )
    features_df = features.with_momentum_features(labelled_df.drop("own_value"))
    features_df = features_df.withColumn(
        "is_sample", features.is_sample(features.ALL_SOURCES_FEATURE_SET)
    )
    return reliable_checkpoint(
        filter_by_min_rows(features_df, NUM_FOLDS + 1, col("is_sample"))
    )
