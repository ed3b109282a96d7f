"""Jobs that prepare bars for modelling: feature engineering, imputation, scaling and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.features import (
    MOMENTUM_FEATURES,
    NEXT_CLOSE_FEATURE_SET,
    with_momentum_features,
)
from tickerloom.operators.columns import (
    BAR_KEY,
    BAR_VALUES,
    impute_means,
    alias_columns,
)
from tickerloom.operators.numeric import z_score_columns
from tickerloom.operators.selection import filter_by_min_rows
from tickerloom.operators.splits import (
    NUM_FOLDS,
    SEED,
    describe_folds,
    is_train,
    random_split,
    with_folds,
)
from tickerloom.plans.datasets import build_lag_window_dataset, build_next_close_samples
from tickerloom.sources.market import MarketData


def lag_window_features(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Build moving averages, volatility, spreads, lags and forum sentiment for every bar, allowing partial windows."""
    return build_lag_window_dataset(MarketData(spark, data_dir, tickers))


def next_close_training_set(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Build the twelve features for predicting the next close, with the label and a chronological train/test split."""
    return build_next_close_samples(MarketData(spark, data_dir, tickers))


def momentum_features(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Build the full technical feature set: moving averages, momentum, volatility, RSI, MACD and volume metrics."""
    bars = (
        MarketData(spark, data_dir, tickers)
        .bars()
        .withColumnRenamed("volume", "traded_volume")
    )
    return with_momentum_features(bars).select(*BAR_KEY, *MOMENTUM_FEATURES)


def impute_bar_means(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Impute missing and infinite bar values with the ticker's mean, so models receive only finite inputs."""
    return impute_means(
        MarketData(spark, data_dir, tickers).bar_writes().drop("stored_at"), BAR_VALUES
    )


def standardize_features(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Standardize the next-close features of both splits using statistics from each ticker's training rows."""
    samples = filter_by_min_rows(
        build_next_close_samples(MarketData(spark, data_dir, tickers)), 2, is_train()
    )
    return samples.select(
        *BAR_KEY,
        "split",
        *alias_columns(
            z_score_columns(NEXT_CLOSE_FEATURE_SET.names, is_train(), population=False)
        ),
    )


def random_train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Assign bars to a reproducible random 80/20 train/test split."""
    return (
        MarketData(spark, data_dir, tickers)
        .bars(["close_price"])
        .withColumn("split", random_split(seed=seed))
    )


def expanding_window_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Split each ticker's history into chronological cross-validation folds with expanding training windows."""
    return describe_folds(
        with_folds(MarketData(spark, data_dir, tickers).bars([]), folds)
    )
