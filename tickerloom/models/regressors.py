"""Base classes and helpers for regressors, which are fitted on daily samples and add a `predicted_close` column.

Each model includes its own feature scaling, so training and scoring always use the same scaling. Neither labels nor
predictions are clipped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.models.features import FeatureSet
from tickerloom.runtime import run_concurrently

PREDICTION_COLUMN = "predicted_close"


class Model(ABC):
    """A fitted model."""

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the per-ticker columns that `score` requires. A forecast calls this once for all its steps."""
        return df

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_close` and any intermediate columns without a shuffle."""

    @abstractmethod
    def save(self, path: str) -> None:
        """Write the model to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, feature_set: FeatureSet) -> Model:
        """Load a model written by `save` for the given feature set."""


class Regressor(ABC):
    """A regression algorithm and its hyperparameters."""

    # Whether a single model is fitted across all tickers.
    pools_tickers = False

    def prepare(self, samples: DataFrame, feature_set: FeatureSet) -> DataFrame:
        """Run preprocessing that can be reused across fits on subsets of the samples."""
        return samples

    @abstractmethod
    def fit(self, train_df: DataFrame, feature_set: FeatureSet) -> Model:
        """Fit a model that predicts the label from the features. `train_df` should be cheap to scan."""


def prepare_samples(
    regressors: Iterable[Regressor], samples: DataFrame, feature_set: FeatureSet
) -> DataFrame:
    """Apply each regressor's preprocessing to the samples."""
    for regressor in regressors:
        samples = regressor.prepare(samples, feature_set)
    return samples


def fit_regressors(
    train_df: DataFrame, feature_set: FeatureSet, regressors: Mapping[str, Regressor]
) -> dict[str, Model]:
    """Fit the regressors concurrently on `train_df`, which should be cheap to scan. Empty input yields no models."""
    if train_df.isEmpty():
        return {}
    train_df = prepare_samples(regressors.values(), train_df, feature_set)
    fit_tasks = [
        partial(regressor.fit, train_df, feature_set)
        for regressor in regressors.values()
    ]
    return dict(
        zip(regressors, run_concurrently(train_df.sparkSession, fit_tasks), strict=True)
    )


def predict(model: Model | None, df: DataFrame) -> DataFrame:
    """Add the model's `predicted_close`. Return an empty DataFrame if `model` is None (no training data)."""
    if model is None:
        return df.filter(lit(False)).withColumn(
            PREDICTION_COLUMN, lit(None).cast("double")
        )
    return model.score(model.attach(df)).select(*df.columns, PREDICTION_COLUMN)
