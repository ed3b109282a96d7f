"""Per-ticker ridge regression and permutation feature importance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    lit,
    posexplode,
    var_pop,
)

from tickerloom.kernels.linear import ridge_terms
from tickerloom.models.features import LABEL_COLUMN
from tickerloom.models.regressors import PREDICTION_COLUMN
from tickerloom.operators.columns import BAR_KEY
from tickerloom.operators.numeric import (
    apply_to_groups,
    z_score_columns,
    to_double_array,
)
from tickerloom.operators.splits import is_test, is_train


def backtest_ridge(
    samples: DataFrame, feature_names: Sequence[str], penalty: float = 1.0
) -> DataFrame:
    """Return test rows with predictions and per-feature contributions, for tickers with at least two training rows."""
    kernel_input = to_double_array(
        is_train().cast("double"),
        LABEL_COLUMN,
        *z_score_columns(feature_names, is_train()).values(),
    ).alias("block")
    train_count = (
        count_if(is_train()).over(Window.partitionBy("ticker")).alias("train_rows")
    )
    input_df = samples.select(
        *BAR_KEY, "close_price", LABEL_COLUMN, "split", train_count, kernel_input
    ).filter("train_rows >= 2")
    kernel = partial(ridge_terms, penalty=penalty)
    output_ddl = f"{PREDICTION_COLUMN} double, terms array<double>"
    return apply_to_groups(
        input_df, ["ticker"], ["trade_date"], "block", kernel, output_ddl
    ).filter(is_test())


def compute_permutation_errors(
    predictions_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the test MSE before and after permuting each feature within each ticker's test rows.

    Permuting a feature replaces a row's contribution (its term) with that of a random row. Averaged over all
    permutations, this raises a ticker's MSE by twice the term's variance plus twice its covariance with the residual.
    This closed form gives the exact mean in a single pass instead of many random permutations.
    """
    residual = col("residual")
    mse_increase = 2 * (var_pop("term") + covar_pop("term", residual))
    return (
        predictions_df.select(
            "ticker",
            (col(LABEL_COLUMN) - col(PREDICTION_COLUMN)).alias("residual"),
            posexplode("terms"),
        )
        .withColumnRenamed("col", "term")
        .groupBy("ticker", "pos")
        .agg(
            count("*").alias("rows"),
            avg(residual * residual).alias("mse"),
            mse_increase.alias("increase"),
        )
        .groupBy(lit(list(feature_names))[col("pos")].alias("feature"))
        .agg(
            expr("sum(rows * mse) / sum(rows) AS baseline_mse"),
            expr("sum(rows * (mse + increase)) / sum(rows) AS shuffled_mse"),
            expr("sum(rows * increase) / sum(rows) AS mse_increase"),
        )
    )
