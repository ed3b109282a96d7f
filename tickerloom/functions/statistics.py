"""Statistical aggregates that are safe on zero-variance and very small groups."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tickerloom.functions.numbers import TOLERANCE, clamp


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def has_variance(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Check whether the range of values in a group or window is at least the floating-point tolerance."""
    return (
        _apply_window(F.max(value), window) - _apply_window(F.min(value), window)
        >= TOLERANCE
    )


def stddev_or_null(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the population standard deviation over a group or window, or null if the values are constant."""
    return when(has_variance(value, window), _apply_window(stddev_pop(value), window))


def pearson_correlation(
    covariance: Column, x_stddev: Column, y_stddev: Column
) -> Column:
    """Compute the correlation from population moments. The built-in `corr` raises in ANSI mode on a constant column."""
    return clamp(try_divide(covariance, x_stddev * y_stddev), -1.0, 1.0)


def regression_metrics(actual_col: str, predicted_col: str) -> list[Column]:
    """Return the aggregates test_rows, mse, rmse, mae and r2. The r2 is null when all actual values are equal."""
    residual = col(actual_col) - col(predicted_col)
    mse = avg(residual * residual)
    return [
        count("*").alias("test_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(residual)).alias("mae"),
        when(
            F.max(actual_col) > F.min(actual_col),
            1 - try_divide(mse, var_pop(actual_col)),
        ).alias("r2"),
    ]
