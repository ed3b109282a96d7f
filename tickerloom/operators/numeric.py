"""Feature scaling and helpers for applying numerical kernels to rows or groups of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tickerloom.functions.statistics import has_variance
from tickerloom.functions.trailing import ticker_date_window
from tickerloom.kernels.arrow import (
    KERNEL_INPUT_COLUMN,
    Kernel,
    make_batch_udf,
    make_group_udf,
)


def to_double_array(*values: Column | str) -> Column:
    """Combine the values into an array of doubles."""
    return array(*values).cast("array<double>")


def z_score_columns(
    columns: Sequence[str], fit_condition: Column | None = None, population: bool = True
) -> dict[str, Column]:
    """Return a per-ticker z-score expression for each column. The score is 0 where the variance is zero.

    With `fit_condition`, the mean and standard deviation are computed from matching rows only and applied to all rows.
    """
    ticker_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stddev = stddev_pop if population else stddev_samp

    def standardize(value: Column) -> Column:
        fit_value = value if fit_condition is None else when(fit_condition, value)
        z_score = try_divide(
            value - avg(fit_value).over(ticker_window),
            stddev(fit_value).over(ticker_window),
        )
        return when(has_variance(fit_value, ticker_window), z_score).otherwise(0.0)

    return {name: standardize(col(name).cast("double")) for name in columns}


def _build_output_schema(df: DataFrame, output_ddl: str) -> StructType:
    return StructType(
        [*df.drop(KERNEL_INPUT_COLUMN).schema, *StructType.fromDDL(output_ddl)]
    )


def apply_to_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    kernel: Kernel,
    output_ddl: str,
) -> DataFrame:
    """Apply the kernel to each group, replacing the array column `input_col` with the columns in `output_ddl`.

    Each group is loaded into memory, so its size must be bounded, e.g. one ticker's daily rows or a fixed-size block.
    """
    df = df.withColumnRenamed(input_col, KERNEL_INPUT_COLUMN)
    return df.groupBy(*group_by).applyInArrow(
        make_group_udf(kernel, order_by), _build_output_schema(df, output_ddl)
    )


def apply_to_rows(
    df: DataFrame, input_col: str, kernel: Kernel, output_ddl: str
) -> DataFrame:
    """Apply a row-wise kernel, replacing the array column `input_col` with the columns in `output_ddl`."""
    df = df.withColumnRenamed(input_col, KERNEL_INPUT_COLUMN)
    return df.mapInArrow(make_batch_udf(kernel), _build_output_schema(df, output_ddl))
