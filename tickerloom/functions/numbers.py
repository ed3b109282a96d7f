"""Numeric parsing and safe arithmetic. Undefined results become null rather than NaN or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, try_divide, when

# Differences up to this size are treated as floating-point error in threshold and variance checks.
TOLERANCE = 1e-9

DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def is_price(value: Column | str) -> Column:
    """Check whether the value is finite and positive, using two comparisons that allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_whole(text: Column) -> Column:
    """Parse an integer string as a bigint without loss of precision, or return null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_percent(text: Column) -> Column:
    """Parse a percentage string such as '1.5%' as 1.5, or return null if invalid."""
    return parse_decimal(replace(text, lit("%")))


def truncate(value: Column) -> Column:
    """Truncate the value to a bigint, or return null on overflow."""
    return value.try_cast("bigint")


def relative_change(value: Column, base: Column) -> Column:
    """Return the fractional change from `base` to `value`, or null if `base` is 0."""
    return try_divide(value, base) - 1


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `value`, or null if `base` is 0."""
    return try_divide(value - base, base) * 100


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check whether the value exceeds `threshold` by more than the floating-point tolerance."""
    return value - threshold > TOLERANCE


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def row_mean(*values: Column) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    return try_divide(
        sum(zero_if_null(value) for value in values),
        sum(value.isNotNull().cast("int") for value in values),
    )
