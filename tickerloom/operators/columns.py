"""Helpers for renaming, selecting and cleaning DataFrame columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit
from pyspark.sql.types import NumericType

from tickerloom.functions.numbers import finite
from tickerloom.functions.text import LIST_NUMBER_PATTERN
from tickerloom.operators.joins import Lookup

# Maps vendor price field names to bar column names.
BAR_FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}
BAR_KEY = ("ticker", "trade_date")
BAR_PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*BAR_PRICES, "volume")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def get_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of all numeric columns, integral and fractional, in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename vendor price columns to the standard names, e.g. '4. close' and 'Close' both become close_price.

    If several columns map to the same name, keep the one whose name was already normalized, otherwise the first.
    """
    renames = {"date": "trade_date", "symbol": "ticker", **BAR_FIELDS}
    source_positions: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        normalized = (
            re.sub(LIST_NUMBER_PATTERN, "", name.strip()).lower().replace(" ", "_")
        )
        target = renames.get(normalized, normalized)
        if target not in source_positions or (
            name == normalized and df.columns[source_positions[target]] != target
        ):
            source_positions[target] = position
    positional_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return positional_df.select(
        *(
            col(f"c{position}").alias(target)
            for target, position in source_positions.items()
        )
    )


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values in the given columns with null."""
    return df.withColumns({name: finite(name) for name in columns})


def impute_means(
    df: DataFrame, columns: Sequence[str], group_col: str = "ticker"
) -> DataFrame:
    """Impute null, NaN and infinite values with the group mean (0 if none) and count them in `imputed_values`.

    The means are aggregated and joined back because a window would send all rows of a skewed group to one task.
    """
    finite_values = {name: finite(col(name).cast("double")) for name in columns}
    means_df = df.groupBy(group_col).agg(
        *(avg(value).alias(f"mean_{name}") for name, value in finite_values.items())
    )
    imputed_cols = {
        name: coalesce(value, col(f"mean_{name}"), lit(0.0))
        for name, value in finite_values.items()
    }
    imputed_cols["imputed_values"] = sum(
        value.isNull().cast("int") for value in finite_values.values()
    )
    return (
        Lookup.computed(means_df)
        .attach_to(df, group_col)
        .withColumns(imputed_cols)
        .select(*df.columns, "imputed_values")
    )
