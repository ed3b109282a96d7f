"""Deduplication by key and upsert change detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, max_by, row_number, struct, when

CHANGED_OUTCOMES = ("inserted", "modified")


def keep_latest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns, which must be non-null and break all ties.

    Each input partition is deduplicated before the shuffle, so a key may have any number of rows.
    """
    if len(order_by) > 1:
        return keep_latest_n(df, keys, order_by, 1)
    latest_values = [
        max_by(name, order_by[0]).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def keep_latest_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the top `count` rows per key by descending `order_by`. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order_by)))
    return df.withColumn("_rank", rank).filter(col("_rank") <= count).drop("_rank")


def merge_upsert_batch(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    update_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the batch rows merged with the target, each with an `outcome` of inserted, modified or unchanged.

    The batch must have unique keys. Columns present in the batch overwrite the target values, even with null. Columns
    in `update_conditions` are overwritten only where their condition holds for the batch row. All other columns keep
    their target values.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    joined_df = batch_df.join(
        target_df.select(*keys, struct(*value_cols).alias("_old")), list(keys), "left"
    )
    old_row = col("_old")

    def merge_column(name: str) -> Column:
        if name not in batch_df.columns:
            return old_row[name]
        return (
            when(update_conditions[name], col(name)).otherwise(old_row[name])
            if update_conditions and name in update_conditions
            else col(name)
        )

    merged_df = joined_df.select(
        *keys, *(merge_column(name).alias(name) for name in value_cols), old_row
    )
    outcome = (
        when(old_row.isNull(), "inserted")
        .when(old_row == struct(*value_cols), "unchanged")
        .otherwise("modified")
    )
    return merged_df.select(*target_df.columns, outcome.alias("outcome"))


def count_upsert_outcomes(merged_df: DataFrame, group_col: str) -> DataFrame:
    """Count the inserted, modified and total rows of an upsert batch per group."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in CHANGED_OUTCOMES
    ]
    return merged_df.groupBy(group_col).agg(*counts, F.count("*").alias("total"))


def with_upsert_outcomes(target_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add the upsert `outcome` to each target row, using 'untouched' for keys that were not in the batch."""
    keys = [name for name in outcomes_df.columns if name != "outcome"]
    return target_df.join(outcomes_df, keys, "left").fillna("untouched", "outcome")
