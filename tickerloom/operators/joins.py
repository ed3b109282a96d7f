"""Join helpers that handle data skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from tickerloom.runtime import reliable_checkpoint, get_shuffle_partitions

# Lookup rows hold a short key and a few numbers, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Keys with fewer rows are never worth salting, however small the table.
MIN_HOT_KEY_ROWS = 64
# Several large keys may hash to the same partition, so keep each salt bucket well below the partition size.
SALT_BUCKETS_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more rows than one salt bucket (an eighth of a partition), or None if there are none.

    `_salts` is the number of buckets a key needs. There cannot be more hot keys than buckets, so the result is
    marked for broadcast.
    """
    spark = df.sparkSession
    bucket_size = max(
        MIN_HOT_KEY_ROWS,
        df.count() // (get_shuffle_partitions(spark) * SALT_BUCKETS_PER_PARTITION),
    )
    salt_counts_df = df.groupBy(*keys).agg(
        ceil(count("*") / bucket_size).cast("int").alias("_salts")
    )
    hot_keys = salt_counts_df.filter(col("_salts") > 1).toArrow()
    return (
        broadcast(spark.createDataFrame(hot_keys, salt_counts_df.schema))
        if len(hot_keys)
        else None
    )


def with_salt(
    df: DataFrame, hot_keys_df: DataFrame | None, spread_by: Sequence[str]
) -> DataFrame:
    """Add `_salt`: 1 to `_salts` for hot keys, based on the hash of `spread_by`, and 0 for all other keys."""
    if hot_keys_df is None:
        return df.withColumn("_salt", lit(0))
    salt = coalesce(pmod(F.hash(*spread_by), "_salts") + 1, lit(0))
    return (
        df.join(hot_keys_df, hot_keys_df.columns[:-1], "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join two large DataFrames, where `df` may be skewed and `lookup_df` has few rows per key.

    Only hot keys are salted, using the `spread_by` columns, and only their lookup rows are replicated. A streaming
    DataFrame cannot be counted, so pass a batch DataFrame with a similar key distribution as `like`.
    """
    hot_keys_df = find_hot_keys(df if like is None else like, keys)
    if hot_keys_df is None:
        return df.join(lookup_df, list(keys), how)
    salts = coalesce(sequence(lit(1), "_salts"), array(lit(0)))
    replicated_df = (
        lookup_df.join(hot_keys_df, list(keys), "left")
        .withColumn("_salt", explode(salts))
        .drop("_salts")
    )
    return (
        with_salt(df, hot_keys_df, spread_by)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup table with one row per key and a known row count."""

    rows: DataFrame
    size: int
    broadcast_rows: int = MAX_BROADCAST_ROWS

    @classmethod
    def of(cls, df: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS) -> Lookup:
        """Create a lookup from a DataFrame that is cheap to recompute."""
        return cls(df, df.count(), broadcast_rows)

    @classmethod
    def computed(cls, df: DataFrame) -> Lookup:
        """Create a lookup from an expensive DataFrame, checkpointing it so that it is computed only once."""
        return cls.of(reliable_checkpoint(df))

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size <= self.broadcast_rows

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply a filter or projection. Neither can add rows, so `size` remains a valid upper bound."""
        return replace(self, rows=transform(self.rows))

    def attach_to(
        self,
        df: DataFrame,
        *keys: str,
        spread_by: Sequence[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join the lookup onto `df`, using a broadcast join if it is small and `salted_join` otherwise."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), "left")
        return salted_join(df, self.rows, keys, spread_by or df.columns, like=like)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
