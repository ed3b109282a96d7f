"""Skew-tolerant window operations on series of any length, such as all ticks of a heavily traded symbol.

Series lengths are counted first. Short series use a single shuffle and a regular window. Long series are never
partitioned by key alone: range partitioning splits them into evenly sized chunks regardless of their distribution over
time, and one summary row per chunk propagates counts and values across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tickerloom.operators.joins import Lookup, union_all
from tickerloom.runtime import (
    reliable_checkpoint,
    get_shuffle_partitions,
    repartition_for_compute,
)

BLOCK_ROWS = 65_536


def split_by_series_length(
    df: DataFrame, key: str, block_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into series that fit in one block and longer series. The latter is None if there are none."""
    long_keys = Lookup.computed(
        df.groupBy(key)
        .agg(count("*").alias("_length"))
        .filter(col("_length") > block_rows)
    )
    if not long_keys.size:
        return df, None
    joined_df = long_keys.attach_to(df, key)
    return tuple(
        joined_df.filter(f"_length IS {null_check}").select(*df.columns)
        for null_check in ("NULL", "NOT NULL")
    )


def _sort_into_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort, adding `_chunk` (the partition ID) and `_serial` (consecutive within a chunk).

    Spark resamples the range boundaries on every execution, so the result is checkpointed to keep the chunks stable.
    """
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    id_cols = {"_chunk": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return reliable_checkpoint(sorted_df.withColumns(id_cols))


def with_row_number(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each series. `order_by` must break all ties."""
    chunks_df = _sort_into_chunks(df, [*partition_by, *order_by])
    sizes_df = chunks_df.groupBy(*partition_by, "_chunk").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    last_position = F.sum("_rows").over(
        Window.partitionBy(*partition_by).orderBy("_chunk")
    )
    offsets = Lookup.computed(
        sizes_df.select(
            *partition_by, "_chunk", (last_position - col("_last")).alias("_shift")
        )
    )
    position = col("_serial") + col("_shift")
    return offsets.attach_to(chunks_df, *partition_by, "_chunk").select(
        *df.columns, position.alias(output_col)
    )


def split_into_blocks(
    df: DataFrame, position_col: str, context_rows: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Assign a `block` by position, copying each block's last `context_rows` rows into the next as `is_context`."""
    block_rows = max(block_rows, context_rows)
    primary_block = floor((col(position_col) - 1) / block_rows)
    last_block = floor((col(position_col) - 1 + context_rows) / block_rows)
    return df.withColumn(
        "block", explode(sequence(primary_block, last_block))
    ).withColumn("is_context", col("block") != primary_block)


def apply_window_in_blocks(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    context_rows: int,
    window_fn: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run a window computation with a lookback of at most `context_rows` rows, in blocks of bounded size.

    `window_fn(df, partition_columns, order_columns)` adds the computed columns. The result is the same as running it
    over each full series, plus a `position` column. Exact duplicates are dropped; `order_by` must break all other ties.
    """
    short_df, long_df = split_by_series_length(df, key, block_rows)
    position = (
        row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    short_result_df = window_fn(
        repartition_for_compute(short_df, key)
        .distinct()
        .withColumn("position", position),
        [key],
        order_by,
    )
    if long_df is None:
        return short_result_df
    blocks_df = split_into_blocks(
        with_row_number(long_df.distinct(), [key], order_by, "position"),
        "position",
        context_rows,
        block_rows,
    )
    long_result_df = window_fn(
        repartition_for_compute(blocks_df, key, "block"), [key, "block"], ["position"]
    )
    return short_result_df.unionByName(
        long_result_df.filter(~col("is_context")).drop("block", "is_context")
    )


def _forward_fill_across_chunks(
    timeline_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Forward-fill `_state` in long series, seeding each chunk with a row holding the last state of earlier chunks."""
    chunks_df = _sort_into_chunks(timeline_df, [key, *order_by]).drop(*order_by)
    last_state = last("_state", ignorenulls=True)
    preceding_chunks_window = (
        Window.partitionBy(key)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_window = (
        Window.partitionBy(key, "_chunk")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seed_df = (
        chunks_df.groupBy(key, "_chunk")
        .agg(
            max_by("_state", when(col("_state").isNotNull(), col("_serial"))).alias(
                "_state"
            )
        )
        .select(
            key,
            "_chunk",
            lit(-1).alias("_serial"),
            last_state.over(preceding_chunks_window).alias("_state"),
        )
    )
    return union_all([chunks_df, seed_df]).withColumn(
        "_state", last_state.over(chunk_window)
    )


def asof_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time, or to nulls if there is none.

    Each order is a (time column, tie-breaker ID) pair; `states` may contain exact duplicates. Both sides are unioned
    into one sorted timeline and the state is forward-filled, which avoids a range join. Events with a null time match
    no state.
    """

    def to_timeline(
        df: DataFrame, side: int, order_by: tuple[str, str], payload_col: str
    ) -> DataFrame:
        payload = struct(*(column for column in df.columns if column != key)).alias(
            payload_col
        )
        sort_keys = (
            col(order_by[0]).alias("_time"),
            lit(side).alias("_side"),
            col(order_by[1]).alias("_id"),
        )
        return df.select(key, *sort_keys, payload)

    valid_states_df = states.filter(col(state_order[0]).isNotNull())
    timeline_dfs = [
        to_timeline(valid_states_df, 0, state_order, "_state"),
        to_timeline(events, 1, event_order, "_event"),
    ]
    short_df, long_df = split_by_series_length(union_all(timeline_dfs), key, block_rows)

    order_by = ["_time", "_side", "_id"]
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_dfs = [
        short_df.withColumn(
            "_state", last("_state", ignorenulls=True).over(cumulative_window)
        )
    ]
    if long_df is not None:
        filled_dfs.append(
            _forward_fill_across_chunks(long_df.distinct(), key, order_by)
        )
    return (
        union_all(filled_dfs)
        .filter(col("_event").isNotNull())
        .select(key, "_event.*", "_state.*")
    )
