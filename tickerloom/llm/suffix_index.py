"""Incremental index of long repeated substrings, stored as levels of sparse suffix arrays (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-scanned against the existing levels. Levels with the same
number of batches are merged, like carries in a binary counter, so n batches produce at most log2(n) + 1 levels and an
entry is rewritten at most that many times. Each array is sharded by prefix hash, and a task processes one shard at a
time. Levels are bucketed by shard, so only the new batch is ever shuffled.

Suffixes are sorted by a stored prefix. Suffixes with equal prefixes (ties) are logged and deduplicated so that only
one stays in the index, which prevents a passage with millions of copies from skewing its shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tickerloom import folders
from tickerloom.llm.kernels.arrays import find_run_starts, iter_text_slices
from tickerloom.llm.kernels.suffixes import (
    deserialize_block,
    merge_scan,
    merged,
    hash_prefixes,
    sample_suffixes,
    split_ties,
    suffix_dtype,
    serialize_block,
)
from tickerloom.llm.workspace import BATCH_BYTES, BucketSpec, Workspace
from tickerloom.operators.joins import salted_join, union_all
from tickerloom.runtime import create_local_df, repartition_for_compute

MIN_LENGTH = 100
# Target amount of corpus text per shard.
SHARD_BYTES = 8 << 20
# Maximum number of blocks per sorted run. Higher shard counts take multiple passes, which keeps the blocks large.
FAN_OUT = 4096
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

SUFFIXES, TIES = "suffixes", "ties"
BLOCK_SCHEMA = "shard long, size long, block binary"
TYPED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, kind string"
TIE_SCHEMA = "doc_id long, start int, lead short, windows short, head long"


def _blocks(parts: Iterable[tuple[str, int, np.ndarray]]) -> pa.Table:
    rows = [
        {
            "shard": shard,
            "size": len(suffixes),
            "block": serialize_block(suffixes),
            "kind": kind,
        }
        for kind, shard, suffixes in parts
        if len(suffixes)
    ]
    schema = pa.schema(
        {
            "shard": pa.int64(),
            "size": pa.int64(),
            "block": pa.binary(),
            "kind": pa.string(),
        }
    )
    return pa.Table.from_pylist(rows, schema)


def _decode_blocks(
    blocks: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> Iterator[np.ndarray]:
    return (
        deserialize_block(block.as_buffer(), size.as_py(), dtype)
        for block, size in zip(blocks["block"], blocks["size"])
    )


def _split_run_into_blocks(
    run: np.ndarray, shards: int, width: int
) -> list[pa.RecordBatch]:
    """Split a sorted run into one block per `width` shards. Ties are only logged, so they can go to any one shard."""
    tie_shard = zlib.crc32(run["doc_id"].tobytes()) % shards
    run, ties = split_ties(run)
    shard_ids = hash_prefixes(run) % shards // width
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = find_run_starts(shard_ids[order])
    by_shard = zip(
        shard_ids[order[shard_starts]].tolist(),
        map(run.take, np.split(order, shard_starts[1:])),
    )
    return _blocks(
        chain([(TIES, tie_shard, ties)], ((SUFFIXES, *shard) for shard in by_shard))
    ).to_batches()


def _build_sorted_runs(texts_df: DataFrame, min_length: int, shards: int) -> DataFrame:
    """Build a suffix array for every few megabytes of a batch, and return its blocks by shard along with its ties."""
    dtype, width = suffix_dtype(min_length), 1
    while shards > width * FAN_OUT:
        width *= FAN_OUT

    def sort_suffixes(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], BATCH_BYTES):
                sampled = sample_suffixes(
                    batch["doc_id"][row_slice].to_numpy(), texts, min_length
                )
                yield from _split_run_into_blocks(merged(sampled, dtype), shards, width)

    def merge_runs(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.equal(batch["kind"], TIES))
            arrays = _decode_blocks(
                batch.filter(pc.equal(batch["kind"], SUFFIXES)), dtype
            )
            yield from _split_run_into_blocks(merged(arrays, dtype), shards, width)

    runs_df = texts_df.select("doc_id", "text").mapInArrow(
        partial(sort_suffixes, width=width), TYPED_BLOCK_SCHEMA
    )
    while width > 1:
        shuffled_df = repartition_for_compute(
            runs_df.withColumn("part", crc32("block") % width), "shard", "part"
        ).drop("part")
        width //= FAN_OUT
        runs_df = shuffled_df.sortWithinPartitions("shard").mapInArrow(
            partial(merge_runs, width=width), TYPED_BLOCK_SCHEMA
        )
    return runs_df


def _merge_and_scan_runs(
    blocks_df: DataFrame, min_length: int, new_level: int, levels_to_merge: list[int]
) -> DataFrame:
    """Merge the runs of `new_level`, scan them for ties against all other levels, then merge in `levels_to_merge`."""
    dtype = suffix_dtype(min_length)

    def scan_shard(shard: pa.Table) -> pa.Table:
        logged_ties, sorted_runs = (
            shard.filter(pc.equal(shard["kind"], kind)) for kind in (TIES, SUFFIXES)
        )
        arrays = list(
            zip(sorted_runs["level"].to_pylist(), _decode_blocks(sorted_runs, dtype))
        )
        new_suffixes, batch_ties = split_ties(
            merged([array for level, array in arrays if level == new_level], dtype)
        )
        ties = [batch_ties]
        for level, array in arrays:
            if level != new_level:
                new_suffixes, level_ties = merge_scan(new_suffixes, array)
                ties.append(level_ties)
        merged_suffixes = merged(
            [
                new_suffixes,
                *(array for level, array in arrays if level in levels_to_merge),
            ],
            dtype,
        )
        shard_id = shard["shard"][0].as_py()
        results = _blocks(
            [
                (SUFFIXES, shard_id, merged_suffixes),
                (TIES, shard_id, np.concatenate(ties)),
            ]
        )
        return pa.concat_tables(
            [results, logged_ties.drop_columns("level").cast(results.schema)]
        )

    return blocks_df.groupBy("shard").applyInArrow(scan_shard, TYPED_BLOCK_SCHEMA)


class SuffixIndex:
    """Multi-level suffix array index for matches of at least `min_length` bytes.

    Size `shards` at one per `SHARD_BYTES` of text that the index will eventually hold. With a `folder`, the index is
    persistent: reopening it with the same arguments resumes after the last completed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        shards: int,
        min_length: int = MIN_LENGTH,
        folder: str | None = None,
    ):
        if not 8 <= min_length < 1 << 15:
            raise ValueError("min_length must be from 8 to 32767 bytes")
        self.spark = spark
        self.shards = shards
        self.min_length = min_length
        self.tables = Workspace(
            spark, folder and f"{folder}/length-{min_length}-shards-{shards}"
        )
        self.buckets = BucketSpec(min(shards, MAX_BUCKETS), "shard")
        names = folders.entries(spark, self.tables.folder)
        steps = sorted(
            int(name.removeprefix("level-"))
            for name in names
            if name.startswith("level-")
        )
        self._next_step = max(steps, default=0) + 1
        # The step that added each batch. Interrupted steps are skipped.
        self._steps = [
            step
            for step in steps
            if folders.is_complete(spark, self.tables.path(f"level-{step}"))
        ]

    @property
    def levels(self) -> dict[int, int]:
        """Mapping from the step that wrote each level to the level's batch count, which is a power of two."""
        num_batches = len(self._steps)
        sizes = (
            1 << bit
            for bit in reversed(range(num_batches.bit_length()))
            if num_batches >> bit & 1
        )
        return {self._steps[num_batches // size * size - 1]: size for size in sizes}

    def _level(self, step: int) -> DataFrame:
        blocks_df = self.tables.read_buckets(
            f"level-{step}/kind={SUFFIXES}", BLOCK_SCHEMA, self.buckets
        )
        return blocks_df.withColumns({"kind": lit(SUFFIXES), "level": lit(step)})

    def add(self, texts_df: DataFrame) -> None:
        """Index a batch with columns `doc_id` (long) and `text`. The ids must be new, unique and non-null."""
        step, levels = self._next_step, self.levels
        self._next_step += 1
        num_batches = len(self._steps) + 1
        levels_to_merge = [
            level for level, size in levels.items() if size < num_batches & -num_batches
        ]
        runs_df = _build_sorted_runs(texts_df, self.min_length, self.shards).withColumn(
            "level", lit(step)
        )
        blocks_df = union_all(
            [runs_df.repartition(*self.buckets), *map(self._level, levels)]
        )
        merged_df = _merge_and_scan_runs(
            blocks_df, self.min_length, step, levels_to_merge
        )
        self.tables.write_buckets(
            f"level-{step}", merged_df, self.buckets, partition_by="kind"
        )
        self._steps.append(step)
        for level in levels_to_merge:
            self.tables.release(f"level-{level}/kind={SUFFIXES}")

    def ties(self, last_batch_only: bool = False) -> DataFrame:
        """Return the suffixes that share their prefix with another suffix. The result may contain duplicates.

        The columns are `doc_id`, `start`, `lead`, `windows` and `head`, a hash of the shared prefix. Every occurrence
        of a window that is repeated in the index is anchored by one of these suffixes. With `last_batch_only`, this
        guarantee covers only the windows that occur in the last batch.
        """
        dtype = suffix_dtype(self.min_length)

        def decode_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ties in _decode_blocks(batch, dtype):
                    position_columns = {
                        name: np.ascontiguousarray(ties[name])
                        for name in dtype.names[1:]
                    }
                    yield pa.record_batch(
                        position_columns | {"head": hash_prefixes(ties)}
                    )

        def read_ties(steps: list[int]) -> DataFrame:
            level_dfs = (
                self.spark.read.schema(TYPED_BLOCK_SCHEMA).parquet(
                    self.tables.path(f"level-{step}")
                )
                for step in steps
            )
            blocks_df = union_all(
                [create_local_df(self.spark, [], TYPED_BLOCK_SCHEMA), *level_dfs]
            )
            return blocks_df.filter(col("kind") == TIES).mapInArrow(
                decode_ties, TIE_SCHEMA
            )

        if not last_batch_only:
            return read_ties(self._steps)
        prefix_hashes_df = read_ties(self._steps[-1:]).select("head").distinct()
        return salted_join(
            read_ties(self._steps),
            prefix_hashes_df,
            ["head"],
            ["doc_id", "start"],
            "semi",
        )

    def release_levels(self) -> None:
        """Delete the suffix arrays if the index has no `folder`. `ties` still works, but no more batches can be added."""
        for level in self.levels:
            self.tables.release(f"level-{level}/kind={SUFFIXES}")

    def close(self) -> None:
        """Delete the stored data if the index has no `folder`, after which it cannot be used."""
        for step in self._steps:
            self.tables.release(f"level-{step}")
