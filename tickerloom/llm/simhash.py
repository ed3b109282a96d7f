"""Detect near-duplicate documents using SimHash fingerprints and a self-join of binary tries.

Fingerprints within Hamming distance d match exactly in at least one of d + 1 blocks. Each block has its own trie, with
the bits rotated so that the block is the prefix and must match exactly, which lets the subtrees below it be joined
independently. Node pairs too large for one task are expanded with Spark joins; the rest are traversed down to the
leaves within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from tickerloom.llm.components import connected_components
from tickerloom.llm.corpus import (
    decode_id,
    prepare_keyed_texts,
    extract_lowercase_words,
    deduplicate_by_id,
    exclude_ids,
)
from tickerloom.llm.kernels.arrays import find_run_starts, rebatch_by_group
from tickerloom.llm.kernels.trie import find_close_pairs, find_component_roots
from tickerloom.llm.workspace import materialize
from tickerloom.operators.joins import salted_join, union_all
from tickerloom.runtime import repartition_for_compute

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
NODE_CAPACITY = 100_000
# Number of trie levels to descend per iteration when splitting a node that exceeds capacity.
TRIE_STRIDE = 4
NODE_PAIR_COLUMNS = ["trie", "depth", "left", "right"]


def compute_fingerprints(
    texts: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and `fingerprint`, the bitwise majority of the shingles' XXH64 hashes. Ids must be unique."""
    words = texts.select(
        "doc_id", extract_lowercase_words("text", WORD_PATTERN).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))
    shingle = concat_ws(
        " ",
        *(get("words", col("start") + (offset - 1)) for offset in range(shingle_words)),
    )
    shingle_hash = when(size("words") > 0, xxhash64(shingle)).otherwise(0)
    hashes = words.withColumn("start", explode(starts)).select(
        "doc_id", shingle_hash.alias("hash")
    )
    # Each sum packs the counters for two bit positions into its low and high 32 bits.
    lanes = [
        F.sum(shiftright("hash", bit).bitwiseAND(1 | 1 << 32)).alias(f"lane_{bit}")
        for bit in range(32)
    ]
    bit_counts = hashes.groupBy("doc_id").agg(count("*").alias("shingles"), *lanes)

    def compute_majority_bit(bit: int) -> Column:
        n_ones = shiftright(f"lane_{bit % 32}", bit // 32 * 32).bitwiseAND(0xFFFFFFFF)
        return shiftleft((n_ones > shiftright("shingles", 1)).cast("long"), bit)

    bits = array(*map(compute_majority_bit, range(64)))
    return bit_counts.select(
        "doc_id",
        aggregate(bits, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "fingerprint"
        ),
    )


def _assign_trie_nodes(keys: DataFrame, depth: int) -> DataFrame:
    return keys.withColumns(
        {"depth": lit(depth), "node": shiftrightunsigned("key", 64 - depth)}
    )


def _summarize_nodes(keys: DataFrame, depth: int, capacity: int) -> DataFrame:
    return (
        _assign_trie_nodes(keys, depth)
        .groupBy("trie", "node")
        .agg((count("*") > capacity).alias("crowded"))
    )


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, stride: int, max_distance: int
) -> DataFrame:
    """Return the node pairs `stride` levels below `pairs` whose Hamming distance is at most `max_distance`."""
    children = children.withColumn("parent", shiftrightunsigned("node", stride))

    def join_children(df: DataFrame, side: str) -> DataFrame:
        side_children = children.select(
            "trie",
            "parent",
            col("node").alias(side),
            col("crowded").alias(f"{side}_crowded"),
        )
        return (
            df.withColumnRenamed(side, "parent")
            .join(side_children, ["trie", "parent"])
            .drop("parent")
        )

    left, right = col("left"), col("right")
    child_pairs = reduce(
        join_children, ["left", "right"], pairs.select("trie", "left", "right")
    )
    child_pairs = child_pairs.filter(
        (left <= right) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
    )
    return child_pairs.select(
        "trie",
        left,
        right,
        (col("left_crowded") | col("right_crowded")).alias("crowded"),
    )


def _join_keys_to_pairs(
    pairs: DataFrame, keys: DataFrame, depth: int, how: str
) -> DataFrame:
    """Join each key to the node pairs that include its ancestor node at `depth`."""
    pair_nodes = pairs.select(
        "trie",
        "left",
        "right",
        explode(array_distinct(array("left", "right"))).alias("node"),
    )
    return salted_join(
        _assign_trie_nodes(keys, depth), pair_nodes, ["trie", "node"], ["key"], how
    )


def _partition_node_pairs(
    keys: DataFrame, depth: int, max_distance: int, capacity: int
) -> Iterator[DataFrame]:
    """Yield the keys under each node pair to traverse, splitting nodes until none has more than `capacity` keys."""
    self_pair_columns = {"left": col("node"), "right": col("node")}
    oversized_pairs = materialize(
        _summarize_nodes(keys, depth, capacity)
        .filter("crowded")
        .withColumns(self_pair_columns)
    )
    keys_within_capacity = (
        _assign_trie_nodes(keys, depth)
        if oversized_pairs.isEmpty()
        else _join_keys_to_pairs(oversized_pairs, keys, depth, "anti")
    )
    yield keys_within_capacity.withColumns(self_pair_columns)
    while not oversized_pairs.isEmpty():
        keys = materialize(_join_keys_to_pairs(oversized_pairs, keys, depth, "semi"))
        # At most two keys share a 63-bit prefix, so the loop ends before a node id needs the sign bit.
        stride = min(TRIE_STRIDE, 63 - depth)
        depth += stride
        pairs = materialize(
            _expand_child_pairs(
                oversized_pairs,
                _summarize_nodes(keys, depth, capacity),
                stride,
                max_distance,
            )
        )
        yield _join_keys_to_pairs(pairs.filter(~col("crowded")), keys, depth, "inner")
        oversized_pairs = pairs.filter("crowded")


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    node_capacity: int = NODE_CAPACITY,
) -> DataFrame:
    """Build edges (`high` > `low`) between the `id`s of distinct `fingerprint`s.

    The edges have the same connected components as the graph of all pairs within Hamming distance `max_distance`. Each
    task reduces the pairs it finds to one edge per key, so dense clusters do not emit every pair.
    """
    if not 0 <= max_distance < 32 or node_capacity < 2:
        raise ValueError(
            "max_distance must be from 0 to 31, and node_capacity at least 2"
        )
    block_bits = 64 // (max_distance + 1)
    rotations = [
        shiftleft("fingerprint", shift).bitwiseOR(
            shiftrightunsigned("fingerprint", (64 - shift) % 64)
        )
        for shift in range(0, block_bits * (max_distance + 1), block_bits)
    ]
    keys = fingerprints.select("id", posexplode(array(*rotations)).alias("trie", "key"))
    pair_keys = union_all(
        _partition_node_pairs(keys, block_bits, max_distance, node_capacity)
    )
    pair_keys = pair_keys.select(
        *NODE_PAIR_COLUMNS, (col("node") == col("left")).alias("is_left"), "key", "id"
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, NODE_PAIR_COLUMNS):
            starts = find_run_starts(
                *(batch[name].to_numpy() for name in NODE_PAIR_COLUMNS)
            )
            stops = np.append(starts[1:], len(batch))
            left_stops = starts + np.add.reduceat(
                batch["is_left"].cast(pa.int64()).to_numpy(), starts
            )
            node_pairs = np.column_stack(
                [
                    starts,
                    left_stops,
                    np.where(left_stops < stops, left_stops, starts),
                    stops,
                ]
            )
            ids, ranks = np.unique(batch["id"].to_numpy(), return_inverse=True)
            close_pairs = find_close_pairs(
                batch["key"].to_numpy().view(np.uint64),
                node_pairs,
                block_bits,
                max_distance,
            )
            roots = ids[
                find_component_roots(
                    len(ids), (ranks[pair_indices] for pair_indices in close_pairs)
                )
            ]
            yield pa.record_batch({"high": ids[roots < ids], "low": roots[roots < ids]})

    return (
        repartition_for_compute(pair_keys, *NODE_PAIR_COLUMNS)
        .sortWithinPartitions(*NODE_PAIR_COLUMNS, "key")
        .mapInArrow(find_partition_edges, "high long, low long")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (a long) and `component_id`, the smallest id in its cluster.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every occurrence of a shingle counts, a tied bit is
    set to 0, and a text shorter than `shingle_words` forms one shingle. Null or blank texts have fingerprint 0 and are
    clustered like any other. Fingerprints are deduplicated before the join. Rows with the same id are deduplicated,
    keeping the greatest text; a null id sorts last. Empty input produces empty output.
    """
    fingerprints = materialize(
        compute_fingerprints(prepare_keyed_texts(docs), shingle_words)
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    components = connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "id")
    clusters = distinct_fingerprints.join(components, "id", "left")
    clusters = clusters.select(
        "fingerprint", coalesce("component", "id").alias("component_id")
    )
    clustered_docs = salted_join(fingerprints, clusters, ["fingerprint"], ["doc_id"])
    return clustered_docs.select(
        decode_id("doc_id"), "fingerprint", decode_id("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, preserving all columns."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    duplicates = clusters.filter(~col("doc_id").eqNullSafe(col("component_id")))
    return exclude_ids(deduplicate_by_id(docs), duplicates)
