"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tickerloom.llm.corpus import map_texts
from tickerloom.llm.kernels.bins import best_two_fit
from tickerloom.llm.tokenizing import ID_BYTES, pack_token_ids, broadcast_encoder
from tickerloom.llm.workspace import materialize
from tickerloom.runtime import repartition_for_compute

SEQUENCE_CAPACITY = 2048
PIECES_PER_GROUP = 16_384


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces of `capacity` tokens plus a remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    unsigned 32-bit integers). A null or empty text produces one piece containing only `end_id`. Each row is treated
    as a document, even if its id is null or duplicated. Empty input produces empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    encoded = docs.select(
        "doc_id",
        map_texts(lambda texts: pack_token_ids(*get_encoder()(texts)), "binary").alias(
            "all_ids"
        ),
    )
    n_tokens = (F.length("all_ids") / ID_BYTES).cast("long")
    starts = posexplode(
        sequence(lit(0).cast("long"), n_tokens - 1, lit(capacity))
    ).alias("piece", "start")
    ids = substring(
        "all_ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    length = least(n_tokens - col("start"), lit(capacity))
    return encoded.select("*", starts).select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` (contiguous from 0) using best-two-fit bin packing.

    `pieces` must have `doc_id`, `piece` and `length`. Other columns are preserved, except that `sequence_id` and
    `offset` are overwritten. Packing uses only the lengths and runs in hash-partitioned groups of about `group_pieces`
    pieces, so each group reflects the corpus's length distribution and ends with one partially filled sequence. Ties
    in length are broken by id, duplicate rows are packed separately, and a null length counts as 0. A piece longer
    than `capacity` raises an error.
    """
    indexed = pieces.drop("sequence_id", "offset").select(struct("*").alias("item"))
    indexed = materialize(indexed.withColumn("row", monotonically_increasing_id()))
    num_groups = max(1, math.ceil(indexed.count() / group_pieces))
    group_id = pmod(xxhash64("row"), lit(num_groups)).alias("group")
    piece_lengths = indexed.select(
        group_id, "row", "item.doc_id", "item.piece", "item.length"
    )

    def pack_group(items: pa.Table) -> pa.Table:
        items = items.sort_by(
            [(name, "descending") for name in ("doc_id", "piece", "row")]
        )
        row_ids = items["row"].to_pylist()
        lengths = items["length"].fill_null(0).to_pylist()
        placements = [
            (row_ids[index], sequence_id, offset)
            for sequence_id, bin_indices in enumerate(
                best_two_fit(lengths, capacity), items["group"][0].as_py() << 32
            )
            for index, offset in zip(
                bin_indices,
                accumulate((lengths[index] for index in bin_indices), initial=0),
            )
        ]
        return pa.table(
            [list(column) for column in zip(*placements)],
            ["row", "sequence_id", "offset"],
        )

    assignments = (
        repartition_for_compute(piece_lengths, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "row long, sequence_id long, offset long")
    )
    return indexed.join(assignments, "row").select("item.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `length`, `ids` and `pieces` (attention mask boundaries)."""
    parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts", lit(b""), lambda acc, part: concat(acc, part.ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
