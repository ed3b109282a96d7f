"""Store token ids on disk, compressed to near their entropy, with random access.

A token store is a directory of two Parquet tables. `code` holds the length in `bits` of each `id`'s canonical Huffman
code. `segments` is partitioned by `doc_id` range, with one row per few megabytes of consecutive documents:

- `start`, `stop`: the segment's offsets in the token stream of all documents;
- `doc_ids`, `lengths`: its documents and their token counts;
- `bits`: its encoded token ids, most significant bit first;
- `block_tokens`, `checkpoints`: the tokens per block and each block's bit offset. Blocks decode independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    format_string,
    inline,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.corpus import cache_per_worker
from tickerloom.llm.kernels.arrays import prefix_sums, iter_text_slices
from tickerloom.llm.kernels.huffman import CanonicalCode, compute_code_lengths
from tickerloom.llm.tokenizing import pack_token_ids, broadcast_encoder
from tickerloom.llm.workspace import PARQUET_OPTIONS, Workspace
from tickerloom.runtime import get_shuffle_partitions

MAX_BITS = 18
BLOCK_TOKENS = 512

CODE_SCHEMA = "id long, bits long"
SEGMENT_LOCATION_SCHEMA = (
    "shard int, start long, stop long, doc_ids array<long>, lengths array<long>"
)
PLAIN_SEGMENT_SCHEMA = f"{SEGMENT_LOCATION_SCHEMA}, id_type string, ids binary, distinct_ids array<long>, counts array<long>"
CODED_SEGMENT_SCHEMA = (
    f"{SEGMENT_LOCATION_SCHEMA}, bits binary, block_tokens int, checkpoints array<long>"
)

Batches = Iterator[pa.RecordBatch]


def _build_plain_segments(
    docs_df: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize the sorted documents into uncompressed segments with token frequencies. Offsets are shard-relative."""
    get_encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_path, end_id)
    schema = to_arrow_schema(StructType.fromDDL(PLAIN_SEGMENT_SCHEMA))

    def tokenize(batches: Batches) -> Batches:
        start = 0
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                ids, offsets = get_encoder()(texts)
                counts = np.bincount(ids)
                id_type = np.min_scalar_type(len(counts))
                segment = {
                    "shard": batch["shard"][:1],
                    "start": [start],
                    "stop": [start + len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(texts)], batch["doc_id"][row_slice]
                    ),
                    "lengths": [np.diff(offsets)],
                    "id_type": [id_type.str],
                    "ids": [ids.astype(id_type).tobytes()],
                    "distinct_ids": [np.flatnonzero(counts)],
                    "counts": [counts[counts > 0]],
                }
                yield pa.record_batch(segment, schema=schema)
                start += len(ids)

    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(docs_df.sparkSession), "doc_id"
    )
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", spark_partition_id()
    )
    return sorted_df.mapInArrow(tokenize, PLAIN_SEGMENT_SCHEMA)


def _fit_code_lengths(segments_df: DataFrame, max_bits: int) -> pa.Table:
    """Compute code lengths from token frequencies. With one row per id in use, the vocabulary bounds the table size."""
    id_counts_df = segments_df.select(
        inline(arrays_zip("distinct_ids", "counts")).alias("id", "count")
    )
    counts = (
        id_counts_df.groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("id")
    )
    return pa.table(
        {
            "id": counts["id"],
            "bits": compute_code_lengths(counts["count"].to_numpy(), max_bits),
        }
    )


def _compute_shard_offsets(segments_df: DataFrame) -> dict[int, int]:
    """Map each shard to the total number of tokens in the preceding shards."""
    sizes = (
        segments_df.groupBy("shard")
        .agg(F.max("stop").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    return dict(
        zip(sizes["shard"].to_pylist(), prefix_sums(sizes["size"].to_numpy()).tolist())
    )


def _broadcast_code(
    spark: SparkSession, code_lengths: pa.Table
) -> Callable[[], CanonicalCode]:
    return cache_per_worker(
        spark,
        CanonicalCode,
        code_lengths["id"].to_numpy(),
        code_lengths["bits"].to_numpy(),
    )


def _rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = MAX_BITS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize every text, append `end_id`, and write a new token store at `path` in ascending order of `doc_id`.

    A null or empty text is stored as just `end_id`, and long texts are never split. Every row becomes a document: null
    ids sort first, and rows with duplicate ids are ordered by text. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    workspace = Workspace(docs_df.sparkSession)
    segments_df = workspace.write(
        "plain", _build_plain_segments(docs_df, tokenizer_path, end_id)
    )
    code_lengths = _fit_code_lengths(segments_df, max_bits)
    shard_offsets = _compute_shard_offsets(segments_df)
    get_code = _broadcast_code(spark, code_lengths)
    schema = to_arrow_schema(StructType.fromDDL(CODED_SEGMENT_SCHEMA))

    def compress(batches: Batches) -> Batches:
        for row in _rows(batches):
            ids = np.frombuffer(row["ids"][0].as_buffer(), row["id_type"][0].as_py())
            bits, checkpoints = get_code().encode(ids, block_tokens)
            start = shard_offsets[row["shard"][0].as_py()] + row["start"][0].as_py()
            location_columns = [
                row["shard"],
                [start],
                [start + len(ids)],
                row["doc_ids"],
                row["lengths"],
            ]
            yield pa.record_batch(
                [*location_columns, [bits], [block_tokens], [checkpoints]],
                schema=schema,
            )

    encoded_df = segments_df.drop("distinct_ids", "counts").mapInArrow(
        compress, CODED_SEGMENT_SCHEMA
    )
    output_df = encoded_df.withColumn(
        "shard", format_string("%07d", "shard")
    ).sortWithinPartitions("shard", "start")
    output_df.write.options(**PARQUET_OPTIONS).parquet(
        f"{path}/segments", partitionBy="shard", compression="none"
    )
    # Write the code table last so that an incomplete store cannot be read.
    spark.createDataFrame(code_lengths, CODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/code"
    )
    workspace.release("plain")


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents in a token store as `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32).

    Only documents whose first token offset is in [`start`, `stop`) are returned, and only their blocks are decoded.
    """
    get_code = _broadcast_code(
        spark, spark.read.schema(CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    )

    def decompress(batches: Batches) -> Batches:
        for row in _rows(batches):
            segment_start = row["start"][0].as_py()
            block_tokens = row["block_tokens"][0].as_py()
            offsets = prefix_sums(row["lengths"][0].values.to_numpy())
            doc_start, doc_stop = np.searchsorted(
                segment_start + offsets[:-1], [start, max(start, stop)]
            )
            offsets = offsets[doc_start : doc_stop + 1]
            block_slice = slice(
                offsets[0] // block_tokens, -(-offsets[-1] // block_tokens)
            )
            ids = get_code().decode(
                row["bits"][0].as_py(),
                row["checkpoints"][0].values.to_numpy()[block_slice],
                block_tokens,
            )
            documents = {
                "doc_id": row["doc_ids"][0].values[doc_start:doc_stop],
                "start": segment_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_token_ids(ids, offsets - block_slice.start * block_tokens),
            }
            yield pa.record_batch(documents)

    segments_df = spark.read.schema(CODED_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    overlapping_df = segments_df.where((col("stop") > start) & (col("start") < stop))
    return overlapping_df.mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )
