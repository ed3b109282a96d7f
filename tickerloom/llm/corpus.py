"""Shared operator utilities: document keys, word extraction, and helpers for running kernels over texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    row_number,
    struct,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickerloom.llm.kernels.arrays import iter_text_slices
from tickerloom.llm.workspace import materialize

T = TypeVar("T")

# Replaces null ids in joins and kernels. Sorts after every real id.
NULL_ID_SENTINEL = 2**63 - 1
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from a corpus."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def encode_id(column: str) -> Column:
    """Cast an id column to long, replacing nulls with `NULL_ID_SENTINEL`."""
    return coalesce(col(column).cast("long"), lit(NULL_ID_SENTINEL)).alias(column)


def decode_id(column: str) -> Column:
    """Reverse `encode_id` by mapping the sentinel back to null."""
    return nullif(col(column), lit(NULL_ID_SENTINEL)).alias(column)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id` (including null), choosing the lexicographically greatest text.

    If there are no duplicates, only the ids are shuffled.
    """
    if docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs
    struct_df = docs.select(struct("*").alias("row"))
    window_spec = Window.partitionBy("row.doc_id").orderBy(
        desc("row.text"), to_json("row")
    )
    return (
        struct_df.withColumn("rank", row_number().over(window_spec))
        .where(col("rank") == 1)
        .select("row.*")
    )


def prepare_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return non-null `doc_id` and `text` columns, deduplicated by id, for cross-document operators."""
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    return texts.select(encode_id("doc_id"), coalesce("text", lit("")).alias("text"))


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` appears in `excluded_df`, using a null-safe anti join.

    The ids are materialized first so that Spark knows their size and can avoid shuffling the texts if there are few.
    """
    ids = materialize(excluded_df.select("doc_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "anti")


def extract_lowercase_words(text: str, pattern: str) -> Column:
    """Extract all matches of `pattern` after lowercasing ASCII letters only. Null text is treated as empty."""
    non_null_text = coalesce(text, lit(""))
    is_ascii = octet_length(non_null_text) == length(non_null_text)
    lowercased = when(is_ascii, lower(non_null_text)).otherwise(
        translate(non_null_text, UPPER, LOWER)
    )
    return regexp_extract_all(lowercased, lit(pattern), 0)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast `args` (of bounded size) and return a getter that lazily builds `factory(*args)` once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": cloudpickle.dumps(args)})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cloudpickle.loads(cache["arguments"]))
        return cache["built"]

    return get_or_build


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply a kernel as an Arrow UDF, passing a few megabytes of whole texts at a time, with nulls as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [kernel(batch).cast(arrow_type) for _, batch in iter_text_slices(texts)],
            arrow_type,
        ).combine_chunks()

    return arrow_udf(apply_kernel, return_type)(text)
