"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    percentile_approx,
    row_number,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tickerloom.llm.corpus import encode_id, deduplicate_by_id
from tickerloom.llm.kernels.arrays import rebatch_by_group
from tickerloom.llm.kernels.suffixes import resolve_ties
from tickerloom.llm.suffix_index import MIN_LENGTH, SHARD_BYTES, SuffixIndex
from tickerloom.llm.workspace import BucketSpec, Workspace, materialize
from tickerloom.operators.joins import find_hot_keys, union_all, with_salt
from tickerloom.runtime import get_shuffle_partitions, repartition_for_compute

NUM_BATCHES = 4
# Resolve ties in this many passes, so that only one pass's shuffle files are on disk at a time.
TIE_SHARES = 2


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(encode_id("doc_id"), "text")


def build_index(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = NUM_BATCHES
) -> SuffixIndex:
    """Index documents with unique ids in `batches` id ranges, each pushed down to the scan as a filter."""
    spark, doc_id = docs.sparkSession, col("doc_id")
    quantiles = percentile_approx(doc_id, [batch / batches for batch in range(batches)])
    total_bytes, lower_bounds = docs.agg(F.sum(octet_length("text")), quantiles).first()
    index = SuffixIndex(
        spark,
        max(get_shuffle_partitions(spark), math.ceil((total_bytes or 0) / SHARD_BYTES)),
        min_length,
    )
    for boundary in sorted(set(lower_bounds or []))[1:]:
        index.add(_select_keyed_texts(docs.filter(doc_id < boundary)))
        docs = docs.filter((doc_id >= boundary) | doc_id.isNull())
    index.add(_select_keyed_texts(docs))
    return index


def _extract_tie_contexts(
    texts: DataFrame, ties: DataFrame, min_length: int
) -> DataFrame:
    """Return one row per distinct tied suffix, with the bytes covered by the windows it anchors."""
    ties_by_doc = ties.groupBy("doc_id").agg(
        collect_set(struct("head", "start", "lead", "windows")).alias("ties")
    )
    joined = texts.select("doc_id", col("text").cast("binary").alias("bytes")).join(
        ties_by_doc, "doc_id"
    )
    context = substring("bytes", col("start") + 1, col("windows") + (min_length - 1))
    return joined.select("*", inline("ties")).select(
        "head", "doc_id", "start", "lead", context.alias("context")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    with_run_ids = flagged.withColumn(
        "run",
        count_if("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        with_run_ids.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _resolve_tied_suffixes(
    texts: DataFrame, index: SuffixIndex, ties: DataFrame
) -> DataFrame:
    """Return duplicate spans by comparing tied suffixes byte for byte, so hash collisions cannot affect the result.

    `texts` must have encoded ids. A tie group too large for one task is salted across several, each of which forwards
    only its earliest occurrence of a window. Each step is written to disk and then releases the previous step's output.
    """
    min_length = index.min_length
    workspace = Workspace(texts.sparkSession)
    partition_keys = ["head", "_salt"]
    ties = workspace.write("ties", ties)
    index.close()
    contexts = workspace.write(
        "contexts",
        _extract_tie_contexts(
            texts, ties.repartition(index.buckets.count, "doc_id"), min_length
        ),
    )
    workspace.release("ties")

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, partition_keys):
            yield from resolve_ties(batch, min_length)

    salted = with_salt(contexts, find_hot_keys(contexts, ["head"]), ["doc_id", "start"])

    def run_pass(pass_index: int) -> DataFrame:
        partitioned = repartition_for_compute(
            salted.filter(col("head") % TIE_SHARES == pass_index), *partition_keys
        ).sortWithinPartitions(*partition_keys)
        pass_spans = partitioned.mapInArrow(
            resolve_partition, "doc_id long, start int, stop int, window binary"
        )
        return workspace.write(f"findings-{pass_index}", pass_spans)

    candidate_spans = union_all(map(run_pass, range(TIE_SHARES)))
    workspace.release("contexts")
    occurrence_rank = row_number().over(
        Window.partitionBy("window").orderBy("doc_id", "start")
    )
    later_occurrences = (
        candidate_spans.filter(col("window").isNotNull())
        .withColumn("copy", occurrence_rank)
        .filter(col("copy") > 1)
        .drop("copy")
    )
    return _merge_spans(
        candidate_spans.filter(col("window").isNull())
        .union(later_occurrences)
        .drop("window")
    )


def find_duplicate_spans(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return `doc_id`, `start` and `stop` of the maximal byte ranges covered by windows that also occur earlier.

    `docs` must be the indexed documents. The index is closed unless it has a persistent directory.
    """
    return _resolve_tied_suffixes(_select_keyed_texts(docs), index, index.ties())


def add_batch_to_index(
    batch: DataFrame, indexed_docs: DataFrame, index: SuffixIndex
) -> DataFrame:
    """Add a batch with new, unique ids to a persistent index of `indexed_docs`, and return its duplicate spans.

    The output has the same form as `find_duplicate_spans`. Only ties that involve the batch are compared.
    """
    batch = _select_keyed_texts(batch)
    index.add(batch)
    spans = _resolve_tied_suffixes(
        _select_keyed_texts(indexed_docs).union(batch),
        index,
        index.ties(last_batch_only=True),
    )
    return spans.join(batch, "doc_id", "semi")


def _with_duplicate_spans(docs: DataFrame, min_length: int, batches: int) -> DataFrame:
    """Return each document as a `row` struct, with its duplicate `spans` and the `pieces` of text around them."""
    docs = deduplicate_by_id(docs)
    index = build_index(docs, min_length, batches)
    index.release_levels()
    # Bucket the documents by id so that a single shuffle serves both joins: first with ties, then with spans.
    keyed_docs = docs.select(encode_id("doc_id"), struct("*").alias("row"))
    keyed_docs = Workspace(docs.sparkSession).write_by_key(
        "rows", keyed_docs, BucketSpec(index.buckets.count, "doc_id")
    )
    spans = array_sort(collect_list(struct("start", "stop"))).alias("spans")
    spans_by_doc = materialize(
        _resolve_tied_suffixes(
            keyed_docs.select("doc_id", "row.text"), index, index.ties()
        )
        .groupBy("doc_id")
        .agg(spans)
    )
    joined = keyed_docs.join(spans_by_doc, "doc_id", "left")
    text_bytes = coalesce("row.text", lit("")).cast("binary")
    docs_with_spans = joined.select(
        "row", coalesce("spans", array()).alias("spans"), text_bytes.alias("bytes")
    )
    starts = array_prepend("spans.stop", 0)
    stops = array_append("spans.start", length("bytes"))
    pieces = zip_with(
        starts,
        stops,
        lambda start, stop: substring("bytes", start + 1, stop - start).cast("string"),
    )
    return docs_with_spans.select("row", "spans", pieces.alias("pieces"))


def _remaining_text() -> Column:
    """Concatenate the remaining pieces, dropping partial UTF-8 characters at span boundaries."""

    def trim_partial_characters(piece: Column) -> Column:
        return when(is_valid_utf8(piece), piece).otherwise(
            btrim(make_valid_utf8(piece), lit("\ufffd"))
        )

    joined = array_join(transform("pieces", trim_partial_characters), "")
    return when(size("spans") > 0, joined).otherwise(col("row.text"))


def find_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = NUM_BATCHES
) -> DataFrame:
    """Find and remove every UTF-8 byte covered by a substring of `min_length` bytes that also occurs earlier.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document. Substrings may
    overlap, never cross document boundaries, and are matched against the original input. Returns one row per document
    with `doc_id`, `n_bytes`, `n_removed`, `spans` (the maximal removed byte ranges), `kept` (the remaining bytes) and
    `text` (the remaining complete characters).

    Null, empty and short texts are unchanged. Rows with the same id are deduplicated, keeping the greatest text; a
    null id sorts last. Empty input produces empty output. The number of `batches` does not affect the result.
    """
    docs_with_spans = _with_duplicate_spans(
        docs.select("doc_id", "text"), min_length, batches
    )
    return docs_with_spans.select(
        "row.doc_id",
        coalesce(octet_length("row.text"), lit(0)).cast("long").alias("n_bytes"),
        aggregate(
            "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
        ).alias("n_removed"),
        "spans",
        array_join("pieces", "").cast("binary").alias("kept"),
        _remaining_text().alias("text"),
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = NUM_BATCHES
) -> DataFrame:
    """Replace `text` with the deduplicated text from `find_duplicate_substrings`, preserving all other columns.

    Fully duplicated documents are kept with an empty text.
    """
    docs_with_spans = _with_duplicate_spans(docs, min_length, batches)
    return docs_with_spans.select(
        col("row").withField("text", _remaining_text()).alias("row")
    ).select("row.*")
