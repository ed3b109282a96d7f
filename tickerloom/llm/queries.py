"""Run each operator over a corpus directory and report counts and digests that are cheap to store and compare.

The directory contains `documents` (doc_id, text, source) and, for the jobs that need them, `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text), each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tickerloom.llm.chat import (
    TOKEN_BUDGET,
    format_windows,
    extract_loss_text,
    parse_turns,
    build_window_parts,
)
from tickerloom.llm.corpus import read_table
from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.packing import pack_pieces, tokenize_into_pieces
from tickerloom.llm.quality import apply_host_rules
from tickerloom.llm.simhash import cluster_near_duplicates
from tickerloom.llm.suffix_dedup import find_duplicate_substrings
from tickerloom.llm.token_counts import count_word_pieces, read_word_pieces
from tickerloom.llm.token_files import read_token_files, write_token_files
from tickerloom.llm.tokenizing import resolve_tokenizer_path
from tickerloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tickerloom.operators.joins import union_all
from tickerloom.runtime import new_run_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2
WORD_PIECE_TOKENIZER = "piece_bpe_32k.model"


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus, holding out a third of the labels (by id hash) for evaluation."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, corpus_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity after deobfuscation, and flag whether its label was held out."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "terms"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document, and flag those that pass the rules and whose source is not rejected."""
    return apply_host_rules(read_table(spark, data_dir, "documents"), host="source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 2048 token ids, and add a CRC-32 of each piece's ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document piece when packed into 2048-token sequences."""
    return pack_pieces(
        training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
            "ids"
        )
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = read_word_pieces(
        resolve_tokenizer_path(WORD_PIECE_TOKENIZER, tokenizer_dir)
    )
    return count_word_pieces(read_table(spark, data_dir, "documents"), vocabulary)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their offsets."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 100+ bytes, and compute the SHA-256 of the rest."""
    deduplicated = find_duplicate_substrings(read_table(spark, data_dir, "documents"))
    n_spans = size("spans").cast("long")
    digest = sha2("kept", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def token_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a Huffman-coded token store, then read them back and report a CRC-32 of their ids."""
    path = out_dir or new_run_dir(spark)
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, STORAGE_END_ID
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def conversation_windows(
    spark: SparkSession, data_dir: str, *, budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Format all conversations as training windows that fit a token budget, with their loss masks."""
    return format_windows(read_table(spark, data_dir, "conversations"), budget)


def _compute_round_trip_digests(windows: DataFrame) -> DataFrame:
    new_turns = F.slice(parse_turns(), col("n_repeated") + 1, col("n_turns"))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    part = struct(
        "first_turn",
        array_join(lines, "").alias("turns"),
        extract_loss_text().alias("loss"),
    )
    by_conversation = (
        windows.withColumn("turns", new_turns)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(part)).alias("parts"),
            F.sum(length("text")).alias("formatted_chars"),
        )
    )
    loss_text = array_join("parts.loss", "")
    return by_conversation.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("parts").cast("long").alias("n_windows"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as windows, then hash the turns and loss text parsed back from those windows.

    Partial SHA-256 digests cannot be merged, so unlike the windows, this report collects each conversation in one row.
    """
    return union_all(
        map(_compute_round_trip_digests, build_window_parts(conversations))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and compute a digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(
        array_join(array_sort(col("item_ids").cast("array<string>")), ","), 256
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )
