"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. A null text is
treated as having no words and stays null. From the second stage on there is one row per id, including the null id.
Empty input produces empty output. Extra columns pass through unchanged, regardless of their names.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickerloom.cli import main
from tickerloom.llm.corpus import read_table
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.packing import pack_pieces
from tickerloom.llm.queries import toxicity_model, training_pieces
from tickerloom.llm.simhash import drop_near_duplicates
from tickerloom.llm.suffix_dedup import remove_duplicate_substrings
from tickerloom.llm.toxicity import drop_toxic
from tickerloom.llm.workspace import Workspace


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a model trained on the documents and labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash over 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 100 or more bytes that occurred earlier in the corpus, and recompute `n_chars` if present."""
    deduped = remove_duplicate_substrings(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages of the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence of at most 2048 tokens."""
    packed = pack_pieces(training_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", passage_dedup),
    ("benchmark_decontamination", decontamination),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet in the shared directory."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        docs = workspace.write(name, stage(spark, docs, sf_dir))
        if stage_index:
            workspace.release(STAGES[stage_index - 1][0])
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
