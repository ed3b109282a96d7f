"""Toxicity scoring that is robust to obfuscation by leetspeak, spacing and repetition.

A character model fitted on the full corpus recovers the most likely plain text. A sparse logistic regression model,
trained on labelled documents, then scores the words of the deobfuscated text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    contains,
    desc,
    explode,
    floor,
    greatest,
    inline_outer,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tickerloom.llm.corpus import map_texts, cache_per_worker
from tickerloom.llm.kernels import characters
from tickerloom.llm.kernels.arrays import iter_text_slices
from tickerloom.llm.kernels.characters import (
    NGRAM_ORDER,
    SIGN,
    NUM_SYMBOLS,
    CharacterModel,
    WordCosts,
)
from tickerloom.llm.kernels.lattice import Deobfuscator
from tickerloom.llm.kernels.terms import (
    TermRates,
    TermMatcher,
    estimate_background_rates,
    logistic,
    select_terms,
    strength,
    find_indicator_terms,
)
from tickerloom.llm.workspace import Workspace
from tickerloom.runtime import repartition_for_compute

DEFAULT_THRESHOLD = 0.7
MAX_FREQUENT_WORD_LENGTH = 32
MAX_LABELLED = 16_000
MAX_TERMS = 256
CANDIDATES_PER_TERM = 16
TERM_LENGTH_RANGE = (3, 12)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_table = characters.build_symbol_table()
    for batch in batches:
        yield from (
            characters.count_words(texts.to_pylist(), symbol_table)
            for _, texts in iter_text_slices(batch["text"])
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = sum(
        (characters.count_ngrams(batch["word"]) for batch in batches),
        np.zeros(NUM_SYMBOLS**NGRAM_ORDER, np.int64),
    )
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})


def _get_most_frequent_words(words_df: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words, breaking ties alphabetically.

    A log2 histogram of the counts is used to prune most words first. Otherwise every partition would send its own top
    `limit` rows to a single task.
    """
    log2_bin = floor(log2("count"))
    cumulative_count = 0
    for min_bin, num_words in sorted(
        words_df.groupBy(log2_bin).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + num_words) >= limit:
            words_df = words_df.filter(log2_bin >= min_bin)
            break
    return words_df.orderBy(desc("count"), "word").limit(limit).toArrow()


def fit_character_model(
    docs_df: DataFrame, frequent_words: int | None = None
) -> CharacterModel:
    """Fit a character model from word counts over all texts and n-gram counts over all distinct words.

    The model stores the full context of every plain word that occurs more than once, so it grows with the corpus, and
    falls back to n-grams for all other words. `frequent_words` caps the number of stored words, at the cost of missing
    obfuscated forms of the rest.
    """
    workspace = Workspace(docs_df.sparkSession)
    total_count = F.sum("count").alias("count")
    partial_counts_df = docs_df.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    words_df = workspace.write(
        "words", partial_counts_df.groupBy("word").agg(total_count)
    )
    ngrams = (
        words_df.select("word")
        .mapInArrow(_count_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(total_count)
        .toArrow()
    )
    is_plain = (length("word") <= MAX_FREQUENT_WORD_LENGTH) & ~contains(
        "word", lit(bytes([SIGN]))
    )
    repeated_df = words_df.filter(is_plain & (col("count") > 1))
    vocabulary = (
        repeated_df.toArrow()
        if frequent_words is None
        else _get_most_frequent_words(repeated_df, frequent_words)
    )
    total_words = words_df.agg(total_count).first()[0] or 1
    workspace.release("words")
    # Use leave-one-out counts, because the text being deobfuscated is itself part of the counted corpus.
    word_costs = WordCosts(
        vocabulary["word"].combine_chunks(),
        np.log(total_words / (vocabulary["count"].to_numpy() - 1)),
    )
    ngram_counts = np.bincount(
        ngrams["gram"].to_numpy(), ngrams["count"].to_numpy(), NUM_SYMBOLS**NGRAM_ORDER
    )
    return CharacterModel(word_costs, characters.compute_ngram_costs(ngram_counts))


def deobfuscate_text(
    spark: SparkSession, model: CharacterModel, text: Column | str = "text"
) -> Column:
    """Return a column with the lowercased, deobfuscated text. Nulls become empty strings."""
    get_deobfuscator = cache_per_worker(spark, Deobfuscator, model)
    return map_texts(
        lambda texts: pa.array(get_deobfuscator()(texts.to_pylist())), "string", text
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A character model plus the log odds of a text with no terms (`intercept`) and of one occurrence of each term.

    Terms that also appear in clean text have an entry in `rates`, and only occurrences above chance level count.
    """

    characters: CharacterModel
    intercept: float
    weights: dict[str, float]
    rates: dict[str, TermRates]

    def assess(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column with the text's `score`, from 0 to 1, and the `terms` matched after deobfuscation."""
        terms = list(self.weights)
        weights = list(self.weights.values())
        intercept = self.intercept
        get_deobfuscator = cache_per_worker(spark, Deobfuscator, self.characters, terms)
        get_matcher = cache_per_worker(spark, TermMatcher, terms, self.rates)

        def score_texts(texts: pa.Array) -> pa.Array:
            matches = [
                sorted(get_matcher()(plain_text).items())
                for plain_text in get_deobfuscator()(texts.to_pylist())
            ]
            logits = intercept + np.array(
                [
                    sum(weights[term] * strength(n) for term, n in counts)
                    for counts in matches
                ]
            )
            matched_terms = pa.array(
                [[terms[term].rstrip() for term, _ in counts] for counts in matches],
                pa.list_(pa.string()),
            )
            return pa.StructArray.from_arrays(
                [logistic(logits), matched_terms], ["score", "terms"]
            )

        return map_texts(score_texts, "score double, terms array<string>", text)


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample at most `limit` documents by id hash and return their `doc_id`, `toxic` and `text`.

    Texts are deduplicated by the MinHash of their five-word shingles. Otherwise a single heavily duplicated text would
    make all of its words look predictive.
    """
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("int")).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic")
    )
    sampled_labels_df = (
        valid_labels_df.join(docs_df.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    sample_df = docs_df.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    tokenized_df = sample_df.select(
        struct("doc_id", "toxic", "text").alias("row"),
        split("text", " ").alias("words"),
    )
    shingle_starts = sequence(lit(1), greatest(size("words") - 4, lit(1)))
    min_hash = array_min(
        transform(shingle_starts, lambda start: xxhash64(F.slice("words", start, 5)))
    )
    deduped_df = tokenized_df.groupBy(min_hash).agg(F.min("row").alias("row"))
    unique_docs_df = (
        repartition_for_compute(deduped_df.select("row.doc_id", "row"), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
    )
    return unique_docs_df.select("row.*")


def _select_candidate_terms(sample_df: DataFrame, limit: int) -> list[str]:
    """Return the `limit` terms most associated with toxic documents, breaking ties in favour of longer terms."""
    min_length, max_length = TERM_LENGTH_RANGE
    toxic_rate = sample_df.agg(avg("toxic")).first()[0] or 0.0
    words = array_distinct(
        regexp_extract_all("text", lit(rf"\p{{L}}{{{min_length - 1},}}"), 0)
    )
    aggregations = [F.count("*").alias("uses"), F.sum("toxic").alias("toxic")]
    word_counts_df = (
        sample_df.select("toxic", explode(words).alias("word"))
        .groupBy("word")
        .agg(*aggregations)
    )
    prefix_lengths = explode(
        sequence(lit(min_length), least(length("word") + 1, lit(max_length)))
    )
    terms_df = word_counts_df.withColumn("size", prefix_lengths).withColumn(
        "term", left(concat("word", lit(" ")), col("size"))
    )
    association_score = (F.sum("toxic") - toxic_rate * F.sum("uses")) / sqrt(
        F.sum("uses")
    )
    scored_df = (
        terms_df.groupBy("term")
        .agg(association_score.alias("lean"))
        .filter(col("lean") > 0)
    )
    return [
        row.term
        for row in scored_df.orderBy(desc("lean"), length("term").desc(), "term").take(
            limit
        )
    ]


def _match_terms(
    spark: SparkSession, terms: list[str], rates: dict[str, TermRates]
) -> Column:
    """Return a column with the index of each `term` found in a deobfuscated text and its `count` above chance level."""
    get_matcher = cache_per_worker(spark, TermMatcher, terms, rates)

    def find_matches(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct({"term": pa.int32(), "count": pa.float32()}))
        return pa.array(
            [list(get_matcher()(text).items()) for text in texts.to_pylist()],
            arrow_type,
        )

    return map_texts(find_matches, "array<struct<term: int, count: float>>")


def _estimate_term_rates(
    sample_df: DataFrame, terms: list[str]
) -> dict[str, TermRates]:
    """Estimate the rates of terms that can appear in clean text by chance, using all occurrences in the sample."""
    text_length = length("text").alias("size")
    toxic = col("toxic")
    count = col("count")
    length_by_label = dict(
        sample_df.select("toxic", text_length).groupBy("toxic").sum("size").collect()
    )
    if not (length_by_label.get(0) and length_by_label.get(1)):
        return {}
    matches_df = sample_df.select(
        "toxic",
        text_length,
        inline_outer(_match_terms(sample_df.sparkSession, terms, {})),
    )
    aggregations = (
        F.sum(toxic * count),
        F.sum((1 - toxic) * count),
        F.sum(toxic * col("size")),
    )
    totals = matches_df.groupBy("term").agg(*aggregations).collect()
    return estimate_background_rates(
        {terms[row[0]]: row[1:] for row in totals if row[1]},
        length_by_label[1] / length_by_label[0],
    )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the character model on all of `docs_df` and the classifier on at most `max_labelled` labelled documents.

    `labels_df` has `doc_id` and `toxic` (0 or 1). Labels that contain a null or match no document are ignored, and
    conflicting labels resolve to toxic. With no labels, every text scores 0.5. The model has at most `max_terms`
    jointly fitted terms, plus any indicator terms that are predictive on their own.
    """
    spark = docs_df.sparkSession
    workspace = Workspace(docs_df.sparkSession)
    character_model = fit_character_model(docs_df)
    deobfuscated_df = _sample_labelled_docs(
        docs_df, labels_df, max_labelled
    ).withColumn("text", deobfuscate_text(spark, character_model))
    sample_df = workspace.write("sample", deobfuscated_df)
    candidates = _select_candidate_terms(sample_df, max_terms * CANDIDATES_PER_TERM)
    rates = _estimate_term_rates(sample_df, candidates)
    matches_col = _match_terms(spark, candidates, rates)
    training_data = (
        sample_df.select("doc_id", "toxic", matches_col.alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    workspace.release("sample")
    row_indices = pc.list_parent_indices(training_data["found"]).to_numpy()
    term_indices, counts = (
        column.to_numpy()
        for column in pc.list_flatten(training_data["found"]).flatten()
    )
    labels = training_data["toxic"].to_numpy()
    intercept, weights = select_terms(
        row_indices, term_indices, strength(counts), labels, max_terms
    )
    for term, log_odds in find_indicator_terms(
        candidates, row_indices, term_indices, labels, weights
    ).items():
        weights[term] = max(weights.get(term, 0.0), log_odds - intercept)
    term_weights = {candidates[term]: weight for term, weight in weights.items()}
    return ToxicityModel(
        character_model,
        intercept,
        term_weights,
        {term: rates[term] for term in term_weights if term in rates},
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` (1 if `score >= threshold`) and matched `terms` per row, without a shuffle.

    The score depends only on the row's full text. A null or empty text scores the same as any text with no terms.
    Rows with null or duplicate ids are scored like any other, and empty input produces empty output.
    """
    scored_df = docs_df.select(
        "doc_id", model.assess(docs_df.sparkSession).alias("found")
    )
    predicted = (col("found.score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", "found.score", predicted.alias("predicted"), "found.terms"
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, keeping all columns."""
    return docs_df.filter(model.assess(docs_df.sparkSession)["score"] < threshold)
