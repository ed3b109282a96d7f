"""Document-level quality rules and host-level quality scoring."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_samp,
)

from tickerloom.llm.corpus import map_texts
from tickerloom.llm.kernels.arrays import (
    to_binary_array,
    buffers,
    codes,
    is_duplicate,
    segment_sums,
)
from tickerloom.llm.workspace import materialize
from tickerloom.operators.joins import Lookup

WHITE_SPACE = " \t\n\v\f\r"
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW_WORDS = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.5
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 10_000.0)


def _find_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Return the text index of each non-blank line that duplicates an earlier line in the same text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.binary_length(pc.ascii_trim(lines, WHITE_SPACE)).to_numpy() > 0
    return text_indices[
        has_word & is_duplicate(pa.array(text_indices << 32 | codes(lines)))
    ]


def _in_repeated_window(word_codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    covered = np.zeros(len(word_codes), bool)
    if len(word_codes) >= REPEAT_WINDOW_WORDS:
        starts = np.flatnonzero(
            text_indices[REPEAT_WINDOW_WORDS - 1 :]
            == text_indices[: 1 - REPEAT_WINDOW_WORDS]
        )
        windows = np.column_stack(
            [
                text_indices[starts].astype(np.int32),
                sliding_window_view(word_codes, REPEAT_WINDOW_WORDS)[starts],
            ]
        )
        window_codes = codes(to_binary_array(windows))
        covered[
            starts[np.bincount(window_codes)[window_codes] > 1, None]
            + np.arange(REPEAT_WINDOW_WORDS)
        ] = True
    return covered


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    word_lists = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(word_lists.flatten()).to_numpy()
    word_codes = codes(word_lists.flatten())[lengths > 0]
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[lengths > 0]
    data, offsets = buffers(texts)
    metrics = [
        np.bincount(text_indices, minlength=len(texts)),
        segment_sums(lengths, word_lists.offsets.to_numpy()),
        np.diff(np.searchsorted(np.flatnonzero(IS_SYMBOL[data]), offsets)),
        np.bincount(_find_duplicate_lines(texts), minlength=len(texts)),
        np.bincount(
            text_indices[_in_repeated_window(word_codes, text_indices)],
            minlength=len(texts),
        ),
    ]
    return pa.StructArray.from_arrays(metrics, METRIC_COLUMNS)


def extract_url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


class BetaPrior(NamedTuple):
    """Beta prior over host failure rates, parameterized by its mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> BetaPrior:
        """Fit a beta-binomial distribution by the method of moments (Kleinman, 1973), weighting all hosts equally.

        Only variance in excess of the sampling noise expected for hosts of these sizes counts as between-host variance.
        """
        rate = col("host_failures") / col("host_documents")
        mean, variance, noise = hosts.agg(
            avg(rate), var_samp(rate), avg(1 / col("host_documents"))
        ).first()
        min_strength, max_strength = PRIOR_STRENGTHS
        if not variance or noise == 1:
            return cls(mean or 0.0, max_strength)
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        return cls(
            mean,
            (
                min(max(1 / correlation - 1, min_strength), max_strength)
                if correlation > 0
                else max_strength
            ),
        )

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def score_hosts(
    doc_metrics: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Aggregate rows with `host` and `base_failed` into one row per non-null host.

    Returns `host`, `host_documents`, `host_failures`, `host_failure_rate` (shrunk toward the mean across hosts, more
    strongly for hosts with fewer documents) and `host_rejected` (whether that rate exceeds `max_failure_rate`).
    """
    counts = [
        count("*").alias("host_documents"),
        count_if("base_failed").alias("host_failures"),
    ]
    hosts = materialize(
        doc_metrics.filter(col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    rate = BetaPrior.fit(hosts).shrink(col("host_failures"), col("host_documents"))
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Flag the documents that pass the quality rules and come from a host with an acceptable failure rate.

    Returns one row per input row with `doc_id`, the columns of `score_hosts`, and these metrics and flags:

    - `n_words` (split on ASCII whitespace), `word_chars`, `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text;
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` percent repeated words;
    - `kept`: the document passed and its host is not rejected. A value exactly at a threshold passes.

    Null or empty texts get zero metrics and fail; long texts are not truncated. Rows without a host are evaluated on
    the document rules only. Rows with null or duplicate ids count like any other. Empty input produces empty output.
    """
    metrics = map_texts(
        _compute_text_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    raw_metrics = docs.select("doc_id", host, metrics).toDF(
        "doc_id", "host", "measures"
    )
    n_words = col("measures.n_words")
    n_repeat_words = col("measures.n_repeat_words")
    is_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    doc_metrics = materialize(
        raw_metrics.select(
            "doc_id", "measures.*", is_failed.alias("base_failed"), "host"
        )
    )
    host_scores = score_hosts(doc_metrics, max_host_failure_rate)
    scored_docs = (
        Lookup.of(host_scores)
        .attach_to(doc_metrics, "host", spread_by=["doc_id"])
        .fillna({"host_rejected": False})
    )
    is_kept = ~col("base_failed") & ~col("host_rejected")
    return scored_docs.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        *host_scores.columns,
    )
