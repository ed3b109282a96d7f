"""Test winnowing-based decontamination against a brute-force comparison of every window."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tickerloom.llm import queries
from tickerloom.llm.decontamination import drop_contaminated, find_contamination
from tickerloom.runtime import create_local_df


def words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, window_words):
    """Map each document id to its word count, matched word positions and matching benchmark item ids."""
    item_ids_by_ngram, results = defaultdict(set), {}
    for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(item_words) - window_words + 1, bool(item_words))):
            item_ids_by_ngram[item_words[start : start + window_words]].add(item_id)
    for doc_id, text in deduplicate_by_id(rows).items():
        doc_words = words(text)
        windows = (
            slice(start, start + n)
            for n in set(map(len, item_ids_by_ngram))
            for start in range(len(doc_words) - n + 1)
        )
        hits = [window for window in windows if doc_words[window] in item_ids_by_ngram]
        positions = sorted(
            {
                position
                for window in hits
                for position in range(window.start, window.stop)
            }
        )
        results[doc_id] = (
            len(doc_words),
            positions,
            set().union(*(item_ids_by_ngram[doc_words[window]] for window in hits)),
        )
    return results


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def assert_matches_reference(spark, rows, items, window_words=13, **options):
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), window_words, **options
    ).collect()
    expected = brute_force_contamination(rows, items, window_words)
    assert len(actual) == len(expected)
    for row in actual:
        positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, positions, set(row.item_ids)) == expected[
            row.doc_id
        ] and row.n_hit == len(positions)


def test_sample_corpus_matches_reference_sql_without_python_udfs(spark, market_dir):
    tables = {
        name: pq.read_table(f"{market_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    actual = queries.benchmark_overlap(spark, market_dir)
    expected = run_reference_sql("benchmark_overlap", **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(actual, expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(actual)
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_edge_cases_match_reference_with_and_without_broadcast(spark, broadcast_bytes):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(2, 40)),
        (30, generate_text(3, 14)),
        (30, generate_text(4, 14)),
        (31, generate_text(4, 14)),
    ]
    hot_key_rows = [(100 + i, f"{i} {generate_text(3, 14)}") for i in range(200)]
    assert_matches_reference(
        spark, edge_case_rows() + hot_key_rows, items, broadcast_bytes=broadcast_bytes
    )


@pytest.mark.parametrize("window_words", [4, 13])
def test_two_word_vocabulary_with_many_ties_matches_reference(spark, window_words):
    rng = random.Random(window_words)
    texts = [
        " ".join(rng.choices(["yes", "No!"], k=rng.randint(0, 60))) for _ in range(150)
    ]
    items = [
        (i, " ".join(rng.choices(["YES", "no"], k=size)))
        for i, size in enumerate([9, 12, 13, 14, 40, 90])
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), items[: window_words // 2], window_words
    )


def test_contamination_requires_five_percent_overlap_and_thirteen_shared_words(spark):
    item_words = generate_text(1, 20).split()
    rows = [
        (1, " ".join(item_words[:13] + ["x"] * 247)),
        (2, " ".join(item_words[:13] + ["x"] * 248)),
        (3, " ".join(item_words[:12])),
    ]
    clean_df = drop_contaminated(
        documents(spark, [*rows, (4, None)]),
        benchmark(spark, [(1, " ".join(item_words))]),
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert to_sorted_tuples(clean_df, "doc_id") == [(2,), (3,), (4,)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_finds_passage_after_one_million_words(spark, broadcast_bytes):
    docs = documents(
        spark, [(1, f"{generate_text(1, 1000)} " * 1000 + generate_text(2, 20))]
    )
    actual = find_contamination(
        docs,
        benchmark(spark, [(1, generate_text(2, 20))]),
        broadcast_bytes=broadcast_bytes,
    )
    assert to_sorted_tuples(actual, "n_words", "spans") == [
        (1_000_020, [{"start": 1_000_000, "stop": 1_000_020}])
    ]


def test_empty_tables(spark):
    assert_matches_reference(spark, [(1, generate_text(1, 20))], [])
    assert_matches_reference(spark, [], [(1, generate_text(1, 20))])
