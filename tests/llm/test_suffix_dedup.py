"""Test substring deduplication against a brute-force scan of every window."""

import hashlib
import random
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    deduplicate_by_id,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import to_sorted_tuples
from tickerloom.llm import queries, suffix_index
from tickerloom.llm.kernels.suffixes import (
    deserialize_block,
    merge_scan,
    merged,
    sample_suffixes,
    split_ties,
    suffix_dtype,
    serialize_block,
)
from tickerloom.llm.suffix_dedup import (
    add_batch_to_index,
    remove_duplicate_substrings,
    find_duplicate_substrings,
    find_duplicate_spans,
)
from tickerloom.llm.suffix_index import SuffixIndex
from tickerloom.llm.workspace import Workspace
from tickerloom.operators.joins import find_hot_keys


def brute_force_dedup(rows, min_length):
    """Map each document id to its removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in deduplicate_by_id(rows).items():
        data = text.encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        runs = (
            list(positions)
            for is_removed, positions in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def assert_matches_reference(spark, rows, min_length=100, batches=2):
    actual = find_duplicate_substrings(
        documents(spark, rows), min_length, batches
    ).collect()
    assert {row.doc_id: (row.spans, row.kept) for row in actual} == brute_force_dedup(
        rows, min_length
    )
    assert len(actual) == len(deduplicate_by_id(rows)) and all(
        row.n_bytes - row.n_removed == len(row.kept) for row in actual
    )


def test_sample_corpus_matches_brute_force(spark, market_dir):
    expected = brute_force_dedup(read_sample_rows(market_dir), 100)
    digests = [
        (doc_id, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (spans, kept_bytes) in expected.items()
    ]
    assert sum(n_spans > 0 for _, n_spans, _ in digests) > 100
    assert (
        to_sorted_tuples(
            queries.repeated_passages(spark, market_dir),
            "doc_id",
            "n_spans",
            "kept_sha256",
        )
        == digests
    )


def test_edge_case_rows_and_matches_at_length_threshold(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=101))
    boundary_texts = [
        passage,
        f"X{passage[:99]}X",
        f"Y{passage[1:]}Y",
        passage[:50],
        passage[50:],
    ]
    assert_matches_reference(spark, [*edge_case_rows(), *enumerate(boundary_texts, 60)])


@pytest.mark.parametrize(("length", "batches"), [(8, 1), (13, 3), (50, 5)])
def test_two_letter_alphabet_with_many_ties_matches_reference(spark, length, batches):
    rng = random.Random(length)
    motifs = ["".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(9)]
    assert_matches_reference(
        spark,
        [(i * 7 % 41, "".join(rng.choices(motifs, k=i))) for i in range(41)],
        length,
        batches,
    )


def test_passage_shared_by_all_documents_is_handled_as_hot_key(spark):
    rows = [
        (
            i,
            f"{generate_text(i, i % 3)} {generate_text(0, 16)} {generate_text(-i, i % 4)}",
        )
        for i in range(1, 900)
    ]
    index = SuffixIndex(spark, shards=4)
    index.add(documents(spark, rows))
    assert find_hot_keys(index.ties(), ["head"]) is not None
    expected = [
        (doc_id, *span)
        for doc_id, (spans, _) in brute_force_dedup(rows, 100).items()
        for span in spans
    ]
    assert (
        to_sorted_tuples(find_duplicate_spans(documents(spark, rows), index))
        == expected
    )


def test_index_levels_merge_like_a_binary_counter_and_persist_across_runs(
    spark, out_dir
):
    rows = [
        (i, f"{generate_text(i, 30)} {generate_text(100 + i % 4, 30)}")
        for i in range(5)
    ]
    level_sizes = []
    for row in rows:
        index = SuffixIndex(spark, shards=2, folder=out_dir)
        index.add(documents(spark, [row]))
        level_sizes.append(list(index.levels.values()))
        # Simulate the orphaned directory left by a run that crashed while adding a batch.
        Path(index.tables.path(f"level-{max(index.levels) + 1}")).mkdir()
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert to_sorted_tuples(find_duplicate_spans(documents(spark, rows), index)) == [
        (4, *brute_force_dedup(rows, 100)[4][0][0])
    ]


def test_persistent_index_returns_spans_incrementally_per_batch(spark, out_dir):
    passage = generate_text(0, 200)
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {passage[i * 97 % 900 :][: 110 + 13 * i]} {generate_text(-i, 5)}",
        )
        for i in range(1, 19)
    ]
    expected = [
        (doc_id, *span)
        for doc_id, (spans, _) in brute_force_dedup(rows, 100).items()
        for span in spans
    ]
    actual = []
    for start in range(0, 18, 6):
        batch = documents(spark, rows[start : start + 6])
        indexed_docs = documents(spark, rows[:start])
        actual += to_sorted_tuples(
            add_batch_to_index(
                batch, indexed_docs, SuffixIndex(spark, shards=2, folder=out_dir)
            )
        )
    assert actual == expected and len(expected) > 8


def test_shuffles_new_batch_but_not_existing_levels(spark, monkeypatch):
    plans = []
    original_write_buckets = Workspace.write_buckets

    def capture_plan(workspace, name, df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        original_write_buckets(workspace, name, df, *args, **kwargs)

    monkeypatch.setattr(Workspace, "write_buckets", capture_plan)
    assert_matches_reference(
        spark,
        [(i, generate_text(i % 3, 40) if i > 1 else "") for i in range(9)],
        batches=4,
    )
    assert [plan.count("Exchange") for plan in plans] == [1] * 4
    assert [plan.count("Bucketed: true") for plan in plans] == [0, 1, 1, 2]


def test_substring_removal_does_not_reshuffle_texts(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped = remove_duplicate_substrings(
        documents(spark, [(i, generate_text(0, 40)) for i in range(3)]), batches=1
    )
    assert get_physical_plan(deduped).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_physical_plan(deduped)
    assert to_sorted_tuples(deduped, "doc_id", "text") == [
        (0, generate_text(0, 40)),
        (1, ""),
        (2, ""),
    ]


def test_matches_reference_when_shard_count_exceeds_fan_out(spark, monkeypatch):
    monkeypatch.setattr(suffix_index, "FAN_OUT", 2)
    assert_matches_reference(
        spark,
        [
            (i, f"{generate_text(i, 30)} {generate_text(100 + i % 7, 60)}")
            for i in range(40)
        ],
    )


def test_substring_removal_preserves_columns_and_drops_partial_utf8_characters(spark):
    shared_text = generate_text(1, 40)
    rows = [
        (1, f"{shared_text}\u00e9"),
        (2, f"mine {shared_text}\u00e8 end"),
        (3, f"{shared_text}\u00e9"),
        (4, None),
    ]
    deduped = remove_duplicate_substrings(documents(spark, rows), batches=1)
    assert deduped.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert to_sorted_tuples(deduped, "doc_id", "text") == [
        rows[0],
        (2, "mine  end"),
        (3, ""),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_substrings(documents(spark, [])).collect() == []


def test_suffix_array_is_sorted_and_covers_each_window_once():
    text = generate_text(1, 20_000)
    dtype = suffix_dtype(100)
    suffix_array = merged(
        list(sample_suffixes(np.array([7]), pa.array([text]), 100)), dtype
    )
    data = text.encode()
    suffixes = [
        data[offset : offset + 200]
        for offset in suffix_array["start"] + suffix_array["lead"]
    ]
    assert suffixes == sorted(suffixes) and len(suffix_array) < len(data) / 30
    window_starts = [
        start + i
        for start, num_windows in suffix_array[["start", "windows"]].tolist()
        for i in range(num_windows)
    ]
    assert sorted(window_starts) == list(range(len(data) - 99))
    assert (
        deserialize_block(serialize_block(suffix_array), len(suffix_array), dtype)
        == suffix_array
    ).all()
    suffix_array, _ = split_ties(suffix_array)
    new_suffixes, ties = merge_scan(suffix_array[::2], suffix_array[::3])
    assert len(ties) == 2 * len(suffix_array[::6]) and len(new_suffixes) == len(
        suffix_array[::2]
    ) - len(suffix_array[::6])
