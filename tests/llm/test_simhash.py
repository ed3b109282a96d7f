"""Test SimHash fingerprints, the trie join and connected components against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_sorted_tuples
from tickerloom.llm import queries
from tickerloom.llm.components import connected_components
from tickerloom.llm.kernels import trie
from tickerloom.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    cluster_near_duplicates,
)
from tickerloom.runtime import create_local_df


def fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_close_pairs(fingerprints, max_distance):
    keys = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(keys[:, None] ^ keys) <= max_distance, 1)
    ).tolist()


def brute_force_clusters(rows):
    texts = deduplicate_by_id(rows)
    doc_ids = list(texts)
    fingerprints = list(map(fingerprint, texts.values()))
    roots = reference_components(
        range(len(doc_ids)), brute_force_close_pairs(fingerprints, 3)
    )
    return {doc_ids[i]: (fingerprints[i], doc_ids[root]) for i, root in roots.items()}


def generate_clustered_keys(count):
    """Generate clustered keys by repeatedly flipping a few bits, starting from seeds that include boundary values."""
    rng = random.Random(count)
    keys = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))})
        )
    return sorted(set(keys))


def test_sample_corpus_with_edited_copies_matches_brute_force(
    spark, market_dir, out_dir
):
    rows = read_sample_rows(market_dir)
    rows += [(-1 - doc_id, f"{text} edited") for doc_id, text in rows[::10]]
    documents(spark, rows).write.parquet(f"{out_dir}/documents.parquet")
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, (simhash, component_id) in brute_force_clusters(rows).items()
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert to_sorted_tuples(queries.near_duplicates(spark, out_dir)) == expected


def test_edge_cases_tied_bits_and_large_duplicate_clusters_match_brute_force(spark):
    duplicates = [
        (100 + i, generate_text(9, 60) if i % 3 else f"{generate_text(8, 900)} {i}")
        for i in range(300)
    ]
    rows = [*edge_case_rows(), (70, "four words tie votes"), *duplicates]
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in actual
    } == brute_force_clusters(rows)
    assert len(actual) == len(deduplicate_by_id(rows))


def test_trie_traversal_finds_each_close_pair_once_with_small_frontier(monkeypatch):
    monkeypatch.setattr(trie, "FRONTIER", 300)
    keys = [key for key in generate_clustered_keys(1500) if key < 2**63]
    pair_batches = trie.find_close_pairs(
        np.array(keys, np.uint64), np.array([[0, len(keys), 0, len(keys)]]), 1, 3
    )
    assert sorted(
        np.concatenate(list(pair_batches)).tolist()
    ) == brute_force_close_pairs(keys, 3)


@pytest.mark.parametrize(
    ("distance", "capacity"), [(0, 1000), (3, 1000), (6, 1000), (3, 40)]
)
def test_hamming_edges_match_brute_force_components_even_when_trie_nodes_overflow(
    spark, distance, capacity
):
    keys = generate_clustered_keys(700)
    fingerprints_df = create_local_df(
        spark,
        enumerate(np.array(keys, np.uint64).view(np.int64)),
        "id long, fingerprint long",
    )
    edges = to_sorted_tuples(build_hamming_edges(fingerprints_df, distance, capacity))
    ids = range(len(keys))
    assert reference_components(ids, edges) == reference_components(
        ids, brute_force_close_pairs(keys, distance)
    )


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (900, node) for node in range(100, 400)
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(create_local_df(spark, edges, "high long, low long"))
    assert to_sorted_tuples(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1, 50)),
        (3, generate_text(1, 50)),
        (5, f" {generate_text(1, 50)}"),
        (None, generate_text(1, 50)),
        (4, None),
        (6, ""),
    ]
    deduped = drop_near_duplicates(documents(spark, rows))
    assert deduped.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert to_sorted_tuples(deduped, "doc_id", "text") == [rows[0], (4, None)]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
