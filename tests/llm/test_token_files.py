"""Test Huffman codes against exhaustive search, and token stores with write/read round trips."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.support import (
    documents,
    reference_token_ids,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import to_sorted_tuples
from tickerloom.llm import queries
from tickerloom.llm.kernels.huffman import CanonicalCode, compute_code_lengths
from tickerloom.llm.token_files import read_token_files, write_token_files
from tickerloom.llm.tokenizing import resolve_tokenizer_path

TOKENIZER_NAME = queries.STORAGE_TOKENIZER


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sampled_from([1, 2, 3, 10, 100, 10**12]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    feasible_lengths = (
        c
        for c in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**bits for bits in c) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    assert lengths @ counts == (np.array(list(feasible_lengths)) @ counts).min()


def test_canonical_codes_are_ordered_by_length_and_id():
    code = CanonicalCode(np.array([9, 4, 7, 5]), np.array([1, 3, 2, 3]))
    bits, checkpoints = code.encode(np.array([9, 7, 4, 5]), 2)
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])
    with pytest.raises(ValueError, match="leave room"):
        compute_code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize(
    ("size", "max_bits", "block"),
    [(1, 1, 4), (64, 8, 64), (5000, 11, 7), (300_000, 24, 512)],
)
def test_blocks_decode_independently(size, max_bits, block):
    ids = np.random.default_rng(size).zipf(1.3, size) % 100_000
    distinct_ids, counts = np.unique(ids, return_counts=True)
    code = CanonicalCode(distinct_ids, compute_code_lengths(counts**2, max_bits))
    bits, checkpoints = code.encode(ids, block)
    assert (code.decode(bits, checkpoints, block)[:size] == ids).all()
    last_block = ids[(len(checkpoints) - 1) * block :]
    assert (
        code.decode(bits, checkpoints[-1:], block)[: len(last_block)] == last_block
    ).all()


def test_sample_corpus_is_stored_in_order_and_compressed_near_entropy(
    spark, market_dir, out_dir
):
    doc_ids, texts = zip(*read_sample_rows(market_dir))
    ids = [
        np.array([*tokens, 2], "<u4")
        for tokens in reference_token_ids(TOKENIZER_NAME, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert to_sorted_tuples(
        queries.token_store(spark, market_dir, out_dir=out_dir)
    ) == list(expected)

    files = sorted(Path(out_dir).glob("segments/*/*.parquet"))
    assert [
        i
        for file in files
        for row in pq.read_table(file)["doc_ids"].to_pylist()
        for i in row
    ] == list(doc_ids)
    counts = np.unique(np.concatenate(ids), return_counts=True)[1]
    assert (
        sum(file.stat().st_size for file in files)
        < 1.1 * -(counts @ np.log2(counts / counts.sum())) / 8
    )


def test_edge_case_rows_round_trip_with_full_and_range_reads(spark, out_dir):
    rows = sorted(
        edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    write_token_files(
        documents(spark, rows[::-1]),
        out_dir,
        resolve_tokenizer_path(TOKENIZER_NAME),
        70_000,
        block_tokens=16,
    )
    ids = [
        np.array([*tokens, 70_000], "<u4")
        for tokens in reference_token_ids(TOKENIZER_NAME, [text for _, text in rows])
    ]
    offsets = list(accumulate(map(len, ids), initial=0))
    expected = [
        (offset, doc_id, tokens.tobytes())
        for offset, (doc_id, _), tokens in zip(offsets, rows, ids)
    ]
    assert (
        to_sorted_tuples(read_token_files(spark, out_dir), "start", "doc_id", "ids")
        == expected
    )
    assert (
        to_sorted_tuples(
            read_token_files(spark, out_dir, offsets[1] + 1, offsets[11]),
            "start",
            "doc_id",
            "ids",
        )
        == expected[2:11]
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, out_dir):
    write_token_files(
        documents(spark, []), out_dir, resolve_tokenizer_path(TOKENIZER_NAME), 2
    )
    assert read_token_files(spark, out_dir).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, []), out_dir, resolve_tokenizer_path(TOKENIZER_NAME), 2
        )
