"""Test tokenization, chunking and best-two-fit bin packing."""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import (
    documents,
    reference_token_ids,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import to_sorted_pandas, to_sorted_tuples
from tickerloom.llm import queries
from tickerloom.llm.kernels.arrays import buffers, iter_text_slices
from tickerloom.llm.kernels.bins import best_two_fit
from tickerloom.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tickerloom.llm.tokenizing import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *" \n\t\r.,'-1aZ\u00e9\u0301\u00a0\u2003\u3000\x85\x1c\u0130\u03a3\u4e2d",
    "'s",
    " the",
    "<|endoftext|>",
]


def reference_best_two_fit(lengths, capacity):
    """Return the item lengths in each bin, using a brute-force search over all pairs."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        packed = []
        while candidates := [
            length for length in remaining if length <= capacity - sum(packed)
        ]:
            packed.append(remaining.pop(remaining.index(candidates[0])))
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= capacity - sum(packed[:-1])
        ]
        if len(packed) > 1 and pairs:
            remaining = sorted([*remaining, packed.pop()], reverse=True)
            packed += [
                remaining.pop(remaining.index(length))
                for length in max(pairs, key=lambda pair: (sum(pair), pair[1]))
            ]
        bins.append(packed)
    return bins


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 30), max_size=30))
def test_best_two_fit_matches_brute_force(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert [
        [lengths[item] for item in packed] for packed in bins
    ] == reference_best_two_fit(lengths, 30)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [4, 4, 3, 3, 3, 3]
    assert [
        [lengths[item] for item in packed] for packed in best_two_fit(lengths, 10)
    ] == [[4, 3, 3]] * 2
    with pytest.raises(ValueError, match="does not fit"):
        list(best_two_fit([11], 10))


@pytest.mark.parametrize(
    ("name", "marks_start"),
    [
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_cached_word_encoding_matches_full_text_encoding(name, marks_start):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    if marks_start:
        tokenizer.normalizer = normalizers.Prepend("_")
    encoder = Encoder(tokenizer.to_str(), 7)
    encoder.cache.capacity = 2000
    assert encoder.splits_words != marks_start

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_slices_preserve_text_boundaries_and_order():
    texts = pa.array(["skipped", "ab", None, "cdefghijk", "l", "", "mnop"])[1:]
    slices = [
        (rows, buffers(text_slice)) for rows, text_slice in iter_text_slices(texts, 4)
    ]
    assert [
        (rows.start, bytes(data), offsets.tolist()) for rows, (data, offsets) in slices
    ] == [
        (0, b"abcdefghijk", [0, 2, 2, 11]),
        (3, b"l", [0, 1]),
        (4, b"mnop", [0, 0, 4]),
    ]


def test_sample_corpus_is_fully_packed_with_near_optimal_sequence_count(
    spark, market_dir
):
    doc_ids, texts = zip(*read_sample_rows(market_dir))
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
        for doc_id, tokens in zip(
            doc_ids, reference_token_ids(queries.PACKING_TOKENIZER, texts)
        )
        for start in range(0, len(tokens) + 1, 2048)
        for piece in [np.array([*tokens, 0], "<u4")[start : start + 2048]]
    ]
    packed = queries.packing_plan(spark, market_dir).toArrow()
    assert (
        to_sorted_tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    pieces = to_sorted_pandas(packed, "sequence_id", "offset")
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        pieces.offset + pieces.length == end_offsets
    ).all() and end_offsets.max() == 2048
    assert pieces.sequence_id.nunique() <= 1.01 * math.ceil(pieces.length.sum() / 2048)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = edge_case_rows()
    tokenizer_name = queries.PACKING_TOKENIZER
    pieces = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(tokenizer_name), 0, 64
    )
    with_conflicting_columns = pieces.withColumns(
        {"offset": pieces.start, "row": pieces.start}
    )
    sequences = assemble_sequences(
        pack_pieces(with_conflicting_columns, 64, group_pieces=300)
    ).collect()
    actual = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(sequence.ids, "<u4", piece.length, 4 * piece.offset).tolist(),
        )
        for sequence in sequences
        for piece in sequence.pieces
    ]
    expected = [
        (doc_id, start // 64, [*tokens, 0][start : start + 64])
        for (doc_id, _), tokens in zip(
            rows, reference_token_ids(tokenizer_name, [text for _, text in rows])
        )
        for start in range(0, len(tokens) + 1, 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(sequence.length for sequence in sequences) == 64


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(queries.training_pieces(documents(spark, []))).collect() == []
