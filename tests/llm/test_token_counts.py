"""Test WordPiece token counts from the automaton against a naive greedy longest-match reference."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    read_sample_rows,
)
from tests.support import sample_dir, to_sorted_tuples
from tickerloom.llm import queries
from tickerloom.llm.token_counts import (
    LongestMatchAutomaton,
    count_word_pieces,
    read_word_pieces,
)
from tickerloom.llm.tokenizing import resolve_tokenizer_path


def count_greedy_pieces(word, vocabulary):
    piece_count, start = 0, 0
    while start < len(word):
        stops = range(min(len(word), start + 40), start, -1)
        start = next(
            (
                stop
                for stop in stops
                if "##" * bool(piece_count) + word[start:stop] in vocabulary
            ),
            None,
        )
        if start is None:
            return None
        piece_count += 1
    return piece_count


def brute_force_token_counts(rows, vocabulary):
    punctuation_padding = {ord(char): f" {char} " for char in string.punctuation}
    for doc_id, text in rows:
        piece_counts = [
            count_greedy_pieces(word, vocabulary)
            for word in (text or "").translate(punctuation_padding).split()
        ]
        yield doc_id, len(piece_counts), sum(
            count or 1 for count in piece_counts
        ), piece_counts.count(None)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sets(st.text("ab", max_size=5)),
    st.sets(st.text("ab", max_size=5)),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_matches_greedy_reference_for_any_vocabulary(
    initial_pieces, continuation_pieces, word
):
    vocabulary = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert LongestMatchAutomaton(vocabulary).pieces(word) == count_greedy_pieces(
        word, vocabulary
    )


def test_failure_transition_can_emit_multiple_pieces():
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.pieces(word) for word in ("abcdx", "abcdy", "abcdz", "abcd", "b")
    ] == [1, 3, 4, None, None]
    assert max(automaton.pops) == 2


def test_counts_sample_corpus_without_shuffle(spark):
    data_dir = sample_dir("sf0.001")
    vocabulary = set(
        read_word_pieces(resolve_tokenizer_path(queries.WORD_PIECE_TOKENIZER))
    )
    counts_df = queries.word_piece_counts(spark, data_dir)
    assert {"the", "##ing"} <= vocabulary and "Exchange" not in get_physical_plan(
        counts_df
    )
    assert to_sorted_tuples(counts_df) == list(
        brute_force_token_counts(read_sample_rows(data_dir), vocabulary)
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("ba\n##ke\n##k\nx\n##xx\n##x\n.\nagain\n")
    vocabulary = read_word_pieces(str(tmp_path / "vocab.txt"))
    counts = to_sorted_tuples(
        count_word_pieces(documents(spark, edge_case_rows()), vocabulary)
    )
    assert sorted(counts, key=repr) == sorted(
        brute_force_token_counts(edge_case_rows(), set(vocabulary)), key=repr
    )
    assert count_word_pieces(documents(spark, []), vocabulary).collect() == []
