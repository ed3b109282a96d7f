"""Count greedy longest-match WordPiece tokens in a single pass over each word, without materializing the tokens."""

from __future__ import annotations

import re
import string
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickerloom.llm.corpus import map_texts, cache_per_worker
from tickerloom.llm.kernels.arrays import segment_sums
from tickerloom.llm.kernels.chunks import ChunkCache, split_chunks

CONTINUATION_PREFIX = "##"
WORD_START_PREFIX = "\u2581"
WORD_PATTERN = re.compile(rf"[^\s{re.escape(string.punctuation)}]+|\S")
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
FIRST_ROOT, LATER_ROOT = 0, 1


def read_word_pieces(path: str) -> list[str]:
    """Load a vocabulary in WordPiece format, where `##` marks continuation pieces.

    The file either lists one piece per line or is a SentencePiece `.model`, whose word-start markers are converted.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = map(model.id_to_piece, regular_ids)
    return [
        (
            piece[1:]
            if piece.startswith(WORD_START_PREFIX)
            else CONTINUATION_PREFIX + piece
        )
        for piece in pieces
    ]


class LongestMatchAutomaton:
    """Tries of word-initial and continuation pieces with failure links (Song et al., Fast WordPiece Tokenization, 2021).

    When a node has no edge for the next character, greedy matching would emit `pops[node]` pieces from the characters
    consumed so far and resume at `failure[node]`, the node for the remaining characters. No character is read twice.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure: list[int | None] = [None] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([FIRST_ROOT, LATER_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = LATER_ROOT, 1
                elif self.failure[parent] is not None:
                    self.failure[node], num_popped = self._read(
                        self.failure[parent], character
                    )
                    self.pops[node] = self.pops[parent] + num_popped
                queue.append(node)

    def _insert(self, piece: str) -> int:
        node = LATER_ROOT if piece.startswith(CONTINUATION_PREFIX) else FIRST_ROOT
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _read(self, node: int, characters: str) -> tuple[int | None, int]:
        """Consume the characters and return the final node (None if matching fails) and the number of pieces emitted."""
        edges, num_pieces = self.edges, 0
        for character in characters:
            while character not in edges[node]:
                node, num_pieces = self.failure[node], num_pieces + self.pops[node]
                if node is None:
                    return None, 0
            node = edges[node][character]
        return node, num_pieces

    def pieces(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching cannot tokenize it."""
        node, num_pieces = self._read(FIRST_ROOT, word)
        while node is not None and node != LATER_ROOT:
            node, num_pieces = self.failure[node], num_pieces + self.pops[node]
        return None if node is None else num_pieces

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Count the words, tokens and unknown words in each text."""
        counts = []
        for text in texts.to_numpy(zero_copy_only=False):
            piece_counts = [
                self.pieces(word) or 0 for word in WORD_PATTERN.findall(text)
            ]
            num_unknown = piece_counts.count(0)
            counts += len(piece_counts), sum(piece_counts) + num_unknown, num_unknown
        return pa.StructArray.from_arrays(
            np.array(counts, np.int32).reshape(-1, len(COUNT_COLUMNS)).T, COUNT_COLUMNS
        )


def count_word_pieces(docs_df: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for every row, without a shuffle.

    Words are split on whitespace, each ASCII punctuation mark counts as a word, and case is preserved. A word that
    cannot be tokenized counts as one unknown token; word length is unlimited. Null or empty texts get zero counts.
    Rows with null or duplicate ids are counted like any other, and empty input produces empty output.
    """
    get_cache = cache_per_worker(
        docs_df.sparkSession,
        lambda pieces: ChunkCache(LongestMatchAutomaton(pieces).count),
        [*vocabulary],
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        chunks, offsets = split_chunks(texts)
        totals = [
            segment_sums(column.to_numpy(), offsets)
            for column in get_cache()(chunks).flatten()
        ]
        return pa.StructArray.from_arrays(totals, COUNT_COLUMNS)

    counts_col = map_texts(
        count_tokens, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return docs_df.select("doc_id", counts_col.alias("counts")).select(
        "doc_id", "counts.*"
    )
