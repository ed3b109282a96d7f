"""A character-level language model. Its context is the full prefix in frequent words, else the last three letters."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.kernels.arrays import (
    buffers,
    from_buffers,
    prefix_sums,
    find_true_runs,
)

# Letters a to z, with accents stripped, map to symbols 1 to 26. All other characters map to one of these three classes.
GAP, FOREIGN, SIGN = 0, 27, 28
NUM_SYMBOLS = 29
LEET_CHARS = "0123456789@$|+€"
INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]")
NGRAM_ORDER = 4
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)
# Pseudo-count given to the lower-order estimate during interpolation.
BACKOFF_WEIGHT = 5.0
# Negative log probability that a word is outside the frequent-word vocabulary.
RARE_WORD_COST = 2.0
WORDS_PER_BLOCK = 32

# Either the prefix of a frequent word (bytes) or the encoded n-gram context of a rare word (int).
State = bytes | int
WORD_BOUNDARY_STATE = b""


def normalised(text: str) -> str:
    """Apply NFKC normalisation to fold full-width and styled letters, strip invisible characters, and lowercase."""
    return (
        text
        if text.isascii()
        else INVISIBLE_CHAR_PATTERN.sub("", unicodedata.normalize("NFKC", text))
    ).lower()


def build_symbol_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to a symbol. Higher code points use the last entry, `GAP`."""

    def to_symbol(character: str) -> int:
        if character.isalpha():
            base = unicodedata.normalize("NFKD", character)[0]
            return ord(base) - ord("a") + 1 if "a" <= base <= "z" else FOREIGN
        return SIGN if character in LEET_CHARS else GAP

    return np.array(
        [to_symbol(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )


def encode_symbols(
    texts: list[str], symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and symbols of the concatenated texts, with a newline before and after each text."""
    code_points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, symbol_table.take(code_points, mode="clip")


def count_words(texts: list[str], symbol_table: np.ndarray) -> pa.RecordBatch:
    """Return each distinct `word` in the texts, encoded as symbols, with its `count`."""
    _, symbols = encode_symbols(list(map(normalised, texts)), symbol_table)
    starts, stops = find_true_runs(symbols != GAP)
    words = from_buffers(
        symbols[symbols != GAP], prefix_sums(stops - starts), pa.binary()
    )
    return pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def count_ngrams(words: pa.Array) -> np.ndarray:
    """Count the n-grams in the words, padding each word with `GAP` on both sides."""
    data, offsets = buffers(words)
    symbols = np.insert(data, np.repeat(offsets, NGRAM_ORDER - 1), GAP)
    ngrams = symbols.astype(np.int32)
    for lag in range(1, NGRAM_ORDER):
        ngrams[lag:] += symbols[:-lag] * np.int32(NUM_SYMBOLS**lag)
    return np.bincount(
        ngrams[ngrams % NUM_SYMBOLS**2 > 0], minlength=NUM_SYMBOLS**NGRAM_ORDER
    )


def compute_ngram_costs(counts: np.ndarray) -> np.ndarray:
    """Compute the negative log probability of each n-gram's last symbol, interpolated with all lower orders."""
    count_table = counts.reshape([NUM_SYMBOLS] * NGRAM_ORDER)
    probs = np.float64(1 / NUM_SYMBOLS)
    for n_summed_axes in reversed(range(NGRAM_ORDER)):
        marginal_counts = count_table.sum(axis=tuple(range(n_summed_axes)))
        probs = (marginal_counts + BACKOFF_WEIGHT * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + BACKOFF_WEIGHT
        )
    return -np.log(probs).astype(np.float32).ravel()


class WordCosts:
    """A sorted word-to-cost lookup. Words are searched in blocks, as one Python object per word needs far more memory."""

    def __init__(self, words: pa.Array, costs: np.ndarray):
        sort_indices = pc.sort_indices(words).to_numpy()
        self.words = words.take(sort_indices)
        self.costs = costs[sort_indices].astype(np.float32)

    @cached_property
    def _heads(self) -> list[bytes]:
        """The first word of every block after the first, used as binary search keys."""
        return [
            self.words[start].as_py()
            for start in range(WORDS_PER_BLOCK, len(self.words), WORDS_PER_BLOCK)
        ]

    @cached_property
    def _blocks(self) -> list[bytes]:
        """Each block's words plus the first word of the next block, delimited by `GAP` bytes."""
        blocks = (
            self.words.slice(block_index * WORDS_PER_BLOCK, WORDS_PER_BLOCK + 1)
            for block_index in range(len(self._heads) + 1)
        )
        return [b"\0".join([b"", *block.to_pylist(), b""]) for block in blocks]

    def begins_word(self, prefix: bytes) -> bool:
        """Return whether any word starts with `prefix`."""
        return b"\0" + prefix in self._blocks[bisect_right(self._heads, prefix)]

    def get(self, word: bytes, default: float | None = None) -> float | None:
        """Return the cost of a word, or `default` if it is not in the vocabulary."""
        block_index = bisect_right(self._heads, word)
        block = self._blocks[block_index]
        offset = block.find(b"\0" + word + b"\0")
        return (
            default
            if offset < 0
            else self.costs.item(
                block_index * WORDS_PER_BLOCK + block.count(GAP, 0, offset)
            )
        )


class CharacterModel:
    """A character-level model holding the costs (negative log probabilities) of frequent words and all n-grams."""

    def __init__(self, word_costs: WordCosts, ngram_costs: np.ndarray):
        self.word_costs = word_costs
        self.grams = ngram_costs
        self.words = word_costs.words

    def steps(self, state: State, symbol: int) -> Iterator[tuple[State, float]]:
        """Yield the (next state, cost) transitions for a symbol. A frequent word's cost is applied when the word ends."""
        if isinstance(state, int):
            ngram = state * NUM_SYMBOLS + symbol
            yield (
                WORD_BOUNDARY_STATE if symbol == GAP else ngram % NUM_CONTEXTS
            ), self.grams.item(ngram)
        elif symbol == GAP:
            cost = 0.0 if state == WORD_BOUNDARY_STATE else self.word_costs.get(state)
            if cost is not None:
                yield WORD_BOUNDARY_STATE, cost
        else:
            if self.word_costs.begins_word(prefix := state + bytes([symbol])):
                yield prefix, 0.0
            if state == WORD_BOUNDARY_STATE:
                yield symbol, RARE_WORD_COST + self.grams.item(symbol)
