"""Noisy-channel decoding of obfuscated words, using a character language model to score a lattice of candidates."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.kernels.arrays import (
    buffers,
    is_run_start,
    prefix_sums,
    find_run_starts,
    find_true_runs,
)
from tickerloom.llm.kernels.characters import (
    WORD_BOUNDARY_STATE,
    FOREIGN,
    GAP,
    SIGN,
    NUM_SYMBOLS,
    CharacterModel,
    State,
    normalised,
    encode_symbols,
    build_symbol_table,
)
from tickerloom.llm.kernels.spellings import CostTable, HashFilter, SubstringHasher

# Maps leetspeak characters and Cyrillic or Greek homoglyphs to the letters they can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "\u0430": "a",
    "\u0441": "c",
    "\u0435": "e",
    "\u0456": "i",
    "\u043e": "o",
    "\u0440": "p",
    "\u0455": "s",
    "\u0445": "x",
    "\u0443": "y",
    "\u03b1": "a",
    "\u03bf": "o",
}
SEPARATOR_CHARS = " .-_*"
# A lattice position is either a run of separators or any other single character.
LATTICE_POSITION_PATTERN = re.compile(f"[{re.escape(SEPARATOR_CHARS)}]+|.")

# Channel model costs, as negative log probabilities.
SUBSTITUTION_COST = 3.0
LITERAL_LEET_CHAR_COST = 2.0
LETTER_SPACING_COST = 1.0
PUNCTUATION_SPLIT_COST = 3.0
SPACE_SPLIT_COST = 6.0
DOUBLING_COST = 5.0
ELONGATION_COST = 1.5
# Default cost of a rare word when deciding whether a span is worth decoding.
PROHIBITIVE_COST = 1000.0
WORDS_PER_BATCH = 50_000
# Candidate span detection allocates dozens of bytes per character, and workers do not release that memory.
CHARS_PER_BATCH = 1 << 19


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each position. An empty candidate is a deletion."""
    positions = [" ", " ", *LATTICE_POSITION_PATTERN.findall(span), " ", " "]
    for far_left, left, observed, right, far_right in zip(
        *(positions[shift:] for shift in range(5))
    ):
        candidates = [
            (
                observed,
                LITERAL_LEET_CHAR_COST if observed in LEET_SUBSTITUTIONS else 0.0,
            )
        ]
        candidates += [
            (letter, SUBSTITUTION_COST)
            for letter in LEET_SUBSTITUTIONS.get(observed, "")
        ]
        if observed[0] in SEPARATOR_CHARS:
            between_single_letters = (
                far_left[0] in SEPARATOR_CHARS and far_right[0] in f"{SEPARATOR_CHARS}!"
            )
            split_cost = (
                SPACE_SPLIT_COST if observed.endswith(" ") else PUNCTUATION_SPLIT_COST
            )
            candidates.append(
                ("", LETTER_SPACING_COST if between_single_letters else split_cost)
            )
        elif observed == left:
            candidates.append(
                (
                    "",
                    ELONGATION_COST if observed in (far_left, right) else DOUBLING_COST,
                )
            )
        yield candidates


def _build_folding_tables(symbol_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables, by symbol and by code point, that fold each group of confusable characters to one symbol."""
    by_symbol = np.arange(NUM_SYMBOLS, dtype=np.uint8)
    for letters in LEET_SUBSTITUTIONS.values():
        confusables = by_symbol[symbol_table[list(map(ord, letters))]]
        by_symbol[np.isin(by_symbol, confusables)] = confusables[0]
    by_code_point = by_symbol[symbol_table]
    for leet_char, letters in LEET_SUBSTITUTIONS.items():
        by_code_point[ord(leet_char)] = by_code_point[ord(letters[0])]
    return by_symbol, by_code_point


class Skeletons:
    """Obfuscation-invariant forms of consecutive tokens: their folded symbols with repeated runs collapsed."""

    def __init__(self, folded_symbols: np.ndarray, offsets: np.ndarray):
        keep_mask = is_run_start(folded_symbols)
        ranks = prefix_sums(keep_mask)
        self.stretches = SubstringHasher(folded_symbols[keep_mask])
        self.starts = ranks[offsets[:-1] + 1] - 1
        self.stops = ranks[offsets[1:]]
        self.each = self.stretches(self.starts, self.stops)

    def joined(self, first_tokens: np.ndarray, last_tokens: np.ndarray) -> np.ndarray:
        """Return the skeleton hash of each inclusive token range."""
        return self.stretches(self.starts[first_tokens], self.stops[last_tokens])

    def beginnings(self) -> np.ndarray:
        """Return the hashes of all prefixes of every token's skeleton, including the full skeleton."""
        lengths = self.stops - self.starts
        starts = np.repeat(self.starts, lengths)
        return self.stretches(
            starts,
            starts
            + 1
            + np.arange(len(starts))
            - np.repeat(prefix_sums(lengths)[:-1], lengths),
        )


class Deobfuscator:
    """Recovers the most likely plain text from leetspeak, inserted separators and repeated characters.

    Any span that could start with one of the `terms` is decoded, even if it is not in the model's vocabulary.
    """

    def __init__(self, model: CharacterModel, terms: Iterable[str] = ()):
        self.model = model
        self.table = build_symbol_table()
        by_symbol, self.folding = _build_folding_tables(self.table)
        words, costs = model.words, model.word_costs.costs
        self.longest = 0
        self.beginnings = HashFilter(words.nbytes)
        literal_hashes, skeleton_hashes = np.empty((2, len(words)), np.uint64)
        for batch_start in range(0, len(words), WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + WORDS_PER_BATCH)
            symbols, offsets = buffers(words[batch])
            skeletons = Skeletons(by_symbol[symbols], offsets)
            literal_hashes[batch], skeleton_hashes[batch] = (
                SubstringHasher(symbols)(offsets[:-1], offsets[1:]),
                skeletons.each,
            )
            self.beginnings.add(skeletons.beginnings())
            self.longest = max(self.longest, int(np.diff(offsets).max()))
        self.written_costs = CostTable(literal_hashes, costs, PROHIBITIVE_COST)
        self.skeleton_costs = CostTable(skeleton_hashes, costs, PROHIBITIVE_COST)

        code_points, symbols = encode_symbols(list(terms), self.table)
        starts, stops = find_true_runs(symbols != GAP)
        self.terms = Skeletons(
            self.folding[code_points[symbols != GAP]], prefix_sums(stops - starts)
        )
        self._decode_short = lru_cache(50_000)(self.decode)

    def decode(self, span: str) -> str:
        """Decode a span by Viterbi search for the lowest-cost path through its lattice and the model's states."""
        paths: dict[State, tuple[float, tuple]] = {WORD_BOUNDARY_STATE: (0.0, ())}
        for candidates in [*build_lattice(span), [("\n", 0.0)]]:
            next_paths: dict[State, tuple[float, tuple]] = {}
            for candidate, channel_cost in candidates:
                for state, (cost, path) in paths.items():
                    transitions = (
                        self.model.steps(state, self.table.item(ord(candidate[0])))
                        if candidate
                        else [(state, 0.0)]
                    )
                    for next_state, model_cost in transitions:
                        total_cost = cost + channel_cost + model_cost
                        if (
                            next_state not in next_paths
                            or total_cost < next_paths[next_state][0]
                        ):
                            next_paths[next_state] = total_cost, (path, candidate)
            paths = next_paths
        (path, _), letters = paths[WORD_BOUNDARY_STATE][1], []
        while path:
            path, candidate = path
            letters.append(candidate)
        return "".join(reversed(letters))

    def _word_runs(
        self, tokens: Skeletons, token_costs: np.ndarray, split_costs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the first and last indices of token ranges that may cost less as one frequent word than as written.

        A range is extended while its skeleton is a prefix of a word's. Each token contributes at least one letter.
        """
        first_tokens = np.arange(len(token_costs))
        unmerged_costs = token_costs
        for offset in range(1, self.longest):
            can_extend = np.isfinite(split_costs[first_tokens + offset - 1])
            first_tokens = first_tokens[can_extend]
            unmerged_costs = (
                unmerged_costs[can_extend]
                + token_costs[first_tokens + offset]
                - split_costs[first_tokens + offset - 1]
            )
            hashes = tokens.joined(first_tokens, first_tokens + offset)
            is_word_prefix = self.beginnings[hashes]
            first_tokens = first_tokens[is_word_prefix]
            unmerged_costs = unmerged_costs[is_word_prefix]
            if not len(first_tokens):
                return
            merge_starts = first_tokens[
                self.skeleton_costs[hashes[is_word_prefix]]
                < np.minimum(unmerged_costs, PROHIBITIVE_COST)
            ]
            yield merge_starts, merge_starts + offset

    def _term_runs(
        self, tokens: Skeletons, split_costs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the first and last indices of token ranges that start with a split term, plus any possible suffix."""
        first_tokens = np.flatnonzero(
            pc.is_in(tokens.each, pa.array(self.terms.beginnings()))
        )
        segment_ends = np.flatnonzero(np.isinf(split_costs))
        segment_ends = segment_ends[np.searchsorted(segment_ends, first_tokens)]
        starts = tokens.starts[first_tokens]
        for term_length in np.unique(self.terms.stops - self.terms.starts):
            is_match = np.isin(
                tokens.stretches(
                    starts, np.minimum(starts + term_length, tokens.stops[segment_ends])
                ),
                self.terms.each,
            )
            is_match &= (
                np.searchsorted(tokens.starts, starts + term_length) > first_tokens + 1
            )
            last_tokens = (
                np.searchsorted(
                    tokens.starts, starts[is_match] + term_length + self.longest
                )
                - 1
            )
            yield first_tokens[is_match], np.minimum(
                last_tokens, segment_ends[is_match]
            )

    def _begins_with_term(self, tokens: Skeletons, indices: np.ndarray) -> np.ndarray:
        """Return whether the skeleton of each token at `indices` starts with the full skeleton of a term."""
        starts = tokens.starts[indices]
        stops = tokens.stops[indices]
        is_match = np.zeros(len(indices), bool)
        for term_length in np.unique(self.terms.stops - self.terms.starts):
            is_match |= np.isin(
                tokens.stretches(starts, np.minimum(starts + term_length, stops)),
                self.terms.each,
            )
        return is_match

    def _doubtful_spans(
        self, code_points: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of possibly obfuscated spans. Text outside these spans is not decoded."""
        is_exclamation = code_points == ord("!")
        in_token = (symbols != GAP) | is_exclamation
        # Exclamation marks form separate tokens, since they can either represent letters or end a word.
        boundaries = find_run_starts(in_token, is_exclamation)
        starts = boundaries[in_token[boundaries]]
        stops = boundaries[1:][in_token[boundaries[:-1]]]
        if not len(starts):
            return starts, stops

        def any_per_token(mask: np.ndarray) -> np.ndarray:
            """Return whether the mask is set anywhere in each token or its trailing gap."""
            return np.logical_or.reduceat(mask, starts)

        lengths = stops - starts
        is_exclamation_token = is_exclamation[starts]
        offsets = prefix_sums(lengths)
        token_costs = self.written_costs[
            SubstringHasher(symbols[in_token])(offsets[:-1], offsets[1:])
        ]
        token_costs[is_exclamation_token] = (
            LITERAL_LEET_CHAR_COST * lengths[is_exclamation_token]
        )
        tokens = Skeletons(self.folding.take(code_points[in_token]), offsets)

        is_foreign = symbols == FOREIGN
        is_latin = (symbols != GAP) & (symbols < FOREIGN)
        is_mixed_script = is_foreign & (np.roll(is_latin, 1) | np.roll(is_latin, -1))
        is_repeat = is_latin & (code_points == np.roll(code_points, 1))
        is_suspicious = any_per_token(
            (symbols == SIGN)
            | is_exclamation
            | is_mixed_script
            | is_repeat & np.roll(is_repeat, 1)
        )
        repeat_indices = np.flatnonzero(any_per_token(is_repeat))
        is_suspicious[repeat_indices] |= (
            token_costs[repeat_indices]
            - self.skeleton_costs[tokens.each[repeat_indices]]
            > ELONGATION_COST
        )
        is_suspicious[repeat_indices] |= self._begins_with_term(tokens, repeat_indices)

        # Lower bound on the lattice cost of merging each token with the next.
        next_starts = np.roll(starts, -1)
        is_single_letter = (lengths == 1) | is_exclamation_token
        split_costs = np.where(
            code_points[next_starts - 1] == ord(" "),
            SPACE_SPLIT_COST,
            PUNCTUATION_SPLIT_COST,
        )
        split_costs[is_single_letter & np.roll(is_single_letter, -1)] = (
            LETTER_SPACING_COST
        )
        split_costs[next_starts == stops] = 0.0
        split_costs[
            any_per_token(
                ~in_token
                & np.all(
                    [code_points != ord(separator) for separator in SEPARATOR_CHARS],
                    axis=0,
                )
            )
        ] = np.inf

        is_letter_spaced = split_costs == LETTER_SPACING_COST
        merges_with_next = (split_costs == 0) | is_letter_spaced & (
            np.roll(is_single_letter, 1) | np.roll(is_single_letter, -2)
        )
        range_ends = np.arange(len(starts)) + merges_with_next
        for first_tokens, last_tokens in (
            *self._word_runs(tokens, token_costs, split_costs),
            *self._term_runs(tokens, split_costs),
        ):
            range_ends[first_tokens] = np.maximum(range_ends[first_tokens], last_tokens)
        last_tokens = np.flatnonzero(
            np.maximum.accumulate(range_ends) == np.arange(len(starts))
        )
        first_tokens = np.append(0, last_tokens[:-1] + 1)
        needs_decoding = is_suspicious[first_tokens] | (first_tokens < last_tokens)
        return starts[first_tokens[needs_decoding]], stops[last_tokens[needs_decoding]]

    def __call__(self, texts: list[str]) -> list[str]:
        """Return the deobfuscated texts in lowercase."""
        text_offsets = prefix_sums(np.array(list(map(len, texts)), np.int64))[:-1]
        batch_starts = find_run_starts(text_offsets // CHARS_PER_BATCH).tolist()
        return [
            text
            for batch in map(slice, batch_starts, [*batch_starts[1:], len(texts)])
            for text in self._restored(texts[batch])
        ]

    def _restored(self, texts: list[str]) -> list[str]:
        texts = list(map(normalised, texts))
        starts, stops = self._doubtful_spans(*encode_symbols(texts, self.table))
        text_offsets = (
            prefix_sums(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        first_spans = np.searchsorted(starts, text_offsets)
        for row in np.flatnonzero(np.diff(first_spans)):
            text, row_spans, parts, cursor = (
                texts[row],
                slice(first_spans[row], first_spans[row + 1]),
                [],
                0,
            )
            for start, stop in zip(
                (starts[row_spans] - text_offsets[row]).tolist(),
                (stops[row_spans] - text_offsets[row]).tolist(),
            ):
                span = text[start:stop].rstrip("!")
                if any(map(str.isalpha, span)):
                    parts += text[cursor:start], (
                        self._decode_short if len(span) < 32 else self.decode
                    )(span)
                    cursor = start + len(span)
            texts[row] = "".join([*parts, text[cursor:]])
        return texts
