"""Detect license texts and notices in documents using the Dice coefficient of their word bigrams.

For multisets of s and t bigrams with c in common, the coefficient is 2c / (s + t). Since c is at most min(s, t), a
passage can only reach a threshold d if s lies between t * d / (2 - d) and t * (2 - d) / d. These bounds prune both the
candidate templates for a document and the passages compared against them.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, get
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickerloom.llm.corpus import map_texts, cache_per_worker
from tickerloom.llm.license_templates import TEMPLATES

MIN_DICE = 0.8
MATCHES_SCHEMA = "array<struct<license: string, dice: double, start: int, stop: int, shared_bigrams: int>>"

WORD_PATTERN = re.compile(r"[^\W_]+")
NON_WHITESPACE_PATTERN = re.compile(r"\S+")
URL_PATTERN = re.compile(r"https?://\S+")
SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
# Map words that licenses use interchangeably to a canonical form.
CANONICAL_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "released": "licensed",
    "distributed": "licensed",
    "v": "version",
    "owner": "holder",
    "owners": "holders",
}

Bigram = tuple[str, str]


def normalise_words(text: str) -> list[str]:
    """Split text into canonical lowercase words, dropping punctuation, comment markers and URLs."""
    words = WORD_PATTERN.findall(
        URL_PATTERN.sub("", unicodedata.normalize("NFKC", text).lower()).replace(
            " & ", " and "
        )
    )
    return list(map(CANONICAL_WORDS.get, words, words))


class Template(NamedTuple):
    """A license's bigrams, their total count, and the minimum and maximum bigram count of a matching passage."""

    license: str
    bigrams: Counter[Bigram]
    size: int
    least: int
    most: int


class Word(NamedTuple):
    """A normalized word, its character offsets, and the range of word indices in its sentence or line."""

    text: str
    start: int
    stop: int
    sentence: range


class Match(NamedTuple):
    """A passage that matches a license template."""

    license: str
    dice: float
    start: int
    stop: int
    shared_bigrams: int


def _iter_word_spans(sentence: str) -> Iterator[tuple[str, int, int]]:
    """Yield each normalized word with its start and stop offsets.

    If normalization changes the word count of a whitespace-delimited chunk, its words all get the whole chunk's span.
    """
    for chunk in NON_WHITESPACE_PATTERN.finditer(sentence):
        words = normalise_words(sentence[max(chunk.start() - 1, 0) : chunk.end() + 1])
        raw_matches = list(WORD_PATTERN.finditer(sentence, *chunk.span()))
        for word, match in zip(
            words,
            raw_matches if len(raw_matches) == len(words) else [chunk] * len(words),
        ):
            yield word, *match.span()


def _tokenize_with_offsets(text: str) -> list[Word]:
    """Tokenize text, extending the spans of each sentence's first and last words to include its outer punctuation."""
    words: list[Word] = []
    for sentence in SENTENCE_PATTERN.finditer(text):
        spans, offset = list(_iter_word_spans(sentence[0])), sentence.start()
        word_indices = range(len(words), len(words) + len(spans))
        words += (
            Word(word, offset + start, offset + stop, word_indices)
            for word, start, stop in spans
        )
        if spans:
            words[word_indices[0]] = words[word_indices[0]]._replace(start=offset)
            words[-1] = words[-1]._replace(stop=sentence.end())
    return words


class LicenseMatcher:
    """Match texts against templates given as (license name, license text) pairs."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float):
        self.min_dice, self.templates = min_dice, []
        self.users: dict[Bigram, dict[int, int]] = defaultdict(
            dict
        )  # Inverted index: bigram -> {template index: count}
        ratio = min_dice / (2 - min_dice)
        for license, template_text in templates:
            bigrams = Counter(pairwise(normalise_words(template_text)))
            size = bigrams.total()
            for bigram, count in bigrams.items():
                self.users[bigram][len(self.templates)] = count
            min_size = math.ceil(round(size * ratio, 9))
            max_size = math.floor(round(size / ratio, 9))
            self.templates.append(Template(license, bigrams, size, min_size, max_size))

    def candidates(self, words: list[str]) -> list[Template]:
        """Return the templates whose lower bound the text meets in both total and potentially shared bigrams."""
        shared_counts: Counter[int] = Counter()
        for bigram in self.users.keys() & pairwise(words):
            shared_counts.update(self.users[bigram])
        upper_bounds = (
            (self.templates[index], min(count, len(words) - 1))
            for index, count in shared_counts.items()
        )
        return [template for template, count in upper_bounds if count >= template.least]

    def _passages(
        self, words: Sequence[Word], bigrams: Sequence[Bigram], template: Template
    ) -> Iterator[Match]:
        """Yield the passages that start and end on a shared bigram and meet the Dice threshold.

        A partial match that also occurs in another license, such as "this work is licensed under the", is ambiguous.
        It is expanded to sentence boundaries and rescored.
        """

        def compute_dice(first: int, last: int, n_shared: int) -> float:
            return 2 * n_shared / (last - first + template.size)

        def build_match(first: int, last: int, n_shared: int) -> Match:
            return Match(
                template.license,
                compute_dice(first, last, n_shared),
                words[first].start,
                words[last].stop,
                n_shared,
            )

        positions = [
            position
            for position, bigram in enumerate(bigrams)
            if bigram in template.bigrams
        ]
        other_template_ids = {
            template_id
            for template_id, other in enumerate(self.templates)
            if other.license != template.license
        }
        expanded_spans = set()
        for index, first in enumerate(positions):
            window_positions = positions[
                index : bisect_left(positions, first + template.most)
            ]
            if len(window_positions) < template.least:
                continue
            seen_counts, n_shared, ambiguous_ids = Counter(), 0, other_template_ids
            for position in window_positions:
                bigram = bigrams[position]
                seen_counts[bigram] += 1
                n_shared += seen_counts[bigram] <= template.bigrams[bigram]
                ambiguous_ids = (
                    ambiguous_ids and ambiguous_ids & self.users[bigram].keys()
                )
                if compute_dice(first, position + 1, n_shared) < self.min_dice:
                    continue
                if ambiguous_ids and n_shared < template.size:
                    expanded_spans.add(
                        (words[first].sentence[0], words[position + 1].sentence[-1])
                    )
                else:
                    yield build_match(first, position + 1, n_shared)
        for first, last in expanded_spans:
            if last - first <= template.most:
                n_shared = (Counter(bigrams[first:last]) & template.bigrams).total()
                if compute_dice(first, last, n_shared) >= self.min_dice:
                    yield build_match(first, last, n_shared)

    def __call__(self, text: str) -> list[Match]:
        """Return non-overlapping matches, selected greedily from best to worst."""
        templates = self.candidates(normalise_words(text))
        if not templates:
            return []
        words = _tokenize_with_offsets(text)
        bigrams = list(pairwise(word.text for word in words))
        matches = [
            match
            for template in templates
            for match in self._passages(words, bigrams, template)
        ]
        # Weighting by size ranks a full license above a notice inside it. Squaring the coefficient keeps a verbatim
        # notice from ranking below a longer template that shares one adjacent word by chance.
        matches.sort(
            key=lambda match: (
                -match.shared_bigrams * match.dice**2,
                match.start,
                match.license,
                match.stop,
            )
        )
        selected, covered_mask = [], bytearray(len(text))
        for match in matches:
            if covered_mask.find(1, match.start, match.stop) < 0:
                covered_mask[match.start : match.stop] = b"\x01" * (
                    match.stop - match.start
                )
                selected.append(match)
        return selected


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Find passages that match a license template anywhere in a text, even mid-sentence. Does not shuffle.

    Returns one row per input row with `doc_id`, the best match's `license` and `dice`, all `licenses` found (sorted),
    and the `matches` with `start` and `stop` offsets in code points. Among overlapping matches, the one with the
    highest `dice ** 2 * shared_bigrams` is kept; ties are broken by start offset, then by license name.

    Texts with no match, including null and empty texts, get a null `license` and `dice` and empty arrays. Rows with
    null or duplicate ids are scanned like any other. Empty input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    get_matcher = cache_per_worker(
        docs.sparkSession, LicenseMatcher, list(templates), min_dice
    )
    arrow_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))
    matches = map_texts(
        lambda texts: pa.array(
            [get_matcher()(text) for text in texts.to_pylist()], arrow_type
        ),
        MATCHES_SCHEMA,
    )
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        get("matches", 0).license.alias("license"),
        get("matches", 0).dice.alias("dice"),
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
