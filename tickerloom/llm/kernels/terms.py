"""Sparse logistic regression over word-prefix features."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

RIDGE_PENALTY = 0.05
# Minimum chi-square statistic for a term to be considered significant.
MIN_EVIDENCE = 16.0
# Minimum precision for a term to classify a text as positive on its own.
MIN_INDICATOR_PRECISION = 0.9


class TermRates(NamedTuple):
    """A term's occurrences per character in toxic text, and its background rate in clean text."""

    toxic: float
    clean: float


def estimate_background_rates(
    term_stats: Mapping[str, tuple[float, float, int]], size_ratio: float
) -> dict[str, TermRates]:
    """Estimate rates for the terms that can occur in clean text by chance.

    `term_stats` maps each term to its toxic count, its clean count and the total length of the toxic texts containing
    it. The rate is measured only over those texts, since a term may be specific to one language. `size_ratio` is the
    total toxic text length divided by the total clean text length. A term backs off to its longest prefix's toxic share
    unless its own counts differ significantly; otherwise rare forms of a stem found in clean text would look conclusive.
    """
    toxic_shares: dict[str, float] = {}
    rates = {}
    for term, (toxic_count, clean_count, toxic_length) in sorted(term_stats.items()):
        term_share = toxic_count / (toxic_count + clean_count)
        stem_share = next(
            (
                toxic_shares[term[:length]]
                for length in reversed(range(len(term)))
                if term[:length] in toxic_shares
            ),
            term_share,
        )
        class_stats = (toxic_count, term_share, stem_share), (
            clean_count,
            1 - term_share,
            1 - stem_share,
        )
        g_statistic = 2 * sum(
            count * math.log(observed / expected)
            for count, observed, expected in class_stats
            if count
        )
        share = toxic_shares[term] = (
            term_share if g_statistic >= MIN_EVIDENCE else stem_share
        )
        if share < 1:
            rates[term] = TermRates(
                toxic_count / toxic_length,
                toxic_count / toxic_length * size_ratio * (1 - share) / share,
            )
    return rates


def count_excess_occurrences(
    positions: Sequence[int], text_length: int, rates: TermRates | None
) -> float:
    """Count a term's occurrences in excess of its background rate, or all occurrences if `rates` is None.

    The result is the maximum log-likelihood ratio of the two rates over passages of any length, in units of one
    occurrence. The log of the number of passages is subtracted, since longer texts contain more random clusters.
    """
    if rates is None:
        return len(positions)
    if rates.toxic <= rates.clean:
        return 0.0
    max_llr = current_llr = occurrence_llr = math.log(rates.toxic / rates.clean)
    for prev_position, position in pairwise(positions):
        current_llr = occurrence_llr + max(
            current_llr - (rates.toxic - rates.clean) * (position - prev_position), 0.0
        )
        max_llr = max(max_llr, current_llr)
    return max(max_llr - math.log1p(rates.toxic * text_length), 0.0) / occurrence_llr


class TermMatcher:
    """Finds terms in a text. A term matches a word prefix, or a whole word if it has a trailing space.

    `rates` covers the terms that also occur in clean text.
    """

    def __init__(self, terms: Sequence[str], rates: Mapping[str, TermRates]):
        self.automaton = ahocorasick.Automaton()
        self.rates = list(map(rates.get, terms))
        for term_id, term in enumerate(terms):
            pattern = term.rstrip()
            existing_entries = self.automaton.get(pattern, [])
            self.automaton.add_word(
                pattern, [*existing_entries, (term_id, len(pattern), term != pattern)]
            )
        self.automaton.make_automaton()

    def __call__(self, text: str) -> dict[int, float]:
        """Return the excess occurrence count of each term found in the text, keyed by term id."""
        positions_by_term = defaultdict(list)
        for end_index, entries in (
            self.automaton.iter(text) if len(self.automaton) else ()
        ):
            for term_id, length, is_whole_word in entries:
                at_word_start = (
                    end_index < length or not text[end_index - length].isalpha()
                )
                if at_word_start and not (
                    is_whole_word and text[end_index + 1 : end_index + 2].isalpha()
                ):
                    positions_by_term[term_id].append(end_index)
        return {
            term_id: count_excess_occurrences(positions, len(text), self.rates[term_id])
            for term_id, positions in positions_by_term.items()
        }


def strength(counts: np.ndarray | float) -> np.ndarray | float:
    """Convert counts to log-scaled feature values: 1 for a single occurrence, increasing without bound.

    Log scaling prevents a few long texts from dominating the fit.
    """
    return np.log2(1 + counts)


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""

    def compute_loss(candidate_weights: np.ndarray) -> float:
        logits = design_matrix @ candidate_weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + RIDGE_PENALTY / 2 * candidate_weights @ candidate_weights

    for _ in range(50):
        probs = logistic(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - RIDGE_PENALTY * weights
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def select_terms(
    rows: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    max_terms: int,
) -> tuple[float, dict[int, float]]:
    """Run forward selection on a sparse count matrix, returning the intercept and the weights by term id.

    Each step uses the score test to add the term that best explains the remaining false negatives, then refits all
    weights. Ties are broken by the lowest term id.
    """
    selected_ids: list[int] = []
    design_matrix = np.ones((len(labels), 1))
    weights = _fit_logistic_regression(design_matrix, labels, np.zeros(1))
    while len(term_ids) and len(selected_ids) < max_terms:
        probs = logistic(design_matrix @ weights)
        gradient = np.bincount(term_ids, counts * (labels - probs)[rows]).clip(min=0)
        # Floor the model variance with an empirical one, so a few mislabelled rows cannot make a term significant.
        variance = np.maximum(probs * (1 - probs), (labels - probs) ** 2 / 8)
        scores = gradient**2 / (
            np.bincount(term_ids, counts**2 * variance[rows]) + RIDGE_PENALTY
        )
        scores[selected_ids] = 0
        best_id = int(scores.argmax())
        if scores[best_id] < MIN_EVIDENCE:
            break
        selected_ids.append(best_id)
        design_matrix = np.column_stack(
            [
                design_matrix,
                np.bincount(rows, counts * (term_ids == best_id), len(labels)),
            ]
        )
        weights = _fit_logistic_regression(design_matrix, labels, np.append(weights, 0))
    return float(weights[0]), dict(zip(selected_ids, weights[1:].tolist()))


def find_indicator_terms(
    vocabulary: Sequence[str],
    rows: np.ndarray,
    term_ids: np.ndarray,
    labels: np.ndarray,
    selected_ids: Collection[int],
) -> dict[int, float]:
    """Return the log odds of high-precision terms that remain significant after allowing for multiple testing.

    `select_terms` skips a term that always co-occurs with others, although it may appear alone in a new text. When one
    term is a prefix of another, prefer the one in `selected_ids`, then the higher likelihood ratio, then the lower id.
    """
    if len(set(labels)) < 2:
        return {}
    doc_counts = np.bincount(term_ids, minlength=len(vocabulary))
    positive_counts = np.bincount(term_ids, labels[rows], len(vocabulary))
    base_rate = labels.mean()
    precision = (positive_counts + base_rate) / (doc_counts + 1)
    llr = positive_counts * np.log(precision / base_rate) + (
        doc_counts - positive_counts
    ) * np.log((1 - precision) / (1 - base_rate))
    significant_ids = np.flatnonzero(
        (precision >= MIN_INDICATOR_PRECISION) & (llr >= 2 * np.log(len(labels)))
    )
    log_odds: dict[int, float] = {}
    for term_id in sorted(significant_ids.tolist(), key=lambda term_id: -llr[term_id]):
        other_terms = (
            vocabulary[other_id]
            for other_id in (*selected_ids, *log_odds)
            if other_id != term_id
        )
        if not any(
            vocabulary[term_id].startswith(other)
            or other.startswith(vocabulary[term_id])
            for other in other_terms
        ):
            log_odds[term_id] = float(
                np.log(precision[term_id] / (1 - precision[term_id]))
            )
    return log_odds
