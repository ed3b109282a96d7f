"""Exact Shapley values for a tree ensemble (Lundberg, Erion and Lee, 2018), computed per leaf."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# A lookup table has one entry per combination of split outcomes, so its size is exponential in the number of splits.
MAX_SPLITS_PER_TABLE = 9


class Leaf(NamedTuple):
    """A leaf's feature bounds (`low < x <= high`) and the Shapley values of its term in the prediction.

    The values depend only on which of the leaf's conditions a row satisfies: `values[i, pattern]` is the Shapley value
    of the i-th feature, where `pattern` is the bitmask of satisfied conditions.
    """

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    values: np.ndarray


def compute_leaf_shapley_values(
    prediction: float, cover_fractions: np.ndarray
) -> np.ndarray:
    """Compute a leaf's `values` from the fraction of training rows that satisfy each of its conditions.

    A condition contributes its cover fraction when the feature is unknown, and 0 or 1 when it is known. The leaf's term
    is the product of these factors, so each Shapley value is a polynomial integral, exact under Gauss quadrature.
    """
    n_features = len(cover_fractions)
    deltas = (
        np.arange(2**n_features) >> np.arange(n_features)[:, None] & 1
    ) - cover_fractions[:, None]
    nodes, weights = np.polynomial.legendre.leggauss(n_features // 2 + 1)
    factors = cover_fractions[:, None, None] + deltas[:, :, None] * (nodes + 1) / 2
    return prediction * deltas * ((factors.prod(axis=0) / factors) @ weights) / 2


class SplitTable(NamedTuple):
    """A lookup table of Shapley values summed over a group of leaves, indexed by the outcome of their `splits`.

    Each split is a (feature, threshold) pair. `values[i, outcome]` is the Shapley value of the i-th feature, where
    `outcome` is the bitmask of splits whose threshold is exceeded, with the first split as the most significant bit.
    """

    splits: list[tuple[int, float]]
    features: list[int]
    values: np.ndarray


def _get_leaf_splits(leaf: Leaf) -> set[tuple[int, float]]:
    bounds = zip(
        leaf.features.tolist() * 2,
        [*leaf.low.tolist(), *leaf.high.tolist()],
        strict=True,
    )
    return {(feature, bound) for feature, bound in bounds if np.isfinite(bound)}


def _build_split_table(
    leaves: Sequence[Leaf], splits: list[tuple[int, float]]
) -> SplitTable:
    outcomes = np.arange(2 ** len(splits))
    features = sorted({feature for feature, _ in splits})
    exceeds = {
        split: outcomes >> bit_index & 1
        for bit_index, split in enumerate(reversed(splits))
    }
    values = np.zeros((len(features), len(outcomes)))
    for leaf in leaves:
        conditions = zip(
            leaf.features.tolist(), leaf.low.tolist(), leaf.high.tolist(), strict=True
        )
        satisfied = (
            exceeds.get((feature, low), 1) & ~exceeds.get((feature, high), 0)
            for feature, low, high in conditions
        )
        pattern = sum(bits << bit_index for bit_index, bits in enumerate(satisfied))
        values[np.searchsorted(features, leaf.features)] += leaf.values[:, pattern]
    return SplitTable(splits, features, values)


def build_split_tables(leaves: Iterable[Leaf]) -> Iterator[SplitTable]:
    """Merge consecutive leaves, which share most of their splits, into tables so a row needs one lookup per group."""
    group, splits = [], set()
    for leaf in leaves:
        leaf_splits = _get_leaf_splits(leaf)
        if group and len(splits | leaf_splits) > max(MAX_SPLITS_PER_TABLE, len(splits)):
            yield _build_split_table(group, sorted(splits))
            group, splits = [], set()
        group.append(leaf)
        splits |= leaf_splits
    if group:
        yield _build_split_table(group, sorted(splits))


def compute_shapley_values(
    rows: np.ndarray, tables: Sequence[SplitTable]
) -> dict[str, np.ndarray]:
    """Compute each feature's contribution to each row's prediction."""
    columns = np.ascontiguousarray(rows.T)
    contributions = np.zeros_like(columns)
    for table in tables:
        outcome = np.zeros(len(rows), np.min_scalar_type(table.values.shape[1] - 1))
        for feature, threshold in table.splits:
            outcome += outcome
            outcome += columns[feature] > threshold
        outcome = outcome.astype(np.intp)
        for feature, values in zip(table.features, table.values, strict=True):
            contributions[feature] += values.take(outcome, mode="clip")
    return {"contributions": contributions.T}
