"""Hamming-distance search over 64-bit keys using dual-tree traversal of a binary trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tickerloom.llm.kernels.arrays import prefix_sums

# Maximum number of node pairs expanded at once.
FRONTIER = 1 << 16


def find_close_pairs(
    keys: np.ndarray, node_pairs: np.ndarray, depth: int, budget: int
) -> Iterator[np.ndarray]:
    """Yield the key pairs under `node_pairs` that are within Hamming distance `budget`, as rows of two indices.

    A node is a sorted range of `keys` that share their first `depth` bits. Each row of `node_pairs` holds the
    start and stop of two nodes, which may be the same node. A pair is pruned as soon as the Hamming distance between
    its nodes' prefixes exceeds the budget.
    """
    stack = [(depth, node_pairs)]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [(depth, chunk) for chunk in np.array_split(pairs, 2)]
            continue
        left_start, left_stop, right_start, right_stop = pairs.T
        diff_bits = keys[left_start] ^ keys[right_start]
        # If both nodes hold a single key, compare the full keys directly instead of descending further.
        is_leaf_pair = (left_stop - left_start == 1) & (right_stop - right_start == 1)
        yield pairs[
            is_leaf_pair
            & (left_start != right_start)
            & (np.bitwise_count(diff_bits) <= budget)
        ][:, ::2]
        pairs = pairs[
            ~is_leaf_pair & (np.bitwise_count(diff_bits >> 64 - depth) <= budget)
        ]
        if len(pairs):
            stack.append(
                (
                    depth + 1,
                    _expand_child_pairs(
                        pairs, prefix_sums(keys >> 63 - depth & 1 == 0)
                    ),
                )
            )


def _expand_child_pairs(pairs: np.ndarray, zero_prefix_sums: np.ndarray) -> np.ndarray:
    """Return the pairs of non-empty child nodes. Within a node, keys whose next bit is 0 precede those with a 1."""

    def split_nodes(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = start + zero_prefix_sums[stop] - zero_prefix_sums[start]
        return [(start, split), (split, stop)]

    left_children = split_nodes(pairs[:, 0], pairs[:, 1])
    right_children = split_nodes(pairs[:, 2], pairs[:, 3])
    child_pairs = np.concatenate(
        [
            np.column_stack([*left, *right])
            for left in left_children
            for right in right_children
        ]
    )
    return child_pairs[
        (child_pairs[:, 0] < child_pairs[:, 1])
        & (child_pairs[:, 2] < child_pairs[:, 3])
        & (child_pairs[:, 0] <= child_pairs[:, 2])
    ]


def find_component_roots(size: int, edge_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Map each of `size` vertices to the smallest vertex in its connected component. Edges are streamed, not stored."""
    roots = np.arange(size)
    for edges in edge_batches:
        while len(
            edges := (edge_roots := roots[edges])[edge_roots[:, 0] != edge_roots[:, 1]]
        ):
            np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
