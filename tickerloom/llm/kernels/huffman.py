"""Canonical, length-limited Huffman codes over token ids."""

from __future__ import annotations

import numpy as np

from tickerloom.llm.kernels.arrays import prefix_sums, find_run_starts

# A code plus its bit offset within its first byte (up to 7) must fit in 32 bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg)."""
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(counts)} ids"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    packages, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], packages])
        weight_order = np.argsort(weights, kind="stable")
        leaf_masks.append(weight_order < len(counts))
        packages = (
            weights[weight_order[: len(weight_order) // 2 * 2]]
            .reshape(-1, 2)
            .sum(axis=1)
        )
    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = is_leaf[:num_selected].sum()
        lengths[order[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """Canonical prefix code for `ids` with the given code `lengths`, assigned in ascending (length, id) order."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = ids[order]
        lengths = lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        slot_counts = 1 << self.width - lengths
        # Codes are stored left-aligned in a 64-bit word.
        self.codes = np.zeros(ids.max(initial=0) + 1, np.uint64)
        self.codes[ids] = (
            prefix_sums(slot_counts)[:-1].astype(np.uint64) << 64 - self.width
        )
        self.lengths = np.zeros(len(self.codes), np.uint8)
        self.lengths[ids] = lengths
        # Decoding table: maps the next `width` bits to the id whose code they start with.
        self.table = np.resize(np.repeat(ids, slot_counts), 1 << self.width).astype(
            np.min_scalar_type(len(self.codes))
        )

    def encode(
        self, ids: np.ndarray, tokens_per_block: int
    ) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty id array, returning the MSB-first bitstream and the bit offset of each block."""
        bit_offsets = prefix_sums(self.lengths[ids])
        starts = bit_offsets[:-1].view(np.uint64)
        # A code spans at most two consecutive 32-bit words.
        word_pairs = np.bitwise_or.reduceat(
            self.codes[ids] >> (starts & 31), find_run_starts(starts >> 5)
        )
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            bit_offsets[:-1:tokens_per_block],
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, tokens_per_block: int
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets into ids, vectorized across blocks. A short last block is padded."""
        padded = bitstream + bytes(tokens_per_block * self.width // 8 + 5)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)
        ids = np.empty((tokens_per_block, len(block_offsets)), self.table.dtype)
        bit_offsets = block_offsets.astype(np.int64)
        for step_ids in ids:
            step_ids[:] = self.table[
                windows[bit_offsets >> 3] >> 32 - self.width - (bit_offsets & 7)
                & len(self.table) - 1
            ]
            bit_offsets += self.lengths[step_ids]
        return ids.T.ravel()
