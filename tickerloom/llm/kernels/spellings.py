"""Vectorized lookup of substrings in a vocabulary using polynomial hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15


class SubstringHasher:
    """Hashes any substring of a symbol array in constant time."""

    def __init__(self, symbols: np.ndarray):
        self.powers = np.cumprod(
            np.broadcast_to(np.uint64(HASH_BASE), len(symbols) + 1)
        )
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            np.multiply(symbols, self.powers[:-1], out=self.sums[1:]), out=self.sums[1:]
        )
        self.scale = np.uint64(pow(HASH_BASE, -len(symbols), 2**64))

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each substring. Equal substrings have equal hashes regardless of position."""
        return (
            (self.sums[stops] - self.sums[starts])
            * self.powers[::-1][starts]
            * self.scale
        )


class CostTable:
    """Maps each hash to its minimum cost, or to `default_cost` if the hash is unknown."""

    def __init__(self, hashes: np.ndarray, costs: np.ndarray, default_cost: float):
        order = np.lexsort((costs, hashes))
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.costs = np.append(costs[order], default_cost).astype(np.float32)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        encoded = pa.array(hashes).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        positions = np.searchsorted(self.hashes, unique_hashes)
        return self.costs[
            np.where(self.hashes[positions] == unique_hashes, positions, -1)
        ][encoded.indices.to_numpy()]


class HashFilter:
    """Single-hash Bloom filter for up to about `size` hashes. False positives are possible; false negatives are not."""

    def __init__(self, size: int):
        index_bits = size.bit_length() + 1
        self.bits = np.zeros(1 << index_bits, np.uint8)
        self.shift = 64 - index_bits

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> self.shift).view(np.int64), 1 << (
            (hashes >> (self.shift - 3)).astype(np.uint8) & 7
        )

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        np.bitwise_or.at(self.bits, *self._places(hashes))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._places(hashes)
        return (self.bits[byte_indices] & bit_masks) > 0
