"""Text chunking and memoization, so that per-word computations run once per distinct word."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.kernels.arrays import buffers, from_buffers

CACHE_BYTES = 64 << 20


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Bytes that start a non-whitespace character. The four excluded UTF-8 lead bytes may start a Unicode space.
IS_NON_SPACE_BYTE = (np.arange(256) > 0x20) & ~_make_byte_mask(b"\xc2\xe1\xe2\xe3")
IS_ASCII_LETTER = _make_byte_mask(string.ascii_letters.encode())


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into word-sized chunks. Returns the chunks and the offsets delimiting each text's chunks.

    Splits occur only where word-level tokenizers also split: before the space or newline that precedes a word, after
    that newline, and between a letter and a period or comma.
    """
    data, offsets = buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        IS_NON_SPACE_BYTE[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] == ord("\n")] + 1] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[IS_ASCII_LETTER[data[before_punctuation]]] + 1] = (
        True
    )
    chunk_offsets = np.flatnonzero(is_boundary)
    return from_buffers(data, chunk_offsets, pa.string()), np.searchsorted(
        chunk_offsets, offsets
    )


class ChunkCache:
    """Memoizes a function over strings. Above `capacity` bytes, all entries outside the current batch are evicted."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = CACHE_BYTES
    ):
        self.compute, self.capacity = compute, capacity
        self.chunks = pa.array([], pa.string())
        self.results = compute(self.chunks)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary
        # Build the hash table on the batch's few distinct strings and probe it with the larger cache to keep it small.
        batch_indices = pc.index_in(self.chunks, distinct).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        missing = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.chunks) + np.arange(len(missing))
        self.chunks = pa.concat_arrays([self.chunks, missing])
        self.results = pa.concat_arrays([self.results, self.compute(missing)])
        results = self.results.take(cache_indices)
        if self.chunks.nbytes + self.results.nbytes > self.capacity:
            self.chunks, self.results = distinct, results
        return results.take(encoded.indices)
