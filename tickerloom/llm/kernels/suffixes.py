"""Sparse suffix arrays: suffix sampling, sorting, merging, scanning and tie resolution.

A window is a substring of the minimum match length. Its anchor (minimizer) is the suffix with the smallest prefix hash
among those whose prefix lies inside the window. The anchor depends only on the window's content, so equal windows have
anchors with the same prefix at the same offset, and indexing only the anchors misses no matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickerloom.llm.kernels.arrays import (
    to_binary_array,
    buffers,
    codes,
    is_run_start,
    find_run_starts,
    is_duplicate,
    find_true_runs,
)

# Number of windows sampled per chunk, chosen to keep the working set in the CPU cache.
SAMPLING_CHUNK_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 20) - 1)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def suffix_dtype(min_length: int) -> np.dtype:
    """Return the entry dtype. A suffix begins at `start + lead` and anchors `windows` consecutive windows from `start`."""
    prefix_length = 8 * min(max(min_length // 24, 1), 4)
    return np.dtype(
        [
            ("prefix", f"S{prefix_length}"),
            ("doc_id", "<i8"),
            ("start", "<i4"),
            ("lead", "<i2"),
            ("windows", "<i2"),
        ]
    )


def _hash_words(words: Iterable[np.ndarray]) -> np.ndarray:
    hashes = np.uint64(1)
    for word in words:
        hashes = (hashes ^ word) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def hash_prefixes(suffixes: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed, non-negative hash of each suffix's prefix."""
    words = (
        np.ascontiguousarray(suffixes["prefix"])
        .view("<u8")
        .reshape(-1, suffixes.dtype["prefix"].itemsize // 8)
    )
    return (_hash_words(words.T) * HASH_MULTIPLIER >> 16).view(np.int64)


def _find_anchors(data: np.ndarray, min_length: int, prefix_length: int) -> np.ndarray:
    """Return the anchor position for each window of `data`, breaking ties by the leftmost position."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    num_prefixes = len(data) - prefix_length + 1
    hashes = _hash_words(
        words[shift : shift + num_prefixes] for shift in range(0, prefix_length, 8)
    )
    minima = hashes & ~POSITION_MASK | np.arange(num_prefixes, dtype=np.uint64)
    num_covered = 1
    num_candidates = min_length - prefix_length + 1
    while shift := min(num_covered, num_candidates - num_covered):
        minima = np.minimum(minima[:-shift], minima[shift:])
        num_covered = num_covered + shift
    return (minima & POSITION_MASK).view(np.int64)


def sample_suffixes(
    doc_ids: np.ndarray, texts: pa.Array, min_length: int
) -> Iterator[np.ndarray]:
    """Yield the anchor entries for all windows of the texts, in chunks."""
    dtype = suffix_dtype(min_length)
    prefix_length = dtype["prefix"].itemsize
    data, offsets = buffers(texts)
    for chunk_start in range(0, len(data) - min_length + 1, SAMPLING_CHUNK_SIZE):
        anchors = _find_anchors(
            data[chunk_start : chunk_start + SAMPLING_CHUNK_SIZE + min_length - 1],
            min_length,
            prefix_length,
        )
        run_starts = find_run_starts(anchors)
        positions = chunk_start + anchors[run_starts]
        rows = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(chunk_start + run_starts, offsets[rows])
        stops = np.minimum(
            chunk_start + np.append(run_starts[1:], len(anchors)),
            offsets[rows + 1] - min_length + 1,
        )
        prefixes = np.ndarray(
            len(data) - prefix_length + 1, dtype["prefix"], data, strides=1
        )[positions]
        fields = [
            prefixes,
            doc_ids[rows],
            starts - offsets[rows],
            positions - starts,
            stops - starts,
        ]
        yield np.asarray(np.rec.fromarrays(fields, dtype)).compress(starts < stops)


def merged(arrays: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Merge the arrays in lexicographic prefix order. The sort detects presorted inputs and only merges them."""
    suffixes = np.concatenate(
        [np.empty(0, np.uint8), *(array.view(np.uint8) for array in arrays)]
    ).view(dtype)
    return suffixes.take(np.argsort(suffixes["prefix"], kind="stable"))


def split_ties(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries of a sorted array deduplicated by prefix, and all entries whose prefix is not unique."""
    is_first = is_run_start(suffixes["prefix"])
    return suffixes.compress(is_first), suffixes.compress(
        ~(is_first & np.roll(is_first, -1))
    )


def merge_scan(batch: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join a sorted batch to a sorted level on prefix, returning unmatched batch entries and the matches from both."""
    positions = np.searchsorted(level["prefix"], batch["prefix"]).clip(
        max=len(level) - 1
    )
    is_match = level["prefix"][positions] == batch["prefix"]
    return batch.compress(~is_match), np.concatenate(
        [batch.compress(is_match), level.take(positions[is_match])]
    )


def serialize_block(suffixes: np.ndarray) -> bytes:
    """Serialize entries to zstd-compressed bytes in columnar layout."""
    return pa.compress(
        b"".join(suffixes[name].tobytes() for name in suffixes.dtype.names),
        "zstd",
        asbytes=True,
    )


def deserialize_block(
    block: bytes | pa.Buffer, num_entries: int, dtype: np.dtype
) -> np.ndarray:
    """Deserialize a block of `num_entries` entries written by `serialize_block`."""
    data = pa.decompress(block, num_entries * dtype.itemsize, "zstd")
    suffixes = np.empty(num_entries, dtype)
    for name, (field_dtype, offset) in dtype.fields.items():
        suffixes[name] = np.frombuffer(
            data, field_dtype, num_entries, num_entries * offset
        )
    return suffixes


def _build_match_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    windows: pa.Array | None = None,
):
    windows = (
        pa.nulls(len(starts), pa.binary())
        if windows is None
        else windows.cast(pa.binary())
    )
    span_columns = {
        "start": starts.astype(np.int32),
        "stop": (starts + lengths).astype(np.int32),
    }
    return pa.record_batch({"doc_id": doc_ids, **span_columns, "window": windows})


def resolve_ties(ties: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans by comparing each tied suffix's `context`, the bytes of the windows it anchors.

    Yields `doc_id`, `start` and `stop` for spans whose windows all occur earlier in `ties`. If a tie group is salted
    across tasks (`_salt` is not 0), each window's first local occurrence is also yielded, with its bytes in `window`.
    """
    ties = ties.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    is_duplicate_context = is_duplicate(ties["context"])
    duplicates = ties.filter(is_duplicate_context)
    yield _build_match_batch(
        duplicates["doc_id"].to_numpy(),
        duplicates["start"].to_numpy(),
        np.diff(buffers(duplicates["context"])[1]),
    )

    ties = ties.filter(~is_duplicate_context)
    head_codes = codes(ties["head"])
    ties = ties.filter(
        (np.bincount(head_codes)[head_codes] > 1) | (ties["_salt"].to_numpy() > 0)
    )
    doc_ids, starts, leads, salts = (
        ties[name].to_numpy() for name in ("doc_id", "start", "lead", "_salt")
    )
    data, offsets = buffers(ties["context"])
    is_duplicate_window = np.zeros(len(data), bool)
    max_shifts = np.diff(offsets) - min_length
    # Equal windows have the same anchor offset, so compare windows one anchor offset at a time.
    for lead in range(leads.max(initial=-1) + 1):
        shifts = leads - lead
        rows = np.flatnonzero((shifts >= 0) & (shifts <= max_shifts))
        positions = offsets[rows] + shifts[rows]
        windows = to_binary_array(sliding_window_view(data, min_length)[positions])
        is_duplicate_window[positions] = is_duplicate(windows)
        is_unresolved = ~is_duplicate_window[positions] & (salts[rows] > 0)
        if is_unresolved.any():
            rows = rows[is_unresolved]
            yield _build_match_batch(
                doc_ids[rows],
                starts[rows] + shifts[rows],
                min_length,
                windows.filter(is_unresolved),
            )
    run_starts, run_stops = find_true_runs(is_duplicate_window)
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    yield _build_match_batch(
        doc_ids[rows],
        starts[rows] + run_starts - offsets[rows],
        run_stops - run_starts + min_length - 1,
    )
