"""Utilities for Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them, rebased to start at 0."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from `data` and byte offsets, without copying the data."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, arrow_buffers)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) pairs of about `slice_bytes` each. Texts are never split, and nulls become empty."""
    texts = texts.fill_null("").cast(pa.string())
    starts = find_run_starts(buffers(texts)[1][:-1] // slice_bytes).tolist()
    for row_slice in map(slice, starts, [*starts[1:], len(texts)]):
        yield row_slice, texts[row_slice]


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row whose keys differ from the previous row's."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return mask


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(is_run_start(*keys))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` between consecutive offsets. Segments may be empty."""
    return np.diff(prefix_sums(values)[offsets])


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a fixed-size binary array with one value per row."""
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        arrow_type,
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())],
    )


def codes(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


def is_duplicate(values: pa.Array) -> np.ndarray:
    """Return a boolean mask marking values that duplicate an earlier one."""
    return ~is_run_start(np.maximum.accumulate(codes(values)))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by integer `keys` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
