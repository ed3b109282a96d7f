"""Adapters that run NumPy kernels as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# A kernel maps a matrix to named arrays with one scalar or vector per input row. An aggregating kernel returns a
# single entry instead, in which case only the first input row is kept in the output.
Kernel = Callable[[np.ndarray], dict[str, np.ndarray]]

KERNEL_INPUT_COLUMN = "_kernel_input"


def _append_kernel_results(batch: pa.RecordBatch, kernel: Kernel) -> pa.RecordBatch:
    matrix = (
        batch[KERNEL_INPUT_COLUMN]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), -1)
    )
    batch = batch.drop_columns([KERNEL_INPUT_COLUMN])
    for name, result in kernel(matrix).items():
        values = pa.array(result.ravel(), from_pandas=True)
        if result.ndim == 2:
            values = pa.ListArray.from_arrays(
                np.arange(0, result.size + 1, result.shape[1]), values
            )
        batch = batch[: len(result)].append_column(name, values)
    return batch


def make_group_udf(
    kernel: Kernel, sort_cols: Sequence[str]
) -> Callable[[pa.Table], pa.Table]:
    """Build an `applyInArrow` function that sorts each group by `sort_cols` and runs the kernel on it."""

    def process_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(
            [(name, "ascending") for name in sort_cols]
        ).combine_chunks()
        return pa.Table.from_batches(
            [_append_kernel_results(sorted_group.to_batches()[0], kernel)]
        )

    return process_group


def make_batch_udf(
    kernel: Kernel,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that runs the kernel on each batch. The kernel must treat rows independently."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _append_kernel_results(batch, kernel) for batch in batches if len(batch)
        )

    return process_batches
