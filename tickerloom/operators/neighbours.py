"""Approximate nearest neighbour search that scales linearly with the number of rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, tanh

from tickerloom.kernels.neighbours import neighbour_radius
from tickerloom.operators.long_series import split_into_blocks, with_row_number
from tickerloom.operators.numeric import apply_to_groups
from tickerloom.runtime import reliable_checkpoint, repartition_for_compute

SEARCH_BLOCK_ROWS = 1024
NUM_CURVES = 3
# Grid offset between consecutive Z-order curves, in standard deviations.
CURVE_SHIFT = 0.37


def _quantize_coordinate(coordinate: Column, bits: int) -> Column:
    """Map a coordinate to a grid cell of the row's curve. The grid is finest near 0, where z-scores concentrate."""
    return floor(
        (tanh((coordinate + col("curve") * CURVE_SHIFT) / 2) + 1) * ((2**bits - 1) / 2)
    )


def _z_order_key(cell_cols: Sequence[str], bits: int) -> Column:
    """Interleave the bits of the cell indices into a Z-order (Morton) key, so nearby keys indicate nearby cells."""
    bit_mappings = (
        (name, bit, bit * len(cell_cols) + axis)
        for bit in range(bits)
        for axis, name in enumerate(cell_cols)
    )
    return expr(
        " | ".join(
            f"shiftleft({name} & {1 << bit}, {target_bit - bit})"
            for name, bit, target_bit in bit_mappings
        )
    )


def estimate_knn_distances(
    points: DataFrame,
    keys: Sequence[str],
    dimensions: int,
    k: int = 20,
    num_curves: int = NUM_CURVES,
    block_rows: int = SEARCH_BLOCK_ROWS,
) -> DataFrame:
    """Estimate `radius`, the distance from each row's standardised `point` to its `k`-th nearest neighbour.

    Rows are sorted along shifted Z-order curves and split into equal-sized blocks regardless of density, and each
    block is searched exactly. Searching a subset can only overestimate the radius, so the minimum across curves is
    kept: a row near a block boundary on one curve is usually well inside its block on another.
    """
    bits = 62 // dimensions
    cell_cols = {
        f"step_{axis}": _quantize_coordinate(col("point")[axis], bits)
        for axis in range(dimensions)
    }
    z_order_df = (
        reliable_checkpoint(points.select(*keys, "point"))
        .withColumn("curve", explode(lit(list(range(num_curves)))))
        .withColumns(cell_cols)
        .select(
            *keys, "point", "curve", _z_order_key(list(cell_cols), bits).alias("place")
        )
    )
    numbered_df = with_row_number(
        z_order_df, ["curve"], ["place", *keys], "position"
    ).drop("place")
    block_keys = ["curve", "block"]
    blocks_df = repartition_for_compute(
        split_into_blocks(numbered_df, "position", k, block_rows), *block_keys
    )
    kernel = partial(neighbour_radius, count=k)
    distances_df = apply_to_groups(
        blocks_df, block_keys, ["position"], "point", kernel, "radius double"
    )
    return distances_df.groupBy(*keys).agg(F.min("radius").alias("radius"))
