"""Exponential moving averages (EMAs) computed from cumulative sums, without Python UDFs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    last,
    least,
    row_number,
    when,
)

from tickerloom.functions.indicators import ema_alpha

# Fourteen orders of magnitude below double precision.
NEGLIGIBLE_WEIGHT = 1e-30
# Maximum block length as a multiple of an EMA's warm-up length. This keeps the weights well clear of overflow.
MAX_BLOCK_SPANS = 6


def ema_warmup_rows(span: int) -> int:
    """Return the number of rows after which a value's weight in the EMA becomes negligible."""
    if span < 2:
        raise ValueError("an exponential average needs a span of at least 2")
    return math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(1 - ema_alpha(span)))


def with_emas(
    df: DataFrame,
    value_col: str,
    spans: Iterable[int],
    partition_by: Sequence[str] = ("ticker",),
    order_by: Sequence[str] = ("trade_date",),
) -> DataFrame:
    """Add `ema_<span>` for each span, seeded with the first value of the series and using alpha = 2/(span+1).

    `value_col` must not contain nulls. The recurrence is unrolled into a cumulative sum with exponentially growing
    weights. These would overflow on a long series, so the sum restarts in blocks of at least `ema_warmup_rows` rows,
    each seeded with the final value of the previous block. All steps share one shuffle on `partition_by`, and similar
    spans share one sort.
    """
    remaining = sorted(set(spans), reverse=True)
    while remaining:
        block_rows = ema_warmup_rows(remaining[0])
        span_group = [
            span
            for span in remaining
            if block_rows <= MAX_BLOCK_SPANS * ema_warmup_rows(span)
        ]
        df, remaining = (
            _with_blocked_emas(
                df, value_col, span_group, block_rows, partition_by, order_by
            ),
            remaining[len(span_group) :],
        )
    return df


def _with_blocked_emas(
    df: DataFrame,
    value_col: str,
    spans: Sequence[int],
    block_rows: int,
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    block_window = (
        Window.partitionBy(*partition_by, "_ema_block")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy("_ema_block", "_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    block_offset = col("_row") % block_rows

    running_cols = {
        "_first": first(value_col),
        "_least": F.min(value_col),
        "_greatest": F.max(value_col),
    }
    running_cols = {
        name: aggregate.over(cumulative_window)
        for name, aggregate in running_cols.items()
    }
    decay_cols, block_sum_cols, ema_cols = {}, {}, []
    for span in spans:
        alpha = ema_alpha(span)
        decay = col(f"_decay_{span}")
        block_sum = col(f"_own_{span}")
        decay_cols[f"_decay_{span}"] = F.pow(1 - alpha, block_offset + 1)
        block_sum_cols[f"_own_{span}"] = (
            decay * alpha * F.sum(col(value_col) / decay).over(block_window)
        )
        running_cols[f"_inherited_{span}"] = last(
            when(block_offset == block_rows - 1, block_sum), ignorenulls=True
        ).over(preceding_window)
        ema = block_sum + decay * coalesce(f"_inherited_{span}", "_first")
        # Clamp to the running min and max so that floating-point error does not add noise to a constant series.
        ema_cols.append(
            least(greatest(ema, "_least"), "_greatest").alias(f"ema_{span}")
        )

    return (
        df.withColumn(
            "_row",
            row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) - 1,
        )
        .withColumns({"_ema_block": col("_row") - block_offset, **decay_cols})
        .withColumns(block_sum_cols)
        .withColumns(running_cols)
        .select(*df.columns, *ema_cols)
    )
