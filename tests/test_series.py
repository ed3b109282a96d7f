"""Tests for time series operators, using pandas as the reference implementation."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import NOON, day, to_sorted_pandas, random_walk, to_sorted_tuples
from tickerloom.functions.indicators import MACD_SPANS, macd, rsi
from tickerloom.functions.trailing import WindowSeries
from tickerloom.operators.ema import with_emas
from tickerloom.operators.long_series import (
    asof_join,
    split_into_blocks,
    with_row_number,
)
from tickerloom.operators.ticks import compute_price_moves, with_running_indicators
from tickerloom.runtime import create_local_df


def make_bars_df(spark, **closes_by_ticker):
    rows = [
        (ticker, day(i), close)
        for ticker, series in closes_by_ticker.items()
        for i, close in enumerate(series)
    ]
    return create_local_df(
        spark, rows[::-1], "ticker string, trade_date date, close_price double"
    )


def ema(values: pd.Series, span: int) -> pd.Series:
    return values.ewm(span=span, adjust=False).mean()


def test_emas_match_pandas_across_block_boundaries(spark):
    closes = {
        f"T{length}": random_walk(length, length)
        for length in (1, 2, 64, 65, 255, 256, 257, 1024, 1025, 5000)
    }
    closes["SPIKED"] = [1e12, *random_walk(3000, 7)]
    spans = (2, 5, 10, 200, *MACD_SPANS)
    result = to_sorted_pandas(
        with_emas(make_bars_df(spark, **closes), "close_price", spans).withColumns(
            macd()
        ),
        "trade_date",
    )
    for _, series in result.groupby("ticker"):
        for span in spans:
            np.testing.assert_allclose(
                series[f"ema_{span}"], ema(series.close_price, span), rtol=1e-11
            )
        macd_line = ema(series.close_price, 12) - ema(series.close_price, 26)
        np.testing.assert_allclose(
            series.macd_signal, ema(macd_line, 9), rtol=1e-9, atol=1e-10
        )


def test_macd_is_exactly_zero_for_flat_series(spark):
    flat_df = with_emas(
        make_bars_df(spark, FLAT=[0.1] * 2100), "close_price", MACD_SPANS
    ).withColumns(macd())
    assert to_sorted_tuples(flat_df.select(*macd()).distinct()) == [(0.0, 0.0, 0.0)]


@pytest.mark.parametrize(
    ("rule", "rising", "flat"),
    [("saturate", 100.0, None), ("null", None, None), ("epsilon", 100 / 1.001, 0.0)],
)
def test_rsi_zero_loss_rules(spark, rule, rising, flat):
    bars_df = make_bars_df(spark, UP=range(1, 16), FLAT=[3] * 15, DOWN=range(20, 5, -1))
    rsi_df = bars_df.withColumn("rsi", rsi(WindowSeries("close_price"), zero_loss=rule))
    latest_rsi = dict(
        to_sorted_tuples(rsi_df.where(col("trade_date") == day(14)), "ticker", "rsi")
    )
    assert latest_rsi == pytest.approx({"UP": rising, "FLAT": flat, "DOWN": 0.0})
    assert rsi_df.where("rsi IS NOT NULL").agg(F.min("trade_date")).first()[0] == day(
        13
    )


@pytest.fixture
def ticks(spark, many_partitions):
    """Return skewed ticks: one hot symbol, a third of whose ticks share a timestamp, and two low-volume symbols."""
    rng = np.random.default_rng(3)
    tick_counts = {"HOT": 6000, "COLD": 30, "ONE": 1}
    rows = [
        (symbol, NOON + timedelta(seconds=max(int(rng.integers(-500, 1000)), 0)), price)
        for symbol, length in tick_counts.items()
        for price in random_walk(length, length)
    ]
    rows_with_ids = [
        (int(tick_id), *row)
        for tick_id, row in zip(rng.permutation(len(rows)), rows, strict=True)
    ]
    return create_local_df(
        spark,
        rows_with_ids,
        "tick_id bigint, symbol string, quoted_at timestamp, price double",
    )


def test_running_indicators_match_pandas_across_block_boundaries(ticks):
    result = to_sorted_pandas(
        with_running_indicators(ticks.union(ticks), block_rows=1100),
        "quoted_at",
        "tick_id",
    )
    assert len(result) == ticks.count()
    for _, series in result.groupby("symbol"):
        price = series.price
        window = series.price.rolling(20)
        assert series.position.tolist() == list(range(1, len(series) + 1))
        np.testing.assert_allclose(
            series.price_z, (price - window.mean()) / window.std(), atol=1e-8
        )
        np.testing.assert_allclose(series.ema_20, ema(price, 20), rtol=1e-12)
        np.testing.assert_allclose(
            series.macd_signal, ema(ema(price, 12) - ema(price, 26), 9), atol=1e-10
        )


def test_price_moves_match_pandas_across_block_boundaries(ticks):
    ticks_pdf = to_sorted_pandas(ticks, "quoted_at", "tick_id").set_index("tick_id")
    expected = (
        ticks_pdf.groupby("symbol").price.pct_change().abs().dropna().sort_index()
    )
    np.testing.assert_allclose(
        to_sorted_pandas(compute_price_moves(ticks, block_rows=7), "tick_id").move,
        expected,
    )


def test_block_size_is_bounded_for_hot_symbol(ticks):
    blocks_df = split_into_blocks(
        with_row_number(ticks, ["symbol"], ["quoted_at", "tick_id"], "position"),
        "position",
        19,
        500,
    )
    assert (
        blocks_df.groupBy("symbol", "block").count().agg(F.max("count")).first()[0]
        == 519
    )


@pytest.mark.parametrize("block_rows", [1, 2000, 100_000])
def test_asof_join_forward_fills_across_blocks_without_right_rows(
    spark, ticks, block_rows
):
    rng = np.random.default_rng(4)
    seconds = [*rng.integers(-50, 1000, 500).tolist(), *range(2000, 6000)]
    rows = [
        (i, rng.choice(["HOT", "HOT", "ONE", "NONE"]), NOON + timedelta(seconds=s))
        for i, s in enumerate(seconds)
    ]
    events_df = create_local_df(
        spark,
        [*rows, (-1, "HOT", None)],
        "doc_id bigint, symbol string, created_at timestamp",
    )

    order_cols = ("created_at", "doc_id"), ("quoted_at", "tick_id")
    result = to_sorted_pandas(
        asof_join(events_df, ticks.union(ticks), "symbol", *order_cols, block_rows),
        "doc_id",
    )

    left = to_sorted_pandas(events_df.dropna(), "created_at")
    right = to_sorted_pandas(ticks, "quoted_at", "tick_id")
    expected = pd.merge_asof(
        left, right, left_on="created_at", right_on="quoted_at", by="symbol"
    ).sort_values("doc_id")
    np.testing.assert_array_equal(result.tick_id, [np.nan, *expected.tick_id])
