"""Rolling-window operations on a time series.

Indicators are written once against the `RollingSeries` protocol. Historical data implements it with window functions,
and forecasting with an array that grows by one predicted close per step. Training and inference therefore use
identical features, which avoids training-serving skew.

Spark evaluates a window aggregate once per reference, so assign it to a column if it is used more than once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    get,
    lit,
    size,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tickerloom.functions.numbers import as_column


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date.

    Use it on rows deduplicated by ticker and date. Each partition is then bounded at about 250 rows per year,
    regardless of the ticker's raw row count.
    """
    return Window.partitionBy("ticker").orderBy("trade_date")


class RollingSeries(Protocol):
    """A series with row-based windows ending at the current row. Incomplete windows return null unless `partial`."""

    value: Column

    def lag(self, periods: int = 1) -> Column:
        """Return the value `periods` rows before the current row."""

    def mean(self, window_size: int, partial: bool = False) -> Column:
        """Return the rolling mean."""

    def std(self, window_size: int, partial: bool = False) -> Column:
        """Return the rolling sample standard deviation."""

    def moves(self, transform: Callable[[Column], Column]) -> RollingSeries:
        """Return the series of first differences with `transform` applied. The difference is null on the first row."""


class WindowSeries:
    """A `RollingSeries` backed by window functions, by default partitioned by ticker and ordered by trade date."""

    def __init__(self, value: Column | str, window_spec: WindowSpec | None = None):
        self.value = as_column(value)
        self.order = window_spec or ticker_date_window()

    def lag(self, periods: int = 1) -> Column:
        return F.lag(self.value, periods).over(self.order)

    def lead(self, periods: int = 1) -> Column:
        """Return the value `periods` rows after the current row."""
        return F.lead(self.value, periods).over(self.order)

    def mean(self, window_size: int, partial: bool = False) -> Column:
        return self._moving(avg(self.value), window_size, partial)

    def std(self, window_size: int, partial: bool = False) -> Column:
        return self._moving(stddev_samp(self.value), window_size, partial)

    def moves(self, transform: Callable[[Column], Column]) -> WindowSeries:
        return WindowSeries(transform(self.value - self.lag()), self.order)

    def _moving(self, aggregate: Column, window_size: int, partial: bool) -> Column:
        frame = self.order.rowsBetween(1 - window_size, 0)
        if partial:
            return aggregate.over(frame)
        return when(count(self.value).over(frame) == window_size, aggregate.over(frame))


class ArraySeries:
    """A `RollingSeries` backed by an array of non-null values, newest first.

    The array must hold either the entire series or more values than the largest window.
    """

    def __init__(self, values: Column | str):
        self.values = as_column(values)
        self.value = get(self.values, 0)

    def lag(self, periods: int = 1) -> Column:
        return get(self.values, periods)

    def mean(self, window_size: int, partial: bool = False) -> Column:
        window = self._window(window_size, partial)
        return try_divide(
            F.aggregate(window, lit(0.0), lambda acc, x: acc + x), size(window)
        )

    def std(self, window_size: int, partial: bool = False) -> Column:
        window = self._window(window_size, partial)
        mean = self.mean(window_size, partial)
        sum_of_squares = F.aggregate(
            window, lit(0.0), lambda acc, x: acc + F.pow(x - mean, 2)
        )
        return sqrt(try_divide(sum_of_squares, size(window) - 1))

    def moves(self, transform: Callable[[Column], Column]) -> ArraySeries:
        return ArraySeries(
            F.transform(
                self.values, lambda x, i: transform(x - get(self.values, i + 1))
            )
        )

    def _window(self, window_size: int, partial: bool) -> Column:
        window = F.slice(self.values, 1, window_size)
        return window if partial else when(size(self.values) >= window_size, window)
