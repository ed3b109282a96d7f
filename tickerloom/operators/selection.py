"""Row filters by ticker, recency and history length. None of them depend on the system clock."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import chain, islice, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lit,
    row_number,
    upper,
    when,
)

from tickerloom.functions.numbers import as_column

MAX_IN_LIST_VALUES = 1000


def _case_variants(name: str) -> Iterator[str]:
    return map("".join, product(*(sorted({letter, letter.lower()}) for letter in name)))


def matches_tickers(ticker_col: Column | str, tickers: Sequence[str] | None) -> Column:
    """Build a case-insensitive predicate that matches the given tickers; always true if `tickers` is None.

    The predicate uses the untransformed column where possible so it can be pushed down to the Parquet scan. It lists
    all case variants if there are few, and otherwise combines a range filter with an uppercase comparison.
    """
    if tickers is None:
        return lit(True)
    if isinstance(tickers, str):
        raise TypeError("tickers must be a list of names, not one string")
    ticker_col = as_column(ticker_col)
    names = sorted({name.strip().upper() for name in tickers})
    if not all(map(str.isascii, names)):
        return upper(ticker_col).isin(names)
    variants = list(
        islice(chain.from_iterable(map(_case_variants, names)), MAX_IN_LIST_VALUES + 1)
    )
    if len(variants) <= MAX_IN_LIST_VALUES:
        return ticker_col.isin(variants)
    return ticker_col.between(names[0], max(map(str.lower, names))) & upper(
        ticker_col
    ).isin(names)


def filter_by_tickers(
    df: DataFrame, tickers: Sequence[str] | None, ticker_col: Column | str = "ticker"
) -> DataFrame:
    """Filter to the given tickers, or return all rows if `tickers` is None."""
    return df if tickers is None else df.filter(matches_tickers(ticker_col, tickers))


def build_pushdown_filter(
    batch_df: DataFrame, column: str, max_values: int = MAX_IN_LIST_VALUES
) -> Column:
    """Build a predicate that matches every non-null value of `column` in the batch and lets a scan skip most others.

    Uses an IN list if there are few distinct values, so a single old date does not force a scan of every date since.
    Otherwise falls back to a min/max range.
    """
    values = [
        value
        for (value,) in batch_df.select(column)
        .distinct()
        .limit(max_values + 1)
        .collect()
    ]
    if len(values) <= max_values:
        return col(column).isin(values)
    return col(column).between(*batch_df.agg(F.min(column), F.max(column)).first())


def is_in_lookback(date_col: Column, days: int, as_of: Column | date) -> Column:
    """Check whether a date falls between `days` days before `as_of` and `as_of`, inclusive."""
    return date_col.between(date_sub(lit(as_of), days), lit(as_of))


def filter_by_min_rows(
    df: DataFrame, min_rows: int, condition: Column | None = None
) -> DataFrame:
    """Keep tickers with at least `min_rows` daily rows, counting only rows that match `condition` if given."""
    row_count = (count("*") if condition is None else count_if(condition)).over(
        Window.partitionBy("ticker")
    )
    return (
        df.withColumn("_enough", row_count >= min_rows)
        .filter("_enough")
        .drop("_enough")
    )


def select_recent_bars(
    bars: DataFrame, days: int, as_of: Column | date, min_history_rows: int = 30
) -> DataFrame:
    """Select each ticker's recent bars and record the selection rule in `picked_by`.

    'all': every bar, if there are fewer than `min_history_rows`. 'window': the bars in the lookback window, if any.
    'latest': otherwise the last `days` bars, so a ticker that stopped trading still has data to display.
    """
    ticker_window = Window.partitionBy("ticker")
    is_recent = col("_age").between(0, days)
    rule = (
        when(count("*").over(ticker_window) < min_history_rows, "all")
        .when(F.max(is_recent).over(ticker_window), "window")
        .otherwise("latest")
    )
    picked_by = col("picked_by")
    is_selected = (
        when(picked_by == "window", is_recent)
        .when(picked_by == "latest", col("_rank") <= days)
        .otherwise(True)
    )
    return (
        bars.withColumn("_age", datediff(lit(as_of), "trade_date"))
        .withColumns(
            {
                "picked_by": rule,
                "_rank": row_number().over(ticker_window.orderBy(desc("trade_date"))),
            }
        )
        .filter(is_selected)
        .drop("_age", "_rank")
    )
