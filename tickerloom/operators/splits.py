"""Train/test splits and cross-validation folds for each ticker's daily rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.functions.trailing import ticker_date_window

SEED = 42
TRAIN_PERCENT = 80
NUM_FOLDS = 5


def is_train() -> Column:
    """Check whether a row is in the training split."""
    return col("split") == "train"


def is_test() -> Column:
    """Check whether a row is in the test split."""
    return col("split") == "test"


def _rank_and_count(condition: Column) -> tuple[Column, Column]:
    cumulative_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_if(condition).over(cumulative_window), count_if(condition).over(
        full_window
    )


def time_split(is_sample: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """Assign each ticker's earliest `train_percent` percent of samples (rounded down) to 'train', the rest to 'test'.

    Rows that are not samples get null.
    """
    rank, count = _rank_and_count(is_sample)
    return when(
        is_sample, when(rank * 100 <= count * train_percent, "train").otherwise("test")
    )


def random_split(train_percent: int = TRAIN_PERCENT, seed: int = SEED) -> Column:
    """Assign 'train' or 'test' by a seeded hash of ticker and date, so row order and retries don't affect the split."""
    bucket = pmod(xxhash64(lit(seed), "ticker", "trade_date"), lit(100))
    return when(bucket < train_percent, "train").otherwise("test")


def with_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add `fold`, the fold in which a row is test data. The row is training data for all later folds.

    A ticker's test blocks are equally sized and end at its last row. The earliest rows, including the remainder, get
    fold 0 and are only used for training. Tickers with too few rows to fill every block are dropped.
    """
    rank, count = _rank_and_count(lit(True))
    sized_df = df.withColumns(
        {"_after": count - rank, "_block": floor(count / (num_folds + 1))}
    ).filter("_block > 0")
    fold = greatest(num_folds - floor(try_divide("_after", "_block")), lit(0))
    return sized_df.select(*df.columns, fold.cast("int").alias("fold"))


def describe_folds(folds_df: DataFrame) -> DataFrame:
    """Return the row count and date range of the training and test sets for each ticker and fold."""
    test_blocks = folds_df.groupBy("ticker", "fold").agg(
        F.count("*").alias("test_rows"),
        F.min("trade_date").alias("test_start"),
        F.max("trade_date").alias("test_end"),
    )
    prior_folds_window = (
        Window.partitionBy("ticker")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return test_blocks.select(
        "ticker",
        "fold",
        F.sum("test_rows").over(prior_folds_window).alias("train_rows"),
        "test_rows",
        F.min("test_start").over(prior_folds_window).alias("train_start"),
        F.max("test_end").over(prior_folds_window).alias("train_end"),
        "test_start",
        "test_end",
    ).filter("fold > 0")
