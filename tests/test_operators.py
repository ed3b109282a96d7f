"""Tests for column, key and text operators."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, day, to_sorted_pandas, to_sorted_tuples
from tickerloom.operators.columns import get_numeric_columns, standardize_column_names
from tickerloom.operators.joins import salted_join, find_hot_keys, with_salt
from tickerloom.operators.selection import filter_by_tickers, build_pushdown_filter
from tickerloom.plans.charts import technical_chart_series
from tickerloom.plans.features import random_train_test_split
from tickerloom.plans.posts import reddit_compound_sentiment, social_daily_by_platform
from tickerloom.plans.prices import lookback_or_latest_bars
from tickerloom.runtime import create_local_df


def test_vendor_column_names_are_standardized(spark):
    vendor_columns = [
        "Date",
        "Close",
        "close",
        "1. open",
        "Open",
        " Adj Close",
        "symbol",
    ]
    standardized_df = standardize_column_names(
        spark.range(1).select(*map(lit, range(7))).toDF(*vendor_columns)
    )
    expected_source_indexes = {
        "trade_date": 0,
        "close_price": 2,
        "open_price": 3,
        "adj_close": 5,
        "ticker": 6,
    }
    assert standardized_df.first().asDict() == expected_source_indexes


def test_numeric_columns_include_integer_types(spark):
    df = create_local_df(
        spark, [], "name string, count bigint, share double, flag boolean, day date"
    )
    assert get_numeric_columns(df) == ["count", "share"]
    assert get_numeric_columns(df, exclude=["count"]) == ["share"]


def test_ticker_filter_is_case_insensitive_and_does_not_match_substrings(spark):
    df = create_local_df(spark, zip(["AA", "aa", "AAB"]), "ticker string")
    assert to_sorted_tuples(filter_by_tickers(df, [" Aa"])) == [("AA",), ("aa",)]
    with pytest.raises(TypeError):
        filter_by_tickers(df, "AA")


@pytest.mark.parametrize(
    "name", ["Brk.b", "A name with Too many spellings", "\u00c9t\u00e9 \u00ff"]
)
def test_ticker_filter_matches_mixed_case_values(spark, name):
    df = create_local_df(
        spark, zip([name, name.swapcase(), f"{name}x", "B", None]), "ticker string"
    )
    assert to_sorted_tuples(filter_by_tickers(df, [name.upper()])) == sorted(
        [(name,), (name.swapcase(),)]
    )


def test_salted_join_salts_only_hot_keys_and_matches_plain_join(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, nullif(id % 500, 7)) AS key"
    )
    lookup_df = spark.range(-1, 400).selectExpr("id AS key", "id * 2 AS value")
    hot_keys_df = find_hot_keys(skewed_df, ["key"])
    assert to_sorted_tuples(hot_keys_df) == [(-1, 16)]
    assert max(
        to_sorted_tuples(
            with_salt(skewed_df, hot_keys_df, ["id"]).groupBy("key", "_salt").count(),
            "count",
        )
    ) < (100,)
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], ["id"]),
        skewed_df.join(lookup_df, "key", "left"),
    )


@pytest.mark.parametrize(
    ("most_values", "passed"), [(3, [1, 4, 5]), (2, [1, 2, 3, 4, 5])]
)
def test_pushdown_filter_uses_batch_values_or_falls_back_to_range(
    spark, most_values, passed
):
    stored_df, batch_df = (
        create_local_df(spark, zip(map(day, offsets)), "day date")
        for offsets in (range(7), [1, 4, 4, 5])
    )
    assert to_sorted_tuples(
        stored_df.where(build_pushdown_filter(batch_df, "day", most_values))
    ) == list(zip(map(day, passed)))
    assert stored_df.where(
        build_pushdown_filter(batch_df.limit(0), "day", most_values)
    ).isEmpty()


def test_unknown_sentiment_method_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown sentiment method 'mood'"):
        reddit_compound_sentiment(spark, odd_dir, method="mood")


def test_lookback_trims_chart_without_resetting_indicators(spark, odd_dir):
    full_df = technical_chart_series(spark, odd_dir, tickers=["WALK"])
    recent_df = technical_chart_series(
        spark, odd_dir, tickers=["WALK"], lookback_days=10
    )
    assert recent_df.count() == 11
    assert_same_rows(recent_df, full_df.where(col("trade_date") >= day(64)))


def test_lookback_keeps_complete_days_of_posts(spark, odd_dir):
    full_df, recent_df = (
        social_daily_by_platform(spark, odd_dir, lookback_days=days)
        for days in (None, 40)
    )
    assert_same_rows(recent_df, full_df.where(col("post_date") >= day(34)))


def test_lookback_ends_at_as_of_date(spark, odd_dir):
    bars_df = lookback_or_latest_bars(
        spark, odd_dir, tickers=["FLAT"], days=2, as_of=day(10)
    )
    assert to_sorted_tuples(bars_df, "trade_date", "picked_by") == [
        (day(n), "window") for n in (8, 9, 10)
    ]


def test_random_split_is_uniform_and_independent_of_partitioning(
    spark, market_dir, setting
):
    split_table = random_train_test_split(spark, market_dir).toArrow()
    bars_pdf = to_sorted_pandas(split_table, "ticker").assign(market="all")
    for group_col in ("market", "ticker", "trade_date"):
        test_counts = (
            (bars_pdf.split == "test").groupby(bars_pdf[group_col]).agg(["sum", "size"])
        )
        assert (
            (test_counts["sum"] - 0.2 * test_counts["size"]).abs()
            <= 2.4 * test_counts["size"] ** 0.5 + 3
        ).all()
    setting("spark.sql.shuffle.partitions", "3")
    assert_same_rows(random_train_test_split(spark, market_dir), split_table)
    assert to_sorted_tuples(
        random_train_test_split(spark, market_dir, seed=1)
    ) != to_sorted_tuples(split_table)
