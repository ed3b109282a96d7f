"""Jobs that score, union and aggregate tweets, Reddit posts and news articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from tickerloom.functions.numbers import zero_if_null
from tickerloom.operators.fusion import TEXT_SCORE_SOURCES
from tickerloom.operators.posts import (
    SOCIAL_PLATFORMS,
    mean_sentiment_columns,
    aggregate_daily,
    deduplicate_posts,
)
from tickerloom.operators.sentiment import score_fields, score_polarity
from tickerloom.sources.market import MarketData

# HyperLogLog sketches with 2^14 registers are near-exact at low cardinality and have about 1% error at high cardinality.
HLL_LG_CONFIG_K = 14


def tweet_text_polarity(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Score each tweet's polarity and subjectivity with the lexicon, accounting for negations and intensifiers."""
    data = MarketData(spark, data_dir, tickers)
    return score_polarity(
        data.posts("twitter", for_scoring=True),
        ["doc_id", "ticker"],
        "post_text",
        data.lexicon,
    )


def reddit_compound_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    method: str = "compound",
) -> DataFrame:
    """Score the title and body of each Reddit post, and assign an overall sentiment score and category."""
    data = MarketData(spark, data_dir, tickers)
    return score_fields(
        data.posts("reddit", for_scoring=True),
        ["doc_id", "ticker"],
        TEXT_SCORE_SOURCES,
        data.lexicon,
        method,
    )


def posts_union_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Union tweets, Reddit posts and news articles, and remove the duplicates created by reruns."""
    id_cols = ("platform", "ticker", "post_key", "doc_id")
    content_cols = (
        "posted_at",
        "channel",
        "title",
        "post_text",
        "author",
        "score",
        "sentiment_polarity",
    )
    posts_df = (
        MarketData(spark, data_dir, tickers, lookback_days)
        .posts()
        .select(*id_cols, *content_cols)
    )
    return deduplicate_posts(posts_df).select(*id_cols, "copies", *content_cols)


def social_daily_by_platform(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Aggregate social sentiment by ticker, day and platform."""
    posts_df = MarketData(spark, data_dir, tickers, lookback_days).posts(
        *SOCIAL_PLATFORMS
    )
    return aggregate_daily(
        posts_df,
        {**mean_sentiment_columns(), "post_count": count("*")},
        "platform",
        day="post_date",
    )


def reddit_daily_by_channel(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Aggregate Reddit sentiment and engagement by ticker, day and subreddit. `post_count` excludes null titles."""
    posts_df = (
        MarketData(spark, data_dir, tickers, lookback_days)
        .posts("reddit")
        .filter("channel IS NOT NULL")
    )
    engagement_aggs = {
        "total_score": zero_if_null(F.sum("score")),
        "total_comments": zero_if_null(F.sum("comments")),
        "post_count": count("title"),
    }
    daily_df = aggregate_daily(
        posts_df, mean_sentiment_columns() | engagement_aggs, "channel", day="post_date"
    )
    return daily_df.withColumnRenamed("channel", "subreddit")


def news_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Aggregate news sentiment and article counts by ticker and day."""
    articles_df = MarketData(spark, data_dir, tickers, lookback_days).posts("news")
    return aggregate_daily(
        articles_df,
        {**mean_sentiment_columns(), "article_count": count("*")},
        day="news_date",
    )


def approx_post_coverage(
    spark: SparkSession, data_dir: str, *, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Estimate distinct posts and authors (channels, for news) per platform, both by ticker and market-wide.

    Posts are scanned once to build HLL sketches per platform and ticker. Market-wide counts union those sketches.
    """

    def build_hll_sketch(column: Column) -> Column:
        # Hash first because HLL sketches ignore empty strings.
        return hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
        )

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(
            f"distinct_{sketch_col}"
        )

    author_or_channel = when(col("platform") == "news", col("channel")).otherwise(
        col("author")
    )
    scope_stack_expr = "stack(2, 'ticker', ticker, 'market', '*') AS (scope, ticker)"
    return (
        MarketData(spark, data_dir, tickers)
        .posts()
        .groupBy("platform", "ticker")
        .agg(
            count("*").alias("rows"),
            build_hll_sketch(col("post_id")).alias("posts"),
            build_hll_sketch(author_or_channel).alias("voices"),
        )
        .selectExpr("platform", scope_stack_expr, "rows", "posts", "voices")
        .groupBy("platform", "scope", "ticker")
        .agg(
            F.sum("rows").alias("stored_rows"),
            estimate_distinct("posts"),
            estimate_distinct("voices"),
        )
    )
