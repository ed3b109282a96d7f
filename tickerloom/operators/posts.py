"""Normalize tweets, forum posts and articles to a common schema and aggregate them by day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat, count, lit, max_by, struct, when

from tickerloom.functions.numbers import finite
from tickerloom.functions.text import first_non_empty, tweet_key
from tickerloom.functions.times import utc_day
from tickerloom.operators.columns import alias_columns

PLATFORMS = ("twitter", "reddit", "news")
SOCIAL_PLATFORMS = ("twitter", "reddit")

POST_COLUMNS = {
    "ticker": "string",
    "post_key": "string",
    "doc_id": "bigint",
    "posted_at": "timestamp",
    "channel": "string",
    "title": "string",
    "post_text": "string",
    "author": "string",
    "score": "bigint",
    "comments": "bigint",
    "sentiment_polarity": "double",
    "sentiment_subjectivity": "double",
    "post_id": "string",
}

# Per-platform mapping from source column names to their names in the common post schema.
POST_COLUMN_MAPPINGS = {
    "twitter": {
        "tweet_id": "post_id",
        "created_at": "posted_at",
        "tweet_text": "post_text",
        "author_id": "author",
        "likes": "score",
    },
    "reddit": {
        "permalink": "post_id",
        "created_at": "posted_at",
        "subreddit": "channel",
        "selftext": "post_text",
        "num_comments": "comments",
    },
    "news": {
        "url": "post_id",
        "published_at": "posted_at",
        "outlet": "channel",
        "description": "post_text",
    },
}


def normalize_posts(source_df: DataFrame, platform: str) -> DataFrame:
    """Convert a platform's table to the common post schema, filling missing columns with nulls.

    `post_id` is the platform's identifier. `post_key` is never null: it falls back to a key derived from `doc_id`.
    """
    posts = source_df.withColumnsRenamed(POST_COLUMN_MAPPINGS[platform])
    natural_key = col("post_id")
    if platform == "twitter":
        natural_key = tweet_key(natural_key, col("author"), col("posted_at"))
    fallback_key = concat(lit("doc:"), col("doc_id").cast("string"))
    posts = posts.withColumns(
        {
            "platform": lit(platform),
            "post_key": first_non_empty(natural_key, fallback_key),
        }
    )
    existing_cols = set(posts.columns)
    cast_exprs = (
        f"CAST({name if name in existing_cols else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in POST_COLUMNS.items()
    )
    return posts.selectExpr("platform", *cast_exprs)


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the last stored row per platform, ticker and post key, with the original row count in `copies`."""
    keys = ["platform", "ticker", "post_key"]
    row_struct = struct(*(name for name in posts.columns if name not in keys))
    latest_df = posts.groupBy(*keys).agg(
        max_by(row_struct, "doc_id").alias("row"), count("*").alias("copies")
    )
    return latest_df.select(*keys, "row.*", "copies")


def aggregate_daily(
    posts: DataFrame,
    aggregations: Mapping[str, Column],
    *group_cols: str,
    day: str = "trade_date",
) -> DataFrame:
    """Aggregate posts by ticker, UTC day and any extra grouping columns, ignoring posts without a timestamp.

    Posts are always aggregated before being joined to prices, so even a high-volume ticker joins with one row per day.
    """
    timestamped_df = posts.filter(col("posted_at").isNotNull())
    return timestamped_df.groupBy(
        "ticker", utc_day("posted_at").alias(day), *group_cols
    ).agg(*alias_columns(aggregations))


def polarity() -> Column:
    """Return a post's stored polarity, or null if it is not finite."""
    return finite("sentiment_polarity")


def mean_sentiment_columns() -> dict[str, Column]:
    """Return the aggregate expressions for `avg_polarity` and `avg_subjectivity`."""
    return {
        "avg_polarity": avg(polarity()),
        "avg_subjectivity": avg(finite("sentiment_subjectivity")),
    }


def aggregate_polarity_by_platform(
    posts: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Compute mean polarity per ticker and day, with one column per platform as named in `output_cols`."""
    aggregations = {
        name: avg(when(col("platform") == platform, polarity()))
        for platform, name in output_cols.items()
    }
    return aggregate_daily(posts, aggregations)
