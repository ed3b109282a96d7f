"""Streaming jobs for individual social media posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    first,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    upper,
)

from tickerloom.functions.json_values import as_instant, as_number, as_string
from tickerloom.functions.times import utc_day
from tickerloom.functions.topics import get_topic_data_type
from tickerloom.operators.posts import SOCIAL_PLATFORMS
from tickerloom.operators.selection import filter_by_tickers
from tickerloom.operators.sentiment import sentiment_category
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey
from tickerloom.sources.market import MarketData
from tickerloom.streaming.messages import (
    ENVELOPE_COLUMNS,
    inbox,
    read_messages,
    subject,
)
from tickerloom.streaming.runner import (
    AVAILABLE_NOW,
    StreamSchedule,
    run_stream,
    with_deduplication,
)

# Post message field -> parser.
POST_PAYLOAD = {
    "created_utc": as_instant,
    "created_at": as_instant,
    "processed_at": as_instant,
    "text": as_string,
    "sentiment_score": as_number,
}

DAY_KEY = ("ticker", "platform", "post_date")
DAY_SCHEMA = """
    ticker string, platform string, post_date date, post_count bigint, avg_sentiment double, sentiment_std double,
    positive_posts bigint, negative_posts bigint"""


def _read_sentiment_posts(
    data: MarketData, schedule: StreamSchedule, brokers: str | None
) -> DataFrame:
    """Read individual posts from the sentiment topics, skipping dated messages because those are daily digests."""
    payload = {name: parse(col("fields")[name]) for name, parse in POST_PAYLOAD.items()}
    posts_df = (
        read_messages(data, SOCIAL_PLATFORMS, schedule, brokers)
        .filter("fields IS NOT NULL AND day IS NULL")
        .select(
            *ENVELOPE_COLUMNS,
            upper(subject()).alias("ticker"),
            get_topic_data_type(col("topic")).alias("platform"),
            coalesce(payload["created_utc"], payload["created_at"]).alias("created_at"),
            coalesce(payload["processed_at"], "sent_at").alias("processed_at"),
            payload["text"].alias("post_text"),
            payload["sentiment_score"].alias("sentiment_score"),
        )
    )
    return filter_by_tickers(posts_df, data.tickers)


def _aggregate_daily_sentiment(posts_df: DataFrame) -> DataFrame:
    score = col("sentiment_score")
    return posts_df.groupBy(*DAY_KEY).agg(
        F.count("*").alias("post_count"),
        avg(score).alias("avg_sentiment"),
        stddev_samp(score).alias("sentiment_std"),
        count_if(sentiment_category(score) == "positive").alias("positive_posts"),
        count_if(sentiment_category(score) == "negative").alias("negative_posts"),
    )


def _merge_daily_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge a day's summaries (at most two), deriving the variance from within- and between-group sums of squares."""
    day_window = Window.partitionBy(*DAY_KEY)
    count = col("post_count")
    mean = col("avg_sentiment")
    ss_within = coalesce(F.pow("sentiment_std", 2) * (count - 1), lit(0.0))
    ss_between = count * F.pow(mean - col("pooled_mean"), 2)
    return (
        summaries_df.withColumn(
            "pooled_mean",
            F.sum(count * mean).over(day_window) / F.sum(count).over(day_window),
        )
        .groupBy(*DAY_KEY)
        .agg(
            first("pooled_mean").alias("avg_sentiment"),
            sqrt(try_divide(F.sum(ss_within + ss_between), F.sum(count) - 1)).alias(
                "sentiment_std"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("post_count", "positive_posts", "negative_posts")
            ),
        )
    )


def stream_post_append(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Append deduplicated social posts to `live_posts`, filling in their ticker and timestamps."""
    store = Store(spark, out_dir)
    posts_df = _read_sentiment_posts(
        MarketData(spark, data_dir, tickers), schedule, brokers
    )
    table = inbox(store, "live_posts", posts_df.schema)
    run_stream(posts_df, with_deduplication(table), store, "live_posts", schedule)
    return table.read().drop("sent_period")


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Maintain `daily_sentiment` per ticker and platform. Posts count toward their creation date, however late they arrive."""
    store = Store(spark, out_dir)
    daily_table = store.table(
        "daily_sentiment", DAY_KEY, DAY_SCHEMA, clustered_by="post_date"
    )
    scores_df = (
        _read_sentiment_posts(MarketData(spark, data_dir, tickers), schedule, brokers)
        .select(
            *ENVELOPE_COLUMNS,
            "ticker",
            "platform",
            utc_day("created_at").alias("post_date"),
            "sentiment_score",
        )
        .dropna(subset=["post_date", "sentiment_score"])
    )

    def upsert_daily_sentiment(
        new_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        daily_table.write(
            _merge_daily_summaries(
                daily_table.lookup(new_df).unionByName(
                    _aggregate_daily_sentiment(new_df)
                )
            ),
            idempotency_key,
        )

    handler = with_deduplication(
        inbox(store, "inbox/daily_sentiment", scores_df.schema), upsert_daily_sentiment
    )
    run_stream(scores_df, handler, store, "daily_sentiment", schedule)
    return daily_table.read()
