"""Join prices and sentiment into one row per ticker and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from tickerloom.operators.columns import BAR_KEY, BAR_PRICES, nullify_non_finite
from tickerloom.operators.fill import fill_gaps
from tickerloom.operators.joins import Lookup
from tickerloom.operators.posts import (
    PLATFORMS,
    aggregate_daily,
    aggregate_polarity_by_platform,
)
from tickerloom.operators.sentiment import score_fields
from tickerloom.runtime import repartition_for_compute

SENTIMENT_COLUMNS = {platform: f"{platform}_sentiment" for platform in PLATFORMS}
TEXT_SCORE_SOURCES = {"title_sentiment": "title", "selftext_sentiment": "post_text"}


def join_daily(bars: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Left-join a DataFrame with one row per ticker and day onto the bars. Days without a bar are dropped.

    The result is partitioned by ticker for downstream window functions.
    """
    return repartition_for_compute(bars.join(daily_df, list(BAR_KEY), "left"), "ticker")


def with_platform_sentiment(bars: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the daily mean of the stored polarity for each platform, then forward-fill sentiment and volume."""
    merged_df = join_daily(
        bars, aggregate_polarity_by_platform(posts, SENTIMENT_COLUMNS)
    )
    return fill_gaps(merged_df, ["volume", *SENTIMENT_COLUMNS.values()])


def with_text_sentiment(
    bars: DataFrame, posts: DataFrame, lexicon: Lookup
) -> DataFrame:
    """Score the posts, add daily avg_sentiment and post_count, then forward- and backward-fill all non-key columns."""
    keys = ["platform", "doc_id", "ticker", "posted_at"]
    scored_df = score_fields(
        posts.dropna(subset="posted_at"), keys, TEXT_SCORE_SOURCES, lexicon
    )
    daily_df = aggregate_daily(
        scored_df, {"avg_sentiment": avg("overall_sentiment"), "post_count": count("*")}
    )
    merged_df = join_daily(
        nullify_non_finite(bars, [name for name in bars.columns if name in BAR_PRICES]),
        daily_df,
    )
    return fill_gaps(
        merged_df,
        [name for name in merged_df.columns if name not in BAR_KEY],
        backward=True,
    )
