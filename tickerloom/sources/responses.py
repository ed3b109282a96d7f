"""Flatten the nested JSON of raw vendor API responses into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode_outer,
    size,
    when,
)

from tickerloom.functions.json_values import apply_schema, with_json_fields
from tickerloom.functions.numbers import (
    zero_if_null,
    parse_decimal,
    parse_percent,
    parse_whole,
)
from tickerloom.functions.text import first_non_empty, or_empty, tweet_key
from tickerloom.functions.times import (
    from_epoch_seconds,
    parse_day,
    parse_instant,
    seconds_between,
)
from tickerloom.operators.columns import alias_columns
from tickerloom.operators.keyed import keep_latest
from tickerloom.operators.macro import MACRO_KEY

# Payload schema per feed, limited to the fields that are used.
PAYLOAD_SCHEMAS = {
    "reddit": """
        data struct<children: array<struct<data: struct<
            title: string, selftext: string, score: bigint, created_utc: double, author: string,
            num_comments: bigint, url: string, permalink: string>>>>""",
    "twitter": """
        data array<struct<
            id: string, text: string, author_id: string, created_at: string,
            public_metrics: struct<like_count: bigint, retweet_count: bigint>>>""",
    "news": """
        status string,
        articles array<struct<
            source: struct<name: string>, title: string, description: string, url: string, publishedAt: string>>""",
    "macro": "observations array<struct<date: string, value: string>>",
    "quote": "`Global Quote` map<string, string>",
}

FORUM_BASE_URL = "https://forum.example"
FORUM_MAX_AGE_HOURS = 168

REDDIT_KEY = ("ticker", "permalink")
TWEET_KEY = ("ticker", "tweet_key")
NEWS_KEY = ("ticker", "url")


def _quote_numeric_columns() -> dict[str, Column]:
    def get_field(name: str) -> Column:
        return coalesce(col("body")["Global Quote"][name], lit("0"))

    return {
        "price": parse_decimal(get_field("05. price")),
        "price_change": parse_decimal(get_field("09. change")),
        "change_pct": parse_percent(get_field("10. change percent")),
        "volume": parse_whole(get_field("06. volume")),
    }


def decode_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Replace each response's payload with a typed `body`, and set `problem` to the error reason if it is invalid."""
    error_reason = when(~col("http_status").eqNullSafe(200), "failed").when(
        col("fields").isNull(), "malformed"
    )
    if feed == "news":
        error_reason = error_reason.when(
            ~col("body.status").eqNullSafe("ok"), "refused"
        )
    elif feed == "quote":
        numeric_columns = _quote_numeric_columns()
        is_unparseable = (
            numeric_columns["price"].isNull()
            | numeric_columns["price_change"].isNull()
            | numeric_columns["volume"].isNull()
        )
        error_reason = error_reason.when(
            zero_if_null(size(col("body")["Global Quote"])) <= 0, "empty"
        )
        error_reason = error_reason.when(is_unparseable, "unreadable")
    return (
        with_json_fields(responses, "payload")
        .withColumn("body", apply_schema(col("fields"), PAYLOAD_SCHEMAS[feed]))
        .withColumn("problem", error_reason)
        .drop("payload", "fields")
    )


def count_response_states(decoded: DataFrame) -> DataFrame:
    """Count responses by feed and `state`, which is 'ok' or the error reason."""
    state = coalesce("problem", lit("ok")).alias("state")
    return decoded.groupBy("feed", state).agg(count("*").alias("responses"))


def _filter_valid_responses(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("problem").isNull())


def _explode_items(decoded: DataFrame, path: str) -> DataFrame:
    """Explode the array at `path` in each valid response into one row per `item`."""
    items = posexplode_outer(when(col("problem").isNull(), col(f"body.{path}"))).alias(
        "item_no", "item"
    )
    return decoded.select("response_id", "subject", "channel", "fetched_at", items)


def _get_latest_records(
    items: DataFrame, keys: tuple[str, str], columns: dict[str, Column]
) -> DataFrame:
    """Drop records with a null key column and deduplicate by key, keeping the last item of the latest response."""
    records = items.select(*alias_columns(columns), "response_id", "item_no").dropna(
        subset=list(keys)
    )
    return keep_latest(records, keys, "response_id", "item_no").select(*columns)


def forum_posts(
    decoded: DataFrame,
    max_age_hours: float = FORUM_MAX_AGE_HOURS,
    address: str = FORUM_BASE_URL,
) -> DataFrame:
    """Extract the posts in forum search listings that were at most `max_age_hours` old when fetched."""
    post = col("item.data")
    items = _explode_items(decoded, "data.children").withColumn(
        "created_at", from_epoch_seconds(post["created_utc"])
    )
    columns = {
        "ticker": col("subject"),
        "permalink": concat(lit(address), first_non_empty(post["permalink"])),
        "subreddit": col("channel"),
        "created_at": col("created_at"),
        "title": post["title"],
        "selftext": or_empty(post["selftext"]),
        **{name: post[name] for name in ("author", "score", "num_comments", "url")},
    }
    recent_items = items.filter(
        seconds_between("created_at", "fetched_at") <= max_age_hours * 3600
    )
    return _get_latest_records(recent_items, REDDIT_KEY, columns)


def tweets(decoded: DataFrame) -> DataFrame:
    """Extract deduplicated tweets from search results."""
    tweet = col("item")
    items = _explode_items(decoded, "data").withColumn(
        "created_at", parse_instant(tweet["created_at"])
    )
    tweet_id = when(tweet["id"].rlike(r"^\d+\z"), tweet["id"])
    columns = {
        "ticker": col("subject"),
        "tweet_key": tweet_key(tweet_id, tweet["author_id"], col("created_at")),
        "author_id": tweet["author_id"],
        "created_at": col("created_at"),
        "tweet_text": tweet["text"],
        "likes": zero_if_null("item.public_metrics.like_count"),
        "retweets": zero_if_null("item.public_metrics.retweet_count"),
    }
    return _get_latest_records(items, TWEET_KEY, columns)


def articles(decoded: DataFrame) -> DataFrame:
    """Extract deduplicated articles from news search results."""
    columns = {
        "ticker": col("subject"),
        "url": first_non_empty("item.url"),
        "outlet": or_empty("item.source.name"),
        "published_at": parse_instant(col("item.publishedAt")),
        "title": or_empty("item.title"),
        "description": or_empty("item.description"),
    }
    return _get_latest_records(_explode_items(decoded, "articles"), NEWS_KEY, columns)


def observations(decoded: DataFrame) -> DataFrame:
    """Extract economic series observations in long format. Non-numeric values, such as '.', become null."""
    columns = {
        "indicator_code": col("subject"),
        "obs_date": parse_day(col("item.date")),
        "obs_value": parse_decimal(col("item.value")),
    }
    return _get_latest_records(
        _explode_items(decoded, "observations"), MACRO_KEY, columns
    )


def quotes(decoded: DataFrame) -> DataFrame:
    """Extract one quote per valid response. Missing fields default to 0."""
    key_columns = {"symbol": col("subject"), "quoted_at": col("fetched_at")}
    return _filter_valid_responses(decoded).select(
        "response_id", *alias_columns(key_columns | _quote_numeric_columns())
    )
