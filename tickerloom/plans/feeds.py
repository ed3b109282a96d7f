"""Jobs that parse landed vendor API responses into records and upsert them into the store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.text import concat_text_fields, tweet_key
from tickerloom.functions.topics import resolve_topic
from tickerloom.operators.keyed import (
    count_upsert_outcomes,
    keep_latest,
    with_upsert_outcomes,
)
from tickerloom.operators.macro import MACRO_KEY
from tickerloom.operators.sentiment import with_sentiment
from tickerloom.runtime import (
    cached,
    reliable_checkpoint,
    run_concurrently,
    create_local_df,
)
from tickerloom.sinks.messages import as_messages, publish
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import Table
from tickerloom.sources import responses
from tickerloom.sources.market import MarketData
from tickerloom.sources.responses import NEWS_KEY, REDDIT_KEY, TWEET_KEY
from tickerloom.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """Configuration for ingesting one feed's responses into a table."""

    name: str
    table: str
    keys: tuple[str, str]
    # `fetched` parses decoded responses; `stored` cleans the input table of the same name. Both return unique keys.
    fetched: Callable[[DataFrame], DataFrame]
    stored: Callable[[DataFrame], DataFrame]
    # Text columns that are concatenated for sentiment scoring.
    texts: tuple[str, ...] = ()

    def table_in(self, store: Store) -> Table:
        """Return the feed's table in `store`, whether or not it has been written yet."""
        return store.table(
            self.table,
            self.keys,
            self.stored(create_local_df(store.spark, [], SCHEMAS[self.table])).schema,
        )


def _deduplicate_by_key(posts: DataFrame, keys: tuple[str, str]) -> DataFrame:
    return keep_latest(posts.dropna(subset=list(keys)), keys, "doc_id").drop("doc_id")


def _clean_stored_forum_posts(posts: DataFrame) -> DataFrame:
    return _deduplicate_by_key(posts, REDDIT_KEY)


def _clean_stored_tweets(tweets: DataFrame) -> DataFrame:
    key = tweet_key(col("tweet_id"), col("author_id"), col("created_at"))
    return _deduplicate_by_key(
        tweets.withColumn("tweet_id", key).withColumnRenamed("tweet_id", "tweet_key"),
        TWEET_KEY,
    )


def _clean_stored_articles(articles: DataFrame) -> DataFrame:
    return _deduplicate_by_key(articles.filter(col("url") != ""), NEWS_KEY)


REDDIT = Feed(
    "reddit",
    "reddit_posts",
    REDDIT_KEY,
    responses.forum_posts,
    _clean_stored_forum_posts,
    ("title", "selftext"),
)
TWITTER = Feed(
    "twitter",
    "tweets",
    TWEET_KEY,
    responses.tweets,
    _clean_stored_tweets,
    ("tweet_text",),
)
NEWS = Feed(
    "news",
    "news_articles",
    NEWS_KEY,
    responses.articles,
    _clean_stored_articles,
    ("title", "description"),
)
MACRO = Feed(
    "macro",
    "macro_observations",
    MACRO_KEY,
    responses.observations,
    lambda observations: observations,
)


def _report_responses(store: Store, feed_name: str, decoded_df: DataFrame) -> None:
    counts = store.save(
        f"response_reports/{feed_name}", responses.count_response_states(decoded_df)
    )
    log.info(
        "%s answers: %s",
        feed_name,
        {row.state: row.responses for row in counts.collect()},
    )


def ingest_feed(
    data: MarketData, store: Store, feed: Feed, responses_df: DataFrame
) -> tuple[Table, DataFrame]:
    """Upsert the records from a feed's responses, and return the table and the outcome for each fetched key.

    The first run against a store imports the input table of the same name. Failed and malformed responses are counted
    in `response_reports/<feed>`, and inserted and modified rows in `upsert_reports/<feed>`.
    """
    decoded_df = responses.decode_responses(responses_df, feed.name)
    table = feed.table_in(store)

    def prepare_records() -> DataFrame:
        with cached(decoded_df):
            _report_responses(store, feed.name, decoded_df)
            records = feed.fetched(decoded_df)
            if feed.texts:
                records = with_sentiment(
                    records,
                    feed.keys,
                    concat_text_fields(" ", *feed.texts),
                    data.lexicon,
                )
            return reliable_checkpoint(records)

    setup_tasks = [
        prepare_records,
        lambda: table.import_once(feed.stored(data.table(feed.table))),
    ]
    outcomes = table.upsert(run_concurrently(data.spark, setup_tasks)[0])
    store.save(
        f"upsert_reports/{feed.name}", count_upsert_outcomes(outcomes, feed.keys[0])
    )
    return table, outcomes


def _ingest_and_read_table(
    data: MarketData, out_dir: str | None, feed: Feed
) -> DataFrame:
    table, outcomes = ingest_feed(
        data, Store(data.spark, out_dir), feed, data.responses(feed.name)
    )
    return with_upsert_outcomes(
        table.read(), outcomes.replace(["modified", "unchanged"], "matched", "outcome")
    )


def reddit_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    max_age_hours: float = responses.FORUM_MAX_AGE_HOURS,
    address: str = responses.FORUM_BASE_URL,
) -> DataFrame:
    """Score sentiment for recent posts in forum search listings, and upsert them by ticker and permalink.

    A permalink is the forum's base URL (`address`) plus the post's path. Returns the `reddit_posts` table with each
    row's upsert outcome: inserted, matched or untouched.
    """
    feed = replace(
        REDDIT,
        fetched=partial(
            responses.forum_posts, max_age_hours=max_age_hours, address=address
        ),
    )
    return _ingest_and_read_table(MarketData(spark, data_dir, tickers), out_dir, feed)


def tweet_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Score sentiment for tweets in search results, and upsert them by ticker and tweet ID.

    Tweets without an ID are keyed by author and timestamp instead. Returns the `tweets` table with each row's upsert
    outcome: inserted, matched or untouched.
    """
    return _ingest_and_read_table(
        MarketData(spark, data_dir, tickers), out_dir, TWITTER
    )


def news_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Score sentiment for articles in news search results, and upsert them by ticker and URL.

    Returns the `news_articles` table with each row's upsert outcome: inserted, matched or untouched.
    """
    return _ingest_and_read_table(MarketData(spark, data_dir, tickers), out_dir, NEWS)


def macro_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched economic series by indicator and date, so that revisions replace old values.

    Returns the `macro_observations` table with each row's upsert outcome: inserted, matched or untouched.
    """
    return _ingest_and_read_table(MarketData(spark, data_dir), out_dir, MACRO)


def build_quote_messages(quotes: DataFrame) -> DataFrame:
    """Convert each quote to a message for its ticker's price topic."""
    return as_messages(quotes, resolve_topic("stock_data", "symbol"), "symbol")


def quote_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Parse landed quote responses into typed quotes, and publish each to its ticker's topic.

    Failed, empty and malformed responses are counted in `response_reports/quote`; no quotes are simulated for them.
    """
    store = Store(spark, out_dir)
    decoded_df = responses.decode_responses(
        MarketData(spark, data_dir, tickers).responses("quote"), "quote"
    )
    with cached(decoded_df):
        _report_responses(store, "quote", decoded_df)
        quotes = reliable_checkpoint(responses.quotes(decoded_df))
    publish(store, "quotes", build_quote_messages(quotes), brokers)
    return quotes.select(
        "response_id",
        resolve_topic("stock_data", "symbol").alias("topic"),
        *quotes.columns[1:],
    )
