"""End-to-end pipeline: batch load all sources, then update the same tables from streams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, max_by, upper
from pyspark.sql.types import StructField

from tickerloom.functions.json_values import cast_strict, with_json_fields
from tickerloom.functions.topics import TICKER_ROUTES
from tickerloom.operators.joins import union_all
from tickerloom.plans.feeds import MACRO, Feed
from tickerloom.plans.full_ingest import TICKER_FEEDS, full_ingest_run
from tickerloom.plans.prices import get_stock_table
from tickerloom.runtime import run_concurrently
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey
from tickerloom.sources.market import MarketData
from tickerloom.streaming.documents import DocumentStore, route_messages
from tickerloom.streaming.messages import read_messages
from tickerloom.streaming.records import (
    BARS_TABLE,
    ECONOMIC_SERIES_TABLE,
    INDICATORS_TABLE,
)
from tickerloom.streaming.runner import AVAILABLE_NOW, StreamSchedule, supervise

# Store name -> (daily record table, column reported as each subject's latest value).
RECORD_STORES = {
    "bars": (BARS_TABLE, "close_price"),
    "indicators": (INDICATORS_TABLE, None),
    "economic": (ECONOMIC_SERIES_TABLE, "obs_value"),
}
# Streamed posts have no URL or ID, so they get a synthetic key with this prefix.
STREAMED_URN_PREFIX = "urn:tickerloom:message:"
# Post column -> preferred payload field. Falls back to the field with the same name as the column.
POST_FIELDS = {
    "tweet_text": "text",
    "selftext": "text",
    "created_at": "created_utc",
    "sentiment_polarity": "sentiment_score",
}


def _load_records(store: Store) -> None:
    """Load the ingested bars, indicators and economic series into the streaming target tables."""
    prices_table = get_stock_table(store)
    economic_table = MACRO.table_in(store)
    load_tasks = [
        lambda: BARS_TABLE.load(
            store, prices_table.read(), lit(prices_table.revision())
        ),
        lambda: INDICATORS_TABLE.load(
            store,
            prices_table.read().dropna(subset="ema_10"),
            lit(prices_table.revision()),
        ),
        lambda: ECONOMIC_SERIES_TABLE.load(
            store, economic_table.read(), lit(economic_table.revision())
        ),
    ]
    run_concurrently(store.spark, load_tasks)


def _extract_post_column(column: StructField) -> Column:
    candidates = [
        col("fields")[name]
        for name in (POST_FIELDS.get(column.name), column.name)
        if name
    ]
    return coalesce(
        *(cast_strict(value, column.dataType.simpleString()) for value in candidates)
    ).alias(column.name)


def _store_posts(
    store: Store, feed: Feed, documents: DataFrame, label: IdempotencyKey
) -> None:
    """Write the feed's documents to the same table as its batch ingest."""
    table = feed.table_in(store)
    feed_df = documents.filter(
        col("collection_name").endswith(TICKER_ROUTES[feed.name][1])
    )
    key_col = concat(lit(STREAMED_URN_PREFIX), "subject", lit(":"), "doc_key").alias(
        feed.keys[1]
    )
    value_cols = [
        _extract_post_column(column)
        for column in table.schema
        if column.name not in feed.keys
    ]
    table.write(
        with_json_fields(feed_df, "doc_json").select(
            upper("subject").alias("ticker"), key_col, *value_cols
        ),
        label,
    )


def _build_store_report(store: Store) -> DataFrame:
    store_dfs = [
        record_table.table(store)
        .read()
        .selectExpr(
            f"'{name}' AS store_name",
            f"{record_table.keys[0]} AS subject",
            "loaded",
            "messages > 0 AS matched",
            f"{record_table.keys[1]} AS day",
            f"double({value_col or 'NULL'}) AS value",
        )
        for name, (record_table, value_col) in RECORD_STORES.items()
    ]
    store_dfs += [
        feed.table_in(store)
        .read()
        .selectExpr(
            f"'{name}' AS store_name",
            "ticker AS subject",
            f"NOT startswith({feed.keys[1]}, '{STREAMED_URN_PREFIX}') AS loaded",
        )
        for name, feed in TICKER_FEEDS.items()
    ]
    return (
        union_all(store_dfs)
        .groupBy("store_name", "subject")
        .agg(
            count_if("loaded").alias("loaded_rows"),
            count_if(col("loaded") & col("matched")).alias("updated_rows"),
            count_if(~col("loaded")).alias("added_rows"),
            max_by("value", "day").alias("latest_value"),
        )
    )


def full_load_then_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    initial_load: bool = True,
    skip_news: bool = False,
    skip_economic: bool = False,
    skip_twitter: bool = False,
    skip_reddit: bool = False,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Batch load prices, indicators, economic series, posts and news, then stream updates into all six stores.

    The load runs `full_ingest_run`, with its skip flags and run log; a failed step does not stop the stream.
    Messages update `live_bars`, `received_indicators` and `live_macro` field by field and take precedence over batch
    values, so reloading on restart never reverts them. Each streamed post, article and daily digest is appended to
    `tweets`, `reddit_posts` or `news_articles`. Returns the loaded, updated and added row counts per store and
    subject, along with the latest close or economic value.
    """
    data = MarketData(spark, data_dir, tickers)
    store = Store(spark, out_dir)
    if initial_load:
        skip_flags = {
            "skip_news": skip_news,
            "skip_twitter": skip_twitter,
            "skip_reddit": skip_reddit,
        }
        full_ingest_run(
            spark,
            data_dir,
            out_dir=store.root,
            tickers=tickers,
            skip_economic=skip_economic,
            **skip_flags,
        )
        _load_records(store)

    def store_posts(documents: DataFrame, label: IdempotencyKey) -> None:
        run_concurrently(
            spark,
            [
                partial(_store_posts, store, feed, documents, label)
                for feed in TICKER_FEEDS.values()
            ],
        )

    posts_df = route_messages(
        read_messages(data, list(TICKER_FEEDS), schedule, brokers), tickers
    )
    queries = {
        name: record_table.start(data, store, schedule, brokers)
        for name, (record_table, _) in RECORD_STORES.items()
    }
    supervise(
        queries
        | {
            "posts": DocumentStore(store, "post_documents").start(
                posts_df, schedule, store_posts
            )
        },
        schedule,
    )
    return _build_store_report(store)
