"""Tests for the outputs, reports and idempotency of the batch ingest jobs."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests import odd_market
from tests.support import (
    NOON,
    assert_same_rows,
    day,
    run_reference_sql,
    add_sequential_ids,
    run_sql,
    to_sorted_tuples,
)
from tickerloom.plans import feeds, prices
from tickerloom.plans.full_ingest import StepsFailedError, full_ingest_run
from tickerloom.plans.publishing import publish_market_messages
from tickerloom.sinks.store import Store


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


def count_rows_on_disk(store, table_name):
    return store.spark.read.parquet(store.path(f"{table_name}/0*")).count()


def test_invalid_lines_and_files_are_rejected_with_reason(spark, odd_dir, store):
    prices.price_file_load(spark, odd_dir, out_dir=store.root)
    assert to_sorted_tuples(
        store.read("rejected_price_lines"), "file_id", "line_no", "reason"
    ) == [
        (2, 5, "bad_close"),
        (3, 3, "bad_date"),
        (3, 4, "wrong_cell_count"),
        (3, 5, "bad_date"),
        (3, 6, "wrong_cell_count"),
        (5, None, "unknown_header"),
        (6, None, "empty_file"),
        (7, None, "empty_file"),
    ]


def test_indicator_job_writes_csv_and_is_idempotent(spark, odd_dir, store):
    first_df, second_df = (
        prices.daily_indicator_etl(spark, odd_dir, out_dir=store.root, tickers=["walk"])
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    assert to_sorted_tuples(first_df.select("ticker").distinct()) == [("WALK",)]
    assert count_rows_on_disk(store, "stock_data") == first_df.count()
    header = (
        next(Path(store.path("indicator_csv")).rglob("*.csv"))
        .read_text()
        .splitlines()[0]
    )
    assert header.startswith("ticker,trade_date,open_price") and header.endswith(
        "volatility_10,rsi_14"
    )


def test_indicator_job_stores_nothing_when_export_fails(spark, odd_dir, store):
    Path(store.root).mkdir()
    Path(store.path("indicator_csv")).write_text("a file where a folder is needed")
    with pytest.raises(Exception, match="indicator_csv"):
        prices.daily_indicator_etl(spark, odd_dir, out_dir=store.root)
    assert not prices.get_stock_table(store).exists()


def test_bar_upsert_is_idempotent(spark, odd_dir, store):
    first_df = prices.bar_store_upsert(spark, odd_dir, out_dir=store.root)
    assert to_sorted_tuples(store.read("upsert_reports/bars")) == [
        ("NEW", 1, 0, 1),
        ("WALK", 1, 20, 21),
    ]
    second_df = prices.bar_store_upsert(spark, odd_dir, out_dir=store.root)
    assert to_sorted_tuples(store.read("upsert_reports/bars")) == [
        ("NEW", 0, 0, 1),
        ("WALK", 0, 0, 21),
    ]
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))


@pytest.mark.parametrize(
    ("job", "feed", "answers"),
    [
        (feeds.reddit_ingest, feeds.REDDIT, {"ok": 3, "failed": 1, "malformed": 1}),
        (feeds.tweet_ingest, feeds.TWITTER, {"ok": 2, "failed": 1}),
        (feeds.news_ingest, feeds.NEWS, {"ok": 2, "refused": 1, "malformed": 1}),
        (feeds.macro_ingest, feeds.MACRO, {"ok": 2}),
    ],
)
def test_feed_ingest_reports_response_counts_and_is_idempotent(
    spark, odd_dir, store, job, feed, answers
):
    first_df = job(spark, odd_dir, out_dir=store.root)
    assert (
        dict(
            to_sorted_tuples(
                store.read(f"response_reports/{feed.name}"), "state", "responses"
            )
        )
        == answers
    )
    reported_inserts = (
        store.read(f"upsert_reports/{feed.name}").agg(F.sum("inserted")).first()[0]
    )
    assert reported_inserts == first_df.filter("outcome = 'inserted'").count()

    row_count = count_rows_on_disk(store, feed.table)
    second_df = job(spark, odd_dir, out_dir=store.root)
    assert_same_rows(second_df, first_df.replace("inserted", "matched", "outcome"))
    assert count_rows_on_disk(store, feed.table) == row_count


def test_reddit_base_url_and_max_post_age_are_configurable(spark, odd_dir):
    posts_df = feeds.reddit_ingest(
        spark,
        odd_dir,
        tickers=["WALK"],
        max_age_hours=1,
        address="https://board.example",
    )
    assert to_sorted_tuples(posts_df.filter("outcome <> 'untouched'"), "permalink") == [
        ("https://board.example/1",)
    ]


def test_published_messages_decode_to_source_rows(spark, odd_dir, store):
    published_df = publish_market_messages(spark, odd_dir, out_dir=store.root)
    messages = {
        (row.data_type, row.msg_key, row.record_key): row
        for row in published_df.collect()
    }
    sources = [
        (
            "stock_data",
            "stock_data_{}",
            "ticker",
            "trade_date",
            run_reference_sql(odd_dir, "price_file_load"),
        ),
        (
            "indicators",
            "indicators_{}",
            "ticker",
            "trade_date",
            run_reference_sql(odd_dir, "daily_indicator_etl"),
        ),
        (
            "twitter",
            "twitter_sentiment_{}",
            "ticker",
            "doc_id",
            run_sql(odd_dir, "FROM tweets"),
        ),
        (
            "reddit",
            "reddit_sentiment_{}",
            "ticker",
            "doc_id",
            run_sql(odd_dir, "FROM reddit_posts"),
        ),
        (
            "news",
            "financial_news_{}",
            "ticker",
            "doc_id",
            run_sql(odd_dir, "FROM news_articles"),
        ),
    ]
    observations = run_sql(odd_dir, "FROM macro_observations")
    sources.append(
        (
            "economic",
            "economic_indicators_general",
            "indicator_code",
            "obs_date",
            observations,
        )
    )
    assert published_df.count() == sum(len(rows) for *_, rows in sources)

    for data_type, topic_template, msg_key_col, record_key_col, rows in sources:
        for row in rows.to_pylist():
            message = messages[data_type, row[msg_key_col], str(row[record_key_col])]
            payload = json.loads(message.msg_value)
            assert message.topic == topic_template.format(row[msg_key_col].lower())
            assert (
                datetime.fromisoformat(payload.pop("timestamp"))
                and payload.keys() == row.keys()
            )
            for name, value in row.items():
                if isinstance(value, date):
                    assert type(value).fromisoformat(payload[name]) == value
                elif isinstance(value, float):
                    assert payload[name] == (
                        pytest.approx(value) if math.isfinite(value) else None
                    )
                else:
                    assert payload[name] == value
    delivery_totals = (
        store.read("delivery_reports/market")
        .agg(F.sum("delivered"), F.sum("failed"))
        .first()
    )
    assert tuple(delivery_totals) == (len(messages), 0)


@pytest.mark.parametrize("text", ["plain", "two\nlines"])
def test_csv_export_round_trips_and_is_splittable_unless_multiline(
    spark, store, setting, text
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    source_df = spark.range(0, 500, numPartitions=1).withColumn("text", lit(text))
    exported_df = store.export_csv("rows", source_df)
    assert_same_rows(exported_df, source_df)
    assert (exported_df.select(spark_partition_id()).distinct().count() > 1) == (
        text == "plain"
    )


def test_full_ingest_skips_unloaded_tickers_and_raises_on_failure(
    spark, odd_dir, store
):
    full_ingest_run(spark, odd_dir, out_dir=store.root)
    table_names = (
        "stock_data",
        "tweets",
        "reddit_posts",
        "news_articles",
        "macro_observations",
    )
    row_counts = [count_rows_on_disk(store, name) for name in table_names]
    with pytest.raises(StepsFailedError, match="'load': 2"):
        full_ingest_run(spark, odd_dir, out_dir=store.root, raise_on_failure=True)
    assert [count_rows_on_disk(store, name) for name in table_names] == row_counts
    assert store.read("run_log").select("started_at").distinct().count() == 2
    assert store.read("reddit_posts").filter("ticker = 'GONE'").isEmpty()
    assert (
        prices.get_stock_table(store).read().filter("ema_10 IS NOT NULL").count() == 22
    )


def test_failed_or_skipped_source_does_not_block_other_sources(spark, tables, store):
    data_dir = tables(**odd_market.build_all_tables())
    # Deliberately corrupted for the test.
    Path(data_dir, "tweets.parquet", "part-0000.parquet").write_text(
        "this is no Parquet file"
    )
    skip_options = {"skip_news": True, "skip_economic": True}
    status_df = full_ingest_run(
        spark, data_dir, out_dir=store.root, tickers=["WALK"], **skip_options
    )
    ((step, error),) = to_sorted_tuples(store.read("run_log").dropna(), "step", "error")
    assert step == "twitter" and "tweets.parquet" in error
    assert dict(to_sorted_tuples(status_df, "step", "status")) == {
        **dict.fromkeys(["load", "indicators", "store", "reddit"], "ok"),
        **dict.fromkeys(["news", "economic"], "skipped"),
        "twitter": "failed",
    }


def test_error_response_does_not_count_as_fresh_price_file(spark, tables):
    prices_csv = f"date,close\n{day(0)},1"
    fetches = [
        ("OLD", prices_csv, 24),
        ("OLD", "Try again later", 0),
        ("FRESH", prices_csv, 23.5),
        ("NEVER", "", 1),
    ]
    files = [
        odd_market.make_price_file(ticker, text)
        | {"fetched_at": NOON - timedelta(hours=h)}
        for ticker, text, h in fetches
    ]
    due_df = prices.price_fetches_due(
        spark, tables(price_files=add_sequential_ids("file_id", files))
    )
    expected = [("FRESH", 23.5, False), ("NEVER", None, True), ("OLD", 24, True)]
    assert to_sorted_tuples(due_df, "ticker", "age_hours", "is_due") == expected
