"""Tests that streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import json
import logging
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests import odd_market
from tests.odd_market import message, make_tick
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    day,
    run_reference_sql,
    append_input_file,
    add_sequential_ids,
    random_walk,
    to_sorted_tuples,
)
from tickerloom.jobs import get_all_jobs
from tickerloom.operators.joins import Lookup
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import Table
from tickerloom.streaming import feeds
from tickerloom.streaming.alerts import stream_volume_alerts
from tickerloom.streaming.documents import DocumentStore, stream_store_consumer
from tickerloom.streaming.feeds import timed_multi_feed_streams
from tickerloom.streaming.full_run import full_load_then_stream
from tickerloom.streaming.indicators import stream_indicator_refresh
from tickerloom.streaming.quotes import stream_quote_bars
from tickerloom.streaming.records import backfill_then_stream, stream_bar_upsert
from tickerloom.streaming.runner import StreamSchedule, supervise

JOBS = get_all_jobs()
SOURCE_TABLES = {
    "stream_store_consumer": "stream_messages",
    "stream_bar_upsert": "stream_messages",
    "backfill_then_stream": "stream_messages",
    "stream_indicator_upsert": "stream_messages",
    "stream_macro_upsert": "stream_messages",
    "stream_post_append": "stream_messages",
    "stream_daily_sentiment": "stream_messages",
    "stream_dead_letters": "stream_messages",
    "stream_topic_report": "stream_messages",
    "stream_indicator_refresh": "daily_bars",
    "stream_quote_dedup": "quote_ticks",
    "stream_quote_bars": "quote_ticks",
    "stream_volume_alerts": "quote_ticks",
}
ONE_FILE_PER_BATCH = StreamSchedule(files_per_batch=1)


def fail_after_next_batch_write(monkeypatch):
    """Make a stream fail right after a micro-batch's first write, before its other writes and Spark's checkpoint commit."""
    original_write = Table.write

    def write_then_fail(table, rows, label=None):
        written_df = original_write(table, rows, label)
        if threading.current_thread() is not threading.main_thread():
            monkeypatch.undo()
            raise OSError("the machine went away")
        return written_df

    monkeypatch.setattr(Table, "write", write_then_fail)


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_output_is_unaffected_by_order_batching_restarts_and_crashes(
    spark, market_dir, tables, out_dir, monkeypatch, name
):
    def run_job():
        return JOBS[name](spark, data_dir, out_dir=out_dir, schedule=ONE_FILE_PER_BATCH)

    data_dir = tables(
        **{
            t: pq.read_table(f"{market_dir}/{t}.parquet")
            for t in ("price_files", "macro_observations")
        }
    )
    rows = pq.read_table(f"{market_dir}/{SOURCE_TABLES[name]}.parquet")
    arrival_order = np.random.default_rng(5).permutation(
        [*range(len(rows)), *range(0, len(rows), 9)]
    )
    # Keep the last file small so that it affects only a subset of the stored rows.
    files = [
        rows.take(indices)
        for indices in (*np.array_split(arrival_order[40:], 3), arrival_order[:40])
    ]

    append_input_file(Path(data_dir), SOURCE_TABLES[name], files[0])
    assert_same_rows(run_job(), run_reference_sql(data_dir, name))
    for file in files[1:]:
        append_input_file(Path(data_dir), SOURCE_TABLES[name], file)
    fail_after_next_batch_write(monkeypatch)
    with pytest.raises(StreamingQueryException, match="the machine went away"):
        run_job()
    assert_same_rows(run_job(), run_reference_sql(data_dir, name))


def test_documents_merge_in_offset_order_and_get_processed_at(spark, tables, out_dir):
    later_message = message(
        "financial_news_ab",
        2,
        {"date": str(day(0)), "score": None, "source": {"name": "Late"}},
    )
    earlier_message = message(
        "financial_news_ab", 1, {"date": str(day(0)), "score": 1, "headline": "kept"}
    )
    data_dir = tables(
        stream_messages=[
            later_message,
            message("financial_news_ab", 3, {"processed_at": "as sent"}),
        ]
    )
    stream_store_consumer(spark, data_dir, out_dir=out_dir)
    append_input_file(Path(data_dir), "stream_messages", [earlier_message])
    stream_store_consumer(spark, data_dir, out_dir=out_dir)

    stored_docs = to_sorted_tuples(
        DocumentStore(Store(spark, out_dir)).read(), "is_merged", "doc_json"
    )
    appended_doc, merged_doc = (json.loads(doc_json) for _, doc_json in stored_docs)
    assert appended_doc == {"processed_at": "as sent"}
    assert merged_doc.pop("processed_at").endswith("Z")
    assert merged_doc == {
        "date": str(day(0)),
        "score": None,
        "headline": "kept",
        "source": {"name": "Late"},
    }


def test_every_message_is_either_stored_or_quarantined(spark, tables, out_dir):
    # Synthetic values at and beyond the limits of a JSON parser.
    values = [
        "1e999",
        "9" * 50,
        "9" * 1200,
        '"\\ud800"',
        "[" * 1500 + "]" * 1500,
        '{"a": 1, "a": 2}',
        '1, "x": 2',
    ]
    payloads = [f' {{"date": "{day(0)}", "x": {value}}}' for value in values] + [
        " { } "
    ]
    data_dir = tables(
        stream_messages=[
            message("stock_data_a", offset, payload)
            for offset, payload in enumerate(payloads)
        ]
    )
    assert to_sorted_tuples(
        stream_store_consumer(spark, data_dir, out_dir=out_dir)
    ) == [("a_stock_data", 6, 1, 1)]
    assert to_sorted_tuples(
        JOBS["stream_dead_letters"](spark, data_dir), "msg_offset"
    ) == [(2,), (4,)]
    stored_docs = to_sorted_tuples(
        DocumentStore(Store(spark, out_dir)).read(), "is_merged", "doc_json"
    )
    assert [json.loads(doc_json).get("x") for _, doc_json in stored_docs] == [None, 2]


def test_json_validation_does_not_depend_on_library_session_config(spark, tables):
    # Synthetic payloads; the last one tries to close the decoder's JSON wrapper early.
    payloads = [
        '{"a":{"b":1,"b":2}}',
        '[{"a":1,"a":2}]',
        '{"a":1},{"end of text":0}] junk',
    ]
    default_session = spark.newSession()
    data_dir = tables(
        stream_messages=[message("a", i, payload) for i, payload in enumerate(payloads)]
    )
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    dead_letters_df = JOBS["stream_dead_letters"](default_session, data_dir)
    assert to_sorted_tuples(dead_letters_df, "msg_offset", "reason") == [
        (1, "not_object"),
        (2, "malformed"),
    ]


def test_consumer_filters_by_ticker_and_logs_skipped_messages(spark, odd_dir, caplog):
    with caplog.at_level(logging.WARNING, "tickerloom"):
        collections_df = stream_store_consumer(spark, odd_dir, tickers=["UP.B"])
    assert to_sorted_tuples(collections_df, "collection_name") == [
        ("economic_indicators",),
        ("up.b_indicators",),
    ]
    assert "'undecodable': 14" in caplog.text


def test_initial_load_can_be_skipped(spark, odd_dir):
    assert to_sorted_tuples(
        backfill_then_stream(spark, odd_dir, initial_load=False), "origin"
    ) == [("stream",), ("stream",)]


def test_later_full_load_does_not_overwrite_or_duplicate_streamed_rows(
    spark, odd_dir, out_dir
):
    streamed_df = full_load_then_stream(
        spark, odd_dir, out_dir=out_dir, initial_load=False
    )
    assert set(to_sorted_tuples(streamed_df, "loaded_rows")) == {(0,)}
    assert_same_rows(
        full_load_then_stream(spark, odd_dir, out_dir=out_dir),
        run_reference_sql(odd_dir, "full_load_then_stream"),
    )
    store = Store(spark, out_dir)
    corrected_df = store.read("live_bars").filter(
        f"ticker = 'WALK' AND trade_date = '{day(1)}'"
    )
    assert to_sorted_tuples(corrected_df, "loaded", "close_price", "high_price") == [
        (True, 4.0, None)
    ]
    tweets_df = store.read("tweets").filter("tweet_key LIKE 'urn:%'")
    assert to_sorted_tuples(tweets_df, "tweet_text", "sentiment_polarity") == [
        (None, None),
        (None, 0.9),
        *[("good", 0.05)] * 2,
    ]
    assert not store.read("run_log").filter("status = 'failed'").isEmpty()


def test_running_stream_picks_up_new_files_and_stops_on_request(spark, tables, out_dir):
    data_dir = tables()
    schedule = StreamSchedule(interval=0.1, duration=120)
    bars_table = Store(spark, out_dir).table("live_bars")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_bar_upsert, spark, data_dir, out_dir=out_dir, schedule=schedule
        )
        while not (future.done() or bars_table.exists()):
            time.sleep(0.1)
        append_input_file(
            Path(data_dir), "stream_messages", odd_market.stream_messages()
        )
        while not future.done() and bars_table.read().isEmpty():
            time.sleep(0.1)
        assert not future.done()
        schedule.stop.set()
        assert_same_rows(
            future.result(timeout=30), run_reference_sql(data_dir, "stream_bar_upsert")
        )
    assert spark.streams.active == []


def test_late_ticks_are_counted_once(spark, tables, out_dir):
    late_tick = make_tick(2, 0, 9.0, delay=601)
    assert (
        stream_quote_bars(
            spark,
            tables(quote_ticks=[make_tick(1, 0, 1.0), late_tick, late_tick]),
            out_dir=out_dir,
        ).count()
        == 1
    )
    stored_df = Store(spark, out_dir).read("quote_bars")
    assert to_sorted_tuples(stored_df, "ticks", "late_ticks", "high_price") == [
        (1, 1, 1.0)
    ]


def test_alert_is_retracted_when_out_of_order_tick_changes_baseline(
    spark, tables, out_dir
):
    interval_seconds = 4 * 3600
    ticks = [
        make_tick(i, i * interval_seconds, 1.0, 100 + i % 2) for i in range(40)
    ] + [make_tick(40, 40 * interval_seconds, 1.0, 5000)]
    data_dir = tables(quote_ticks=ticks)
    assert to_sorted_tuples(
        stream_volume_alerts(spark, data_dir, out_dir=out_dir), "tick_id"
    ) == [(40,)]
    append_input_file(
        Path(data_dir),
        "quote_ticks",
        [make_tick(99, 21.5 * interval_seconds, 1.0, 90_000)],
    )
    assert to_sorted_tuples(
        stream_volume_alerts(spark, data_dir, out_dir=out_dir), "tick_id"
    ) == [(99,)]


def test_indicator_refresh_handles_multi_year_gaps_and_backdated_bars(
    spark, tables, out_dir
):
    bars = add_sequential_ids(
        "bar_id",
        make_bar_rows("A", random_walk(40, 1)) + make_bar_rows("B", random_walk(20, 2)),
    )
    data_dir = tables(daily_bars=bars)
    for i, (bar, day_offset) in enumerate(
        [(bars[0], 900), (bars[40], -3), (bars[41], 2), (bars[1], 500)]
    ):
        append_input_file(
            Path(data_dir),
            "daily_bars",
            [{**bar, "bar_id": 100 + i, "trade_date": day(day_offset)}],
        )
    refreshed_df = stream_indicator_refresh(
        spark, data_dir, out_dir=out_dir, schedule=ONE_FILE_PER_BATCH
    )
    assert_same_rows(
        refreshed_df, run_reference_sql(data_dir, "stream_indicator_refresh")
    )


@pytest.mark.parametrize("few_partitions", [True, False])
def test_timed_feeds_skip_backlog_and_use_per_feed_trigger_intervals(
    spark, tables, out_dir, monkeypatch, few_partitions
):
    def capture_trigger_intervals(queries, schedule):
        trigger_intervals_ms.update(
            {
                feed: query._jsq.streamingQuery().trigger().intervalMs()
                for feed, query in queries.items()
            }
        )
        supervise(queries, schedule)

    def run_job():
        return timed_multi_feed_streams(
            spark,
            data_dir,
            out_dir=out_dir,
            schedule=StreamSchedule(interval=60, duration=0),
        )

    trigger_intervals_ms = {}
    monkeypatch.setattr(feeds, "supervise", capture_trigger_intervals)
    monkeypatch.setattr(Lookup, "is_small", few_partitions)
    topics = [
        "stock_data_a",
        "reddit_sentiment_a",
        "financial_news_a",
        "economic_indicators_general",
    ]
    data_dir = tables(stream_messages=[message(topic, 5, {}) for topic in topics[:3]])
    assert run_job().isEmpty()
    assert trigger_intervals_ms == {
        "prices": 60_000,
        "sentiment": 600_000,
        "news": 1_200_000,
        "economic": 14_400_000,
    }
    for table, offset in (("stream_messages", 5), ("live_messages", 6)):
        append_input_file(
            Path(data_dir), table, [message(topic, offset, {}) for topic in topics]
        )
    assert to_sorted_tuples(
        run_job().select(
            col("interval_seconds").cast("int"), "feed", "collection_name", "messages"
        )
    ) == [
        (60, "prices", "a_stock_data", 1),
        (600, "sentiment", "a_reddit", 1),
        (1200, "news", "a_news", 1),
        (14400, "economic", "economic_indicators", 2),
    ]
