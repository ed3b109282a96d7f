"""Run one consumer per feed concurrently, each with its own trigger interval."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickerloom.operators.joins import Lookup, union_all
from tickerloom.sinks.store import Store
from tickerloom.sources.connectors import read_kafka
from tickerloom.sources.market import MarketData
from tickerloom.sources.schemas import MESSAGE_LOG_TABLES
from tickerloom.streaming.documents import (
    DocumentStore,
    count_documents,
    route_messages,
)
from tickerloom.streaming.messages import decode, read_message_log
from tickerloom.streaming.runner import StreamSchedule, supervise

# Feed name -> (data types, trigger interval as a multiple of the base interval).
FEEDS = {
    "prices": (("stock_data", "indicators"), 1),
    "sentiment": (("twitter", "reddit"), 10),
    "news": (("news",), 20),
    "economic": (("economic",), 240),
}
SINGLE_BATCH_SCHEDULE = StreamSchedule(interval=60, duration=0)
PARTITION_KEY = ("topic", "partition_no")


def _record_start_offsets(backlog: DataFrame, store: Store) -> Lookup:
    """Persist each partition's latest offset on the first call for a store, and return the saved offsets."""
    offsets_table = store.table("feeds/start_offsets")
    if not offsets_table.exists():
        offsets_table.write(
            backlog.groupBy(*PARTITION_KEY).agg(
                F.max("msg_offset").alias("start_after")
            )
        )
    return Lookup.of(offsets_table.read())


def _read_after_start_offsets(
    data: MarketData, store: Store, data_types: Sequence[str], schedule: StreamSchedule
) -> DataFrame:
    backlog = data.table("stream_messages")
    messages = read_message_log(data, data_types, schedule, MESSAGE_LOG_TABLES)
    with_start_offsets = _record_start_offsets(backlog, store).attach_to(
        messages, *PARTITION_KEY, spread_by=["msg_offset"], like=backlog
    )
    return with_start_offsets.filter(
        "start_after IS NULL OR msg_offset > start_after"
    ).select(*messages.columns)


def timed_multi_feed_streams(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = SINGLE_BATCH_SCHEDULE,
    brokers: str | None = None,
) -> DataFrame:
    """Run the price, sentiment, news and economic streams concurrently, each with its own trigger interval.

    They trigger at 1, 10, 20 and 240 times the schedule's interval. By default each runs one batch; with no duration,
    as on the command line, they run until stopped. The first run skips the backlog in `stream_messages` and consumes
    new messages from there or from `live_messages`; a restart resumes where it left off. Each feed writes its documents
    under `feeds/<feed>`. Returns message and document counts per feed and collection.
    """
    data = MarketData(spark, data_dir)
    store = Store(spark, out_dir)
    document_stores = {feed: DocumentStore(store, f"feeds/{feed}") for feed in FEEDS}
    intervals = {
        feed: schedule.interval and schedule.interval * multiplier
        for feed, (_, multiplier) in FEEDS.items()
    }

    def read_new_messages(data_types: Sequence[str]) -> DataFrame:
        if brokers:
            return read_kafka(spark, brokers, data_types, starting_offsets="latest")
        return _read_after_start_offsets(data, store, data_types, schedule)

    routed = {
        feed: route_messages(decode(read_new_messages(data_types)), tickers)
        for feed, (data_types, _) in FEEDS.items()
    }
    queries = {
        feed: document_stores[feed].start(
            routed[feed], replace(schedule, interval=intervals[feed])
        )
        for feed in FEEDS
    }
    supervise(queries, schedule)

    stored_documents = union_all(
        document_stores[feed]
        .read()
        .withColumns(
            {"feed": lit(feed), "interval_seconds": lit(interval).cast("double")}
        )
        for feed, interval in intervals.items()
    )
    return count_documents(
        stored_documents, "feed", "interval_seconds", "collection_name"
    )
