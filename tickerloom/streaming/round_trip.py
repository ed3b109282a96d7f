"""End-to-end producer and consumer run with per-topic reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    from_json,
    when,
)

from tickerloom.functions.json_values import READ_OPTIONS, as_number
from tickerloom.functions.numbers import zero_if_null
from tickerloom.operators.joins import union_all
from tickerloom.plans.feeds import build_quote_messages
from tickerloom.plans.publishing import build_market_messages
from tickerloom.runtime import reliable_checkpoint, run_concurrently
from tickerloom.sinks.messages import outbox, publish
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey
from tickerloom.sources import responses
from tickerloom.sources.market import MarketData
from tickerloom.streaming.documents import (
    DOCUMENT_KEY,
    DocumentStore,
    stream_store_consumer,
)
from tickerloom.streaming.runner import AVAILABLE_NOW, StreamSchedule

log = logging.getLogger(__name__)

# Every published message type has exactly one of these fields.
CHECKED_FIELDS = ("close_price", "price", "sentiment_polarity", "obs_value")


def reconcile_topic_counts(
    published_df: DataFrame, document_store: DocumentStore
) -> DataFrame:
    """Count published, consumed and `unaccounted` messages and stored documents per topic."""
    value = coalesce(*(as_number(col("fields")[name]) for name in CHECKED_FIELDS))
    # The inbox holds only valid JSON objects, so other fields can be skipped. explode_outer ensures each is parsed once.
    parsed_fields = from_json(
        "doc_json",
        ", ".join(f"{name} variant" for name in CHECKED_FIELDS),
        READ_OPTIONS,
    )
    by_document = document_store.inbox.read().withColumn(
        "fields", explode_outer(array(parsed_fields))
    )
    by_document = by_document.groupBy("topic", *DOCUMENT_KEY)
    consumed_df = by_document.agg(
        count("*").alias("consumed"), F.sum(value).alias("value")
    )
    joined_df = consumed_df.join(
        document_store.read().select(*DOCUMENT_KEY, "is_merged"),
        list(DOCUMENT_KEY),
        "left",
    )
    published_counts_df = published_df.groupBy("topic").agg(
        count("*").alias("published")
    )
    stored_message_count = F.sum(when(col("is_merged").isNotNull(), col("consumed")))
    return (
        union_all([published_counts_df, joined_df])
        .groupBy("topic")
        .agg(
            F.min("collection_name").alias("collection_name"),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("published", "consumed")
            ),
            count_if("is_merged").alias("merged_documents"),
            count_if(~col("is_merged")).alias("appended_documents"),
            zero_if_null(F.sum("value")).alias("value_sum"),
            (
                zero_if_null(F.sum("published")) - zero_if_null(stored_message_count)
            ).alias("unaccounted"),
        )
    )


def publish_consume_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
) -> DataFrame:
    """Publish all market data to a dedicated log, consume it into the document store and reconcile each topic.

    Bars, indicators and economic records include a date, so they are upserted into daily documents; the rest are
    appended. `value_sum` is a control total of one decoded number per message, for comparison with the source. All
    output is written under `round_trip`, and topics with mismatched counts are saved to `round_trip/differences`.
    A rerun publishes nothing new and resumes consuming from the checkpoint.
    """
    data = MarketData(spark, data_dir, tickers)
    store = Store(spark, Store(spark, out_dir).path("round_trip"))
    quotes_df = responses.quotes(
        responses.decode_responses(data.responses("quote"), "quote")
    )
    producers = [
        lambda: publish(
            store,
            "market",
            build_market_messages(data, dated=True),
            label=IdempotencyKey("round-trip"),
        ),
        lambda: publish(
            store,
            "quotes",
            build_quote_messages(reliable_checkpoint(quotes_df)),
            label=IdempotencyKey("round-trip"),
        ),
    ]
    run_concurrently(spark, producers)
    stream_store_consumer(
        spark, outbox(store).folder, out_dir=store.root, schedule=schedule
    )
    report_df = store.save(
        "topics",
        reconcile_topic_counts(
            outbox(store).table("stream_messages"), DocumentStore(store)
        ),
    )
    if mismatch_count := store.save(
        "differences", report_df.filter("unaccounted != 0 OR published != consumed")
    ).count():
        log.error(
            "%d topics differ between the log and the documents; see %s",
            mismatch_count,
            store.path("differences"),
        )
    return report_df.drop("unaccounted")
