"""Topic monitoring streams: dead letters and per-partition delivery statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickerloom.functions.json_values import is_json
from tickerloom.operators.joins import union_all
from tickerloom.runtime import cached
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey
from tickerloom.sources.market import MarketData
from tickerloom.streaming.messages import ENVELOPE_COLUMNS, inbox, read_messages
from tickerloom.streaming.runner import (
    AVAILABLE_NOW,
    StreamSchedule,
    run_stream,
    with_deduplication,
)

PARTITION_KEY = ("topic", "partition_no")
REPORT_SCHEMA = """
    topic string, partition_no int, deliveries bigint, messages bigint, rejected bigint, first_offset bigint,
    last_offset bigint, last_sent_at timestamp"""


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Write the undecodable messages that consumers skip to `dead_letters`, as empty, not_object or malformed."""
    store = Store(spark, out_dir)
    raw_value = col("msg_value")
    is_empty = raw_value.isNull() | ~raw_value.rlike(r"[^ \t\r\n]")
    reason = (
        when(is_empty, "empty")
        .when(is_json(raw_value), "not_object")
        .otherwise("malformed")
    )
    dead_letters_df = (
        read_messages(MarketData(spark, data_dir), [], schedule, brokers)
        .filter("fields IS NULL")
        .select(
            *ENVELOPE_COLUMNS, "msg_key", raw_value, "sent_at", reason.alias("reason")
        )
    )
    table = inbox(store, "dead_letters", dead_letters_df.schema)
    run_stream(
        dead_letters_df, with_deduplication(table), store, "dead_letters", schedule
    )
    return table.read().drop("sent_period")


def _accumulate_delivery_stats(
    stored_df: DataFrame, deliveries_df: DataFrame, new_messages_df: DataFrame
) -> DataFrame:
    """Add a micro-batch's deliveries and deduplicated new messages to the stored per-partition statistics."""
    range_exprs = (
        "msg_offset AS first_offset",
        "msg_offset AS last_offset",
        "sent_at AS last_sent_at",
    )
    stats_dfs = [
        stored_df,
        deliveries_df.selectExpr(*PARTITION_KEY, "1L AS deliveries", *range_exprs),
        new_messages_df.selectExpr(
            *PARTITION_KEY, "1L AS messages", "CAST(is_rejected AS bigint) AS rejected"
        ),
    ]
    return (
        union_all(stats_dfs)
        .groupBy(*PARTITION_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("deliveries", "messages", "rejected")
            ),
            F.min("first_offset").alias("first_offset"),
            *(F.max(name).alias(name) for name in ("last_offset", "last_sent_at")),
        )
    )


def stream_topic_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Maintain `topic_report` with each partition's delivery, distinct and rejected message counts and offset range."""
    store = Store(spark, out_dir)
    report_table = store.table("topic_report", PARTITION_KEY, REPORT_SCHEMA)
    messages_df = read_messages(MarketData(spark, data_dir), [], schedule, brokers)
    deliveries_df = messages_df.selectExpr(
        *ENVELOPE_COLUMNS, "sent_at", "fields IS NULL AS is_rejected"
    )
    inbox_table = inbox(store, "inbox/topic_report", deliveries_df.schema)

    def update_report(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch_df):
            new_messages_df = inbox_table.insert_new(
                batch_df.distinct(), idempotency_key
            )
            report_table.write(
                _accumulate_delivery_stats(
                    report_table.lookup(batch_df), batch_df, new_messages_df
                ),
                idempotency_key,
            )

    run_stream(deliveries_df, update_report, store, "topic_report", schedule)
    return report_table.read()
