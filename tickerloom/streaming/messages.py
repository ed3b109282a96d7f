"""Read the message stream and decode its envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, substring
from pyspark.sql.types import StructType

from tickerloom.functions.json_values import as_string, with_json_fields
from tickerloom.functions.text import first_non_empty
from tickerloom.functions.times import parse_day, tumbling_window_index
from tickerloom.functions.topics import strip_topic_prefix, topic_has_data_type
from tickerloom.runtime import repartition_for_compute
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import Table
from tickerloom.sources.connectors import read_kafka
from tickerloom.sources.market import MarketData
from tickerloom.streaming.runner import StreamSchedule

MESSAGE_KEY = ("topic", "partition_no", "msg_offset")
# Duplicates of a message share its send time, so deduplication only has to scan that period.
SENT_PERIOD_SECONDS = 900
ENVELOPE_COLUMNS = (*MESSAGE_KEY, "sent_period")
ENVELOPE_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, sent_period bigint"
)


def read_messages(
    data: MarketData,
    data_types: Sequence[str],
    schedule: StreamSchedule,
    brokers: str | None = None,
) -> DataFrame:
    """Stream decoded messages for `data_types` (all if empty) from Kafka if `brokers` is set, else from the log table."""
    if brokers:
        return decode(read_kafka(data.spark, brokers, data_types))
    return decode(read_message_log(data, data_types, schedule))


def read_message_log(
    data: MarketData,
    data_types: Sequence[str],
    schedule: StreamSchedule,
    tables: Sequence[str] = ("stream_messages",),
) -> DataFrame:
    """Stream messages for `data_types` (all topics if empty) from the log tables."""
    messages_df = data.stream(*tables, files_per_batch=schedule.files_per_batch)
    if data_types:
        messages_df = messages_df.filter(topic_has_data_type(col("topic"), *data_types))
    return (
        repartition_for_compute(messages_df)
        if data.leaves_cores_idle("stream_messages")
        else messages_df
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse each message into `fields` (null unless it is a JSON object) and derive `day` from its date field.

    The count of undecodable messages is reported as an observed metric in each micro-batch's progress.
    """
    fields = col("fields")
    day = parse_day(substring(as_string(fields["date"]), 1, 10))
    return (
        with_json_fields(messages_df, "msg_value")
        .observe("decoding", count_if(fields.isNull()).alias("undecodable"))
        .withColumns(
            {
                "day": day,
                "sent_period": tumbling_window_index("sent_at", SENT_PERIOD_SECONDS),
            }
        )
    )


def subject(field: Column | str = "ticker") -> Column:
    """Resolve a message's subject from the payload `field`, falling back to the message key and then the topic."""
    explicit_subject = first_non_empty(as_string(col("fields")[field]), "msg_key")
    return coalesce(explicit_subject, strip_topic_prefix(col("topic")))


def inbox(store: Store, name: str, schema: StructType | str) -> Table:
    """Return a job's insert-only table of consumed messages, with one row per message regardless of redelivery."""
    return store.table(
        name, MESSAGE_KEY, schema, clustered_by="sent_period", insert_only=True
    )
