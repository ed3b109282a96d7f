"""Generic consumer that upserts or appends messages from every topic as documents in their collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    current_timestamp,
    instr,
    json_object_keys,
    lit,
    lower,
    map_contains_key,
    map_from_entries,
    parse_json,
    posexplode,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.json_values import (
    to_json_object,
    with_json_fields,
    with_sorted_keys,
)
from tickerloom.functions.topics import topic_has_data_type, resolve_collection
from tickerloom.operators.joins import union_all
from tickerloom.operators.selection import matches_tickers
from tickerloom.runtime import run_concurrently
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey
from tickerloom.sources.market import MarketData
from tickerloom.streaming.merge import POSITION_TYPE, message_position
from tickerloom.streaming.messages import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    MESSAGE_KEY,
    inbox,
    read_messages,
    subject,
)
from tickerloom.streaming.runner import (
    AVAILABLE_NOW,
    BatchHandler,
    StreamSchedule,
    with_deduplication,
    start,
    supervise,
)

# doc_key is the date for merged documents and the message's log position for appended ones.
DOCUMENT_KEY = ("collection_name", "subject", "doc_key")
DOCUMENT_SCHEMA = "collection_name string, subject string, doc_key string, is_merged boolean, doc_json string"


def _with_processing_time(text: Column, fields: Column) -> Column:
    """Prepend processed_at to a JSON object string if the field is missing, preserving the rest verbatim."""
    timestamp_json = to_json_object(current_timestamp().alias("processed_at"))
    combined_json = concat(
        rtrim(timestamp_json, lit("}")), lit(","), substr(text, instr(text, "{") + 1)
    )
    return (
        when(map_contains_key(fields, "processed_at"), text)
        .when(size(fields) > 0, combined_json)
        .otherwise(timestamp_json)
    )


def route_messages(
    messages: DataFrame, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Convert decodable messages to keyed documents. Economic messages bypass the `tickers` filter."""
    topic = col("topic")
    is_dated = col("day").isNotNull()
    is_economic = topic_has_data_type(topic, "economic")
    normalized_subject = lower(
        subject(when(is_economic, "indicator").otherwise("ticker"))
    )
    return (
        messages.filter(col("fields").isNotNull())
        .withColumn("subject", normalized_subject)
        .filter(is_economic | matches_tickers("subject", tickers))
        .select(
            *ENVELOPE_COLUMNS,
            resolve_collection(topic, col("subject")).alias("collection_name"),
            "subject",
            when(is_dated, col("day").cast("string"))
            .otherwise(concat_ws(":", *MESSAGE_KEY))
            .alias("doc_key"),
            is_dated.alias("is_merged"),
            _with_processing_time(col("msg_value"), col("fields")).alias("doc_json"),
        )
    )


def _build_single_part_documents(parts: DataFrame) -> DataFrame:
    """Build the documents for keys with a single row, sorting their fields by name."""
    field_names = json_object_keys("doc_json")
    field_positions = transform(
        field_names,
        lambda name: struct(name, coalesce("position", col("set_by")[name])),
    )
    return with_sorted_keys(parts, "doc_json").select(
        *DOCUMENT_KEY,
        "is_merged",
        "doc_json",
        "messages",
        map_from_entries(field_positions).alias("set_by"),
    )


def _merged_by_field(parts: DataFrame) -> DataFrame:
    position = coalesce("position", col("set_by")[col("name")])
    latest_fields = (
        with_json_fields(parts, "doc_json")
        .select("*", posexplode("fields").alias("place", "name", "value"))
        .groupBy(*DOCUMENT_KEY, "name")
        .agg(
            F.max(
                struct(position.alias("position"), to_json("value").alias("value"))
            ).alias("last"),
            # Count each input row only on its first field to avoid double counting after the explode.
            F.sum(when(col("place") == 0, col("messages"))).alias("messages"),
        )
    )
    field_map = map_from_entries(sort_array(collect_list(struct("name", "last"))))
    return latest_fields.groupBy(*DOCUMENT_KEY).agg(
        lit(True).alias("is_merged"),
        to_json(
            transform_values(field_map, lambda _, field: parse_json(field["value"]))
        ).alias("doc_json"),
        F.sum("messages").alias("messages"),
        transform_values(field_map, lambda _, field: field["position"]).alias("set_by"),
    )


def merge_documents(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge dated messages into their stored documents, keeping each field's latest value by message position.

    Only keys with multiple rows are exploded into fields.
    """
    parts = stored.unionByName(
        messages.withColumn("position", message_position()), allowMissingColumns=True
    )
    # Hash collisions are harmless: colliding rows go through the field-level merge, which groups by the full key.
    parts = parts.withColumn("_key", xxhash64(*DOCUMENT_KEY))
    duplicate_keys = parts.groupBy("_key").count().filter(col("count") > 1)
    single_part_df, multi_part_df = (
        parts.join(duplicate_keys, "_key", how) for how in ("left_anti", "left_semi")
    )
    return _build_single_part_documents(single_part_df).unionByName(
        _merged_by_field(multi_part_df)
    )


class DocumentStore:
    """Stores the documents of all collections in the `<name>/merged` and `<name>/appended` tables.

    A micro-batch looks up only the merged documents for its own dates. Appended documents are clustered by collection.
    """

    def __init__(self, store: Store, name: str = "documents"):
        base_schema = f"{DOCUMENT_SCHEMA}, messages bigint"
        merged_schema = f"{base_schema}, set_by map<string, {POSITION_TYPE}>"
        self.store, self.name = store, name
        self.inbox = inbox(
            store, f"inbox/{name}", f"{ENVELOPE_SCHEMA}, {DOCUMENT_SCHEMA}"
        )
        self.merged = store.table(
            f"{name}/merged", DOCUMENT_KEY, merged_schema, clustered_by="doc_key"
        )
        self.appended = store.table(
            f"{name}/appended", schema=base_schema, clustered_by="collection_name"
        )

    def read(self) -> DataFrame:
        """Read all merged and appended documents."""
        return union_all([self.merged.read(), self.appended.read()])

    def start(
        self,
        routed: DataFrame,
        schedule: StreamSchedule,
        on_change: BatchHandler | None = None,
    ) -> StreamingQuery:
        """Start a query that stores routed messages and passes each batch's new or updated documents to `on_change`."""

        def store_documents(
            new_messages: DataFrame, idempotency_key: IdempotencyKey
        ) -> None:
            new_messages = new_messages.withColumn("messages", lit(1).cast("bigint"))
            dated_messages = new_messages.filter("is_merged")
            write_tasks = [
                lambda: self.merged.write(
                    merge_documents(self.merged.lookup(dated_messages), dated_messages),
                    idempotency_key,
                ),
                lambda: self.appended.write(
                    new_messages.filter("NOT is_merged"), idempotency_key
                ),
            ]
            changed_documents = union_all(
                run_concurrently(self.store.spark, write_tasks)
            )
            if on_change:
                on_change(changed_documents, idempotency_key)

        return start(
            routed,
            with_deduplication(self.inbox, store_documents),
            self.store,
            self.name,
            schedule,
        )


def count_documents(documents: DataFrame, *by: str) -> DataFrame:
    """Count stored messages, merged documents and appended documents per group."""
    return documents.groupBy(*by).agg(
        F.sum("messages").alias("messages"),
        count_if("is_merged").alias("merged_documents"),
        count_if(~col("is_merged")).alias("appended_documents"),
    )


def stream_store_consumer(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    schedule: StreamSchedule = AVAILABLE_NOW,
    brokers: str | None = None,
) -> DataFrame:
    """Route messages from all topics to their collections, upserting dated ones by day and appending the rest.

    Writes `documents/merged` and `documents/appended`, and returns message and document counts per collection.
    """
    document_store = DocumentStore(Store(spark, out_dir))
    routed = route_messages(
        read_messages(MarketData(spark, data_dir), [], schedule, brokers), tickers
    )
    supervise({"documents": document_store.start(routed, schedule)}, schedule)
    return count_documents(document_store.read(), "collection_name")
