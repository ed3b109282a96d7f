"""Kafka and MongoDB readers that map to the input table schemas.

Reading from a live server requires its Spark connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    regexp_replace,
    struct,
    to_json,
    trim,
)

from tickerloom.functions.times import ISO_OUTPUT_FORMAT
from tickerloom.functions.topics import TOPIC_PREFIXES
from tickerloom.operators.joins import union_all
from tickerloom.operators.long_series import with_row_number

# Match MongoDB Extended JSON type wrappers for numbers, ObjectIds and dates.
EXTENDED_JSON_NUMBER_PATTERN = (
    r'\{\s*"\$number(?:Int|Long|Double|Decimal)"\s*:\s*"(-?\d[\d.eE+-]*)"\s*\}'
)
EXTENDED_JSON_STRING_PATTERN = (
    r'\{\s*"\$(?:oid|date|numberDouble)"\s*:\s*("[^"]*")\s*\}'
)


def build_kafka_options(
    brokers: str, data_types: Sequence[str] = (), starting_offsets: str = "earliest"
) -> dict[str, str]:
    """Build options that subscribe to current and future topics for `data_types`, or to all non-internal topics."""
    topic_pattern = (
        f"({'|'.join(TOPIC_PREFIXES[data_type] for data_type in data_types)}).*"
        if data_types
        else "(?!__).*"
    )
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribePattern": topic_pattern,
        "startingOffsets": starting_offsets,
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the `stream_messages` schema."""
    return records_df.selectExpr(
        "topic",
        "`partition` AS partition_no",
        "`offset` AS msg_offset",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS msg_value",
        "`timestamp` AS sent_at",
    )


def read_kafka(
    spark: SparkSession,
    brokers: str,
    data_types: Sequence[str] = (),
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Read a message stream from Kafka. `minPartitions` splits a hot partition's offset range across tasks."""
    options = build_kafka_options(brokers, data_types, starting_offsets)
    options["minPartitions"] = str(spark.sparkContext.defaultParallelism)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def _assign_doc_ids(documents_df: DataFrame) -> DataFrame:
    """Assign sequential `doc_id`s ordered by `_id`, which increases over time, and return `store_documents` rows."""
    numbered_df = with_row_number(
        documents_df, [], ["_id", "collection_name", "doc_json"], "doc_id"
    )
    return numbered_df.select("doc_id", "collection_name", "doc_json")


def to_store_documents(collections: dict[str, DataFrame]) -> DataFrame:
    """Convert collections to the `store_documents` schema. Each DataFrame must have an `_id` column."""
    doc_json = to_json(
        struct("*"), {"timeZone": "UTC", "timestampFormat": ISO_OUTPUT_FORMAT}
    )
    documents_df = union_all(
        df.select(
            col("_id").cast("string"),
            lit(name).alias("collection_name"),
            doc_json.alias("doc_json"),
        )
        for name, df in collections.items()
    )
    return _assign_doc_ids(documents_df)


def read_mongodb_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a directory of mongoexport `COLLECTION.json` files into the `store_documents` schema."""
    lines_df = spark.read.text(export_dir, pathGlobFilter="*.json").filter(
        trim("value") != ""
    )
    doc_json = regexp_replace(
        regexp_replace("value", EXTENDED_JSON_NUMBER_PATTERN, "$1"),
        EXTENDED_JSON_STRING_PATTERN,
        "$1",
    )
    collection_name = regexp_replace("_metadata.file_name", r"\.json\z", "")
    documents_df = lines_df.select(
        collection_name.alias("collection_name"), doc_json.alias("doc_json")
    )
    return _assign_doc_ids(
        documents_df.withColumn("_id", get_json_object("doc_json", "$._id"))
    )


def read_mongodb(
    spark: SparkSession, database: str, collections: Sequence[str]
) -> DataFrame:
    """Read collections from the session's configured MongoDB server into the `store_documents` schema."""
    return to_store_documents(
        {
            name: spark.read.load(format="mongodb", database=database, collection=name)
            for name in collections
        }
    )
