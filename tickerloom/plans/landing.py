"""Jobs that populate the input tables from external sources. Unlike all other jobs, they write to `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from tickerloom.functions.numbers import parse_whole
from tickerloom.operators.columns import alias_columns
from tickerloom.operators.long_series import with_row_number
from tickerloom.plans.prices import STOCK_TABLE
from tickerloom.runtime import reliable_checkpoint, run_concurrently, create_local_df
from tickerloom.sinks.store import Store
from tickerloom.sources.connectors import read_mongodb, read_mongodb_export
from tickerloom.sources.market import MarketData
from tickerloom.sources.price_files import read_price_folder
from tickerloom.sources.schemas import OPTIONAL_TABLES, SCHEMAS


def land_price_files(
    spark: SparkSession, data_dir: str, *, source_dir: str
) -> DataFrame:
    """Add the new and changed files `TICKER_stock_data.csv` under a folder to price_files, and list them."""
    data = MarketData(spark, data_dir)
    files_df = read_price_folder(spark, source_dir)
    max_file_id = 0
    if data.has("price_files"):
        existing_df = data.table("price_files")
        files_df = files_df.join(existing_df, ["file_name", "fetched_at"], "left_anti")
        max_file_id = existing_df.agg(F.max("file_id")).first()[0] or 0
    numbered_df = with_row_number(files_df, [], ["fetched_at", "path"], "position")
    landed_df = reliable_checkpoint(
        numbered_df.select(
            (col("position") + max_file_id).alias("file_id"),
            *files_df.drop("path").columns,
        )
    )
    landed_df.write.parquet(data.path("price_files"), mode="append")
    return landed_df.drop("csv_text")


def land_store_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    database: str | None = None,
    collections: Sequence[str] = (),
) -> DataFrame:
    """Write MongoDB collections to `store_documents`, and return the document count per collection.

    Reads the exported files in `source_dir` if given, otherwise the `collections` of a live `database`. The
    connector reads the server URI from the `spark.mongodb.read.connection.uri` setting.
    """
    if not (source_dir or (database and collections)):
        raise ValueError(
            "name a folder of exported collections, or a database and its collections"
        )
    data = MarketData(spark, data_dir)
    documents = (
        read_mongodb_export(spark, source_dir)
        if source_dir
        else read_mongodb(spark, database, collections)
    )
    documents.write.parquet(data.path("store_documents"))
    return (
        data.table("store_documents")
        .groupBy("collection_name")
        .agg(count("*").alias("documents"))
    )


def land_ingested_tables(
    spark: SparkSession, data_dir: str, *, source_dir: str
) -> DataFrame:
    """Snapshot the bars, posts and economic series ingested into `source_dir` as input tables for the analysis jobs.

    The tables must not already exist in `data_dir`. Returns the row count of each table written.
    """
    data = MarketData(spark, data_dir)
    store = Store(spark, source_dir)
    # Ingested rows are already unique by key, so the order of the generated IDs does not matter.
    generated_cols = {
        "bar_id": monotonically_increasing_id(),
        "doc_id": monotonically_increasing_id(),
        "tweet_id": parse_whole(col("tweet_key")),
        "stored_at": current_timestamp(),
    }

    def land_table(target: str, source: str) -> tuple[str, int]:
        columns = {
            column: generated_cols.get(column, col(column))
            for column in StructType.fromDDL(SCHEMAS[target]).names
        }
        store.read(source).select(*alias_columns(columns)).write.parquet(
            data.path(target)
        )
        return target, data.table(target).count()

    source_tables = {"daily_bars": STOCK_TABLE} | {
        name: name for name in OPTIONAL_TABLES
    }
    tasks = [
        partial(land_table, target, source)
        for target, source in source_tables.items()
        if store.table(source).exists()
    ]
    return create_local_df(
        spark, run_concurrently(spark, tasks), "table_name string, row_count bigint"
    )
