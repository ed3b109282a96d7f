"""Tests for landing data from files and external systems, and for reading it in downstream jobs."""

import json
import os

import pytest
from tests.support import NOON, day, to_sorted_tuples
from tickerloom.plans import prices
from tickerloom.plans.documents import legacy_bars_normalize
from tickerloom.plans.full_ingest import full_ingest_run
from tickerloom.plans.landing import land_price_files, land_store_documents
from tickerloom.plans.posts import posts_union_dedup
from tickerloom.runtime import create_local_df
from tickerloom.sinks import mongodb
from tickerloom.sources import connectors, documents
from tickerloom.sources.market import MarketData


def test_price_files_are_landed_once_per_version(spark, tmp_path):
    source_dir = tmp_path / "raw" / "june"
    data_dir = str(tmp_path / "input")
    source_dir.mkdir(parents=True)
    (source_dir / "notes.txt").write_text("not a price file")
    price_file = source_dir / "abc_stock_data.csv"
    for close, mtime, expected_ids in [
        (1, 1000, [(1,)]),
        (1, 1000, []),
        (2, 2000, [(2,)]),
    ]:
        price_file.write_text(f"date,4. close\n{day(0)},{close}\n")
        os.utime(price_file, (mtime, mtime))
        assert (
            to_sorted_tuples(
                land_price_files(spark, data_dir, source_dir=str(source_dir.parent)),
                "file_id",
            )
            == expected_ids
        )
    assert to_sorted_tuples(
        prices.price_file_load(spark, data_dir), "ticker", "close_price"
    ) == [("ABC", 2.0)]


def test_kafka_records_are_converted_to_message_log_schema(spark, empty_dir):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = connectors.from_kafka_records(
        create_local_df(spark, [(None, "é".encode(), "t", 1, 2, NOON)], schema)
    )
    assert (
        messages_df.dtypes
        == MarketData(spark, empty_dir).table("stream_messages").dtypes
    )
    assert to_sorted_tuples(messages_df) == [("t", 1, 2, None, "é", NOON)]
    pattern = connectors.build_kafka_options(
        "broker.example:9092", ["twitter", "news"]
    )["subscribePattern"]
    assert pattern == "(twitter_sentiment_|financial_news_).*"


def test_collections_are_converted_to_documents_in_id_order(spark):
    collection_df = create_local_df(
        spark,
        [("02", NOON, 2.0), ("01", NOON, 1.0)],
        "_id string, date timestamp, `4. close` double",
    )
    documents_df = connectors.to_store_documents({"stock_data.abc": collection_df})
    bars_df = documents.bars(documents_df, documents.bar_collections(documents_df))
    assert to_sorted_tuples(
        bars_df, "ticker", "trade_date", "close_price", "doc_id"
    ) == [("ABC", NOON.date(), 2.0, 2)]


def test_extended_json_types_are_unwrapped_in_exported_collections(spark, tmp_path):
    bar = {
        "date": {"$date": "2024-06-20T12:00:00Z"},
        "volume": {"$numberLong": "5000000000"},
    }
    lines = [
        json.dumps(
            {
                "_id": {"$oid": "0b"},
                **bar,
                "close": 2.5,
                "open": {"$numberDouble": "NaN"},
            }
        ),
        json.dumps({"_id": {"$oid": "0a"}, **bar, "close": 1.5}),
        "",
        # Deliberately truncated for the test.
        '{"_id": {"$oid": "0c"}, "clo',
    ]
    source_dir = tmp_path / "export"
    data_dir = str(tmp_path / "input")
    source_dir.mkdir()
    (source_dir / "stock_data.abc.json").write_text("\n".join(lines))
    assert to_sorted_tuples(
        land_store_documents(spark, data_dir, source_dir=str(source_dir))
    ) == [("stock_data.abc", 3)]
    bars = to_sorted_tuples(
        legacy_bars_normalize(spark, data_dir),
        "trade_date",
        "open_price",
        "close_price",
        "volume",
    )
    assert bars == [(NOON.date(), None, 2.5, 5_000_000_000)]
    with pytest.raises(ValueError, match="name a folder"):
        land_store_documents(spark, data_dir, database="market")


def test_mongodb_write_upserts_only_when_keys_are_given():
    assert mongodb.build_write_options("market", "posts")["operationType"] == "insert"
    upsert_options = mongodb.build_write_options(
        "market", "bars", ["ticker", "trade_date"]
    )
    assert (upsert_options["operationType"], upsert_options["idFieldList"]) == (
        "update",
        "ticker,trade_date",
    )


def test_missing_data_dir_raises_path_not_found(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        posts_union_dedup(spark, str(tmp_path / "nowhere"))
