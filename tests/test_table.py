"""Tests for the keyed Parquet table."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import to_sorted_tuples
from tickerloom import folders
from tickerloom.runtime import run_concurrently, create_local_df
from tickerloom.sinks import table as table_module
from tickerloom.sinks.journal import Journal
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey

SCHEMA = "key int, a string, b double"


@pytest.fixture
def table(spark, out_dir):
    return Store(spark, out_dir).table("things", ["key"], SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values, schema=SCHEMA: create_local_df(spark, values, schema)


def test_last_write_wins_per_key_and_reads_are_snapshot_isolated(table, rows):
    assert to_sorted_tuples(table.read()) == []
    table.write(rows((1, "old", 1.0), (2, "old", 2.0)))
    snapshot_df = table.read()
    table.write(rows((2, "newer", None), (3, "newer", 3.0)))
    table.write(rows((3, None, 4.0)))
    assert to_sorted_tuples(table.read()) == [
        (1, "old", 1.0),
        (2, "newer", None),
        (3, None, 4.0),
    ]
    assert to_sorted_tuples(snapshot_df) == [(1, "old", 1.0), (2, "old", 2.0)]
    table.replace(rows((9, "only", 0.0)))
    assert to_sorted_tuples(table.read()) == [(9, "only", 0.0)]


def test_upsert_merges_by_column_and_writes_only_changed_rows(spark, table, rows):
    table.write(
        rows((1, "same", 1.0), (2, "old", 2.0), (3, None, None), (4, "other", 4.0))
    )
    batch_df = rows(
        (1, "same"), (2, None), (3, None), (5, "new"), schema="key int, a string"
    )
    assert to_sorted_tuples(table.upsert(batch_df)) == [
        (1, "unchanged"),
        (2, "modified"),
        (3, "unchanged"),
        (5, "inserted"),
    ]
    expected = [
        (1, "same", 1.0),
        (2, None, 2.0),
        (3, None, None),
        (4, "other", 4.0),
        (5, "new", None),
    ]
    assert to_sorted_tuples(table.read()) == expected
    assert {outcome for _, outcome in to_sorted_tuples(table.upsert(batch_df))} == {
        "unchanged"
    }
    assert spark.read.parquet(f"{table.path}/0*").count() == 6


def test_table_can_be_read_without_specifying_keys(spark, out_dir, table, rows):
    assert to_sorted_tuples(table.upsert(rows((1, "old", 1.0), (2, "old", 2.0)))) == [
        (1, "inserted"),
        (2, "inserted"),
    ]
    table.upsert(rows((2, "new", 2.0)))
    assert to_sorted_tuples(Store(spark, out_dir).read("things")) == [
        (1, "old", 1.0),
        (2, "new", 2.0),
    ]


def test_write_with_idempotency_key_is_applied_once(table, rows):
    table.write(rows((1, "stored", 0.0)))
    for attempt in ("first", "second"):
        written_df = table.insert_new(
            rows((1, attempt, 0.0), (2, attempt, 0.0)), IdempotencyKey("stream", 7)
        )
        assert to_sorted_tuples(written_df) == [(2, "first", 0.0)]
    assert to_sorted_tuples(table.read(), "a") == [("first",), ("stored",)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, table, rows):
    table.write(rows((1, "stored", 0.0)))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "string(raise_error('lost')) AS a", "0d AS b"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, IdempotencyKey("stream", 1))
    uncommitted_dir = Path(table.path) / "0000000002-unfinished"
    uncommitted_dir.mkdir()
    # Simulate a partial file left behind by a writer that crashed mid-write.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert to_sorted_tuples(table.read(), "a") == [("stored",)]
    table.write(rows((1, "repeated", 0.0)), IdempotencyKey("stream", 1))
    assert to_sorted_tuples(table.read(), "a") == [("repeated",)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_versions_are_auto_compacted_without_directory_listing(
    spark, out_dir, rows, monkeypatch, keys
):
    monkeypatch.delattr(folders, "entries")
    monkeypatch.setattr(table_module, "FOLD_VERSIONS", 3)
    table = Store(spark, out_dir).table("things", keys, SCHEMA)
    input_rows = [(batch_id % 5, f"write {batch_id}", 0.0) for batch_id in range(14)]
    for batch_id, row in enumerate(input_rows):
        table.write(rows(row), IdempotencyKey("stream", batch_id))
        assert to_sorted_tuples(
            table.write(rows((0, "repeat", 0.0)), IdempotencyKey("stream", batch_id))
        ) == [row]
    assert len(table.live_versions()) == 4
    with pytest.raises(ValueError, match="too old"):
        table.write(rows((0, "repeat", 0.0)), IdempotencyKey("stream", 2))
    assert to_sorted_tuples(table.read()) == sorted(
        input_rows[-5:] if keys else input_rows
    )


def test_compaction_leaves_single_live_version(spark, out_dir, rows):
    store = Store(spark, out_dir)
    table = store.table("things", ["key"], SCHEMA, clustered_by="b")
    table.write(rows((1, "old", 1.0), (2, "old", 2.0)))
    table.write(rows((2, "new", 2.0)))
    old_version_paths = [
        f"{table.path}/{version.name}" for version in table.live_versions()
    ]
    assert store.compact("things") == store.compact("things") == old_version_paths
    (compacted_version,) = table.live_versions()
    assert to_sorted_tuples(
        spark.read.parquet(f"{table.path}/{compacted_version.name}")
    ) == [(1, "old", 1.0), (2, "new", 2.0)]
    assert to_sorted_tuples(table.upsert(rows((1, "newer", 1.0)))) == [(1, "modified")]
    assert to_sorted_tuples(store.read("things"), "a") == [("new",), ("newer",)]


def test_reading_table_without_schema_or_rows_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        Store(spark, out_dir).table("nothing").read()


def test_concurrent_readers_of_shared_journal_see_latest_entry(spark, out_dir):
    for number in range(1, 6):
        Journal(spark, out_dir).append({"number": number})
    for _ in range(10):
        assert (
            run_concurrently(spark, [Journal(spark, out_dir).last] * 8)
            == [{"number": 5}] * 8
        )
