"""Tests for producers and consumers using the store's message log. No broker is contacted; its responses are mocked."""

import json
from pathlib import Path

import pytest

from tests.support import to_sorted_tuples
from tickerloom.plans.feeds import quote_ingest
from tickerloom.runtime import create_local_df
from tickerloom.sinks.store import Store
from tickerloom.streaming import documents
from tickerloom.streaming.documents import (
    DOCUMENT_SCHEMA,
    DocumentStore,
    merge_documents,
    stream_store_consumer,
)
from tickerloom.streaming.monitoring import stream_topic_report
from tickerloom.streaming.round_trip import publish_consume_round_trip


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


def read_delivery_report(store, producer="market"):
    return to_sorted_tuples(
        store.read(f"delivery_reports/{producer}"), "topic", "delivered", "failed"
    )


def test_field_level_merge_runs_only_for_multi_part_documents(
    spark, store, monkeypatch
):
    payloads = [
        ("one", '{"z": 1, "a": [{"y": null}], "n": null, "z": 2.50}'),
        (None, '{"b":1,"a":1}'),
        (None, '{"b":2}'),
    ]
    rows = [
        ("c", subject, "2024-01-02", True, text, "t", 0, offset, 1)
        for offset, (subject, text) in enumerate(payloads)
    ]
    schema = f"{DOCUMENT_SCHEMA}, topic string, partition_no int, msg_offset bigint, messages bigint"
    merge_inputs = []
    original_merge = documents._merged_by_field
    monkeypatch.setattr(
        documents,
        "_merged_by_field",
        lambda parts: merge_inputs.append(parts) or original_merge(parts),
    )
    merged_df = merge_documents(
        DocumentStore(store).merged.read(), create_local_df(spark, rows, schema)
    )
    assert to_sorted_tuples(merge_inputs[0], "msg_offset") == [(1,), (2,)]
    actual = {
        row.subject: (
            row.doc_json,
            row.messages,
            {field: position.offset for field, position in row.set_by.items()},
        )
        for row in merged_df.collect()
    }
    assert actual == {
        "one": ('{"a":[{"y":null}],"n":null,"z":2.5}', 1, {"a": 0, "n": 0, "z": 0}),
        None: ('{"a":1,"b":2}', 2, {"a": 1, "b": 2}),
    }
