"""Test the corpus pipeline end to end on injected cases. The toxic texts are synthetic."""

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_tuples
from tickerloom.llm.queries import PACKING_TOKENIZER
from tickerloom.llm.workspace import Workspace, materialize

CLEAN_DOCS = {100 + i: generate_text(100 + i, 60) for i in range(120)}
TOXIC_DOCS = {
    300 + i: f"{generate_text(300 + i, 30)} idiot {generate_text(400 + i, 9)} idiot"
    for i in range(40)
}
BENCHMARK_ITEM = generate_text(999, 30)
INJECTED_DOCS = {
    500: f"{generate_text(500, 30)} 1d10t {generate_text(501, 9)} i.d.i.o.t",
    501: CLEAN_DOCS[100],
    502: f"Own start:{CLEAN_DOCS[101]}:own end",
    503: f"{generate_text(503, 40)} {BENCHMARK_ITEM}",
    # The only earlier occurrence is in a toxic document, which is dropped before substring deduplication runs.
    504: generate_text(300, 30),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": list(map(len, texts.values())),
        },
        "labels": {
            "doc_id": [*CLEAN_DOCS, *TOXIC_DOCS],
            "toxic": [0] * len(CLEAN_DOCS) + [1] * len(TOXIC_DOCS),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(data_dir / f"{name}.parquet")
    return str(data_dir)


def test_packed_output_reflects_every_stage(spark, corpus_dir):
    expected_docs = CLEAN_DOCS | {502: "Own start::own end", 504: INJECTED_DOCS[504]}
    token_ids = reference_token_ids(PACKING_TOKENIZER, expected_docs.values())
    expected = [
        (doc_id, np.array([*tokens, 0], "<u4").tobytes())
        for doc_id, tokens in zip(expected_docs, token_ids)
    ]
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [[*edge_case_rows(), (None, f"\u00ff {generate_text(5, 40)}")], []],
    ids=["odd", "empty"],
)
def test_stages_preserve_schema_for_edge_case_and_empty_input(spark, corpus_dir, rows):
    docs = input_docs = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    *filter_stages, (_, packing) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
    assert docs.where("NOT n_chars <=> length(text) OR row != 'extra'").isEmpty()
    # Texts without words are duplicates of the null text. The null id is kept because its greatest text is unique.
    assert {row.doc_id for row in packing(spark, docs, corpus_dir).collect()} == {
        doc_id for doc_id, _ in rows
    } - {1, 2}


def test_release_deletes_only_scratch_tables(spark, out_dir):
    persistent = Workspace(spark, out_dir)
    scratch = Workspace(spark)
    for workspace in (persistent, scratch):
        workspace.write("numbers", spark.range(3))
        workspace.release("numbers")
    assert spark.read.parquet(persistent.path("numbers")).count() == 3
    assert scratch.write("numbers", spark.range(1)).count() == 1
