"""Test quality metrics against reference SQL, and host-level filtering on synthetic hosts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tickerloom.llm import queries
from tickerloom.llm.quality import BetaPrior, apply_host_rules, extract_url_host
from tickerloom.runtime import create_local_df


def test_sample_corpus_matches_reference_sql_and_keeps_passing_documents(
    spark, market_dir
):
    expected = run_reference_sql(
        "document_measures", documents=pq.read_table(f"{market_dir}/documents.parquet")
    )
    actual = queries.host_quality(spark, market_dir)
    assert_same_rows(actual.select(*expected.column_names), expected)
    assert set(to_sorted_tuples(actual, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_edge_case_rows_and_boundary_values(spark):
    repeated_phrase = "a b c d e f g h i"
    boundary_texts = [
        generate_text(5, 19),
        generate_text(5, 20),
        f"{repeated_phrase} {generate_text(6, 42)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(6, 41)} {repeated_phrase}",
    ]
    rows = [
        *edge_case_rows(),
        *enumerate([*boundary_texts, "# <b>\n \n \n# <b>\n# <b>\r\n# <b>"], 60),
    ]
    docs = documents(spark, rows).withColumn("source", lit(None).cast("string"))
    actual = apply_host_rules(docs)
    expected = run_reference_sql(
        "document_measures", documents=docs.toArrow().select([0, 1])
    )
    assert_same_rows(actual.select(*expected.column_names), expected)
    assert to_sorted_tuples(actual.filter("doc_id >= 60 AND kept"), "doc_id") == [
        (61,),
        (62,),
    ]


def test_rejected_host_drops_all_its_documents_but_single_failure_does_not_reject_host(
    spark,
):
    counts_by_host = {
        "spam": (90, 10),
        "tiny": (1, 0),
        **{f"good{i}": (2, 38) for i in range(12)},
    }
    rows = [
        (
            i,
            "" if i < failed else generate_text(i, 30),
            f"https://WWW.{host}.example/{i}",
        )
        for host, (failed, passed) in counts_by_host.items()
        for i in range(failed + passed)
    ]
    docs = create_local_df(
        spark,
        [*rows, (0, generate_text(0, 30), "no address")],
        "doc_id long, text string, url string",
    )
    actual = apply_host_rules(docs, extract_url_host("url"))
    assert set(to_sorted_tuples(actual.filter("host_rejected"), "host", "kept")) == {
        ("spam.example", False)
    }
    assert actual.filter("kept").count() == 12 * 38 + 1
    assert 0.2 < actual.filter("host = 'tiny.example'").first().host_failure_rate < 0.5


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    host_sizes = rng.integers(1, 200, 5000)
    counts = zip(rng.binomial(host_sizes, rng.beta(3, 17, len(host_sizes))), host_sizes)
    prior = BetaPrior.fit(
        create_local_df(spark, counts, "host_failures long, host_documents long")
    )
    assert prior == pytest.approx((0.15, 20), rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(documents(spark, []), "row").collect() == []
