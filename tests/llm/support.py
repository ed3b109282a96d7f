"""Test helpers and small corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tickerloom.llm.equivalent_sql import get_query
from tickerloom.llm.tokenizing import resolve_tokenizer_path
from tickerloom.runtime import create_local_df

FAKE_WORD_SYLLABLES = "ba ke ri mo tu len dra sho vi na el or qua zé ü ñi".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "rank",
    "words",
    "start",
    "spans",
    "window",
    "score",
    "fingerprint",
    "count",
    "_salt",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "\u00c9T\u00c9 \u0130stanbul \u212a \u03a3 e\u0301 \u0301x",
    "\u4e2d\u6587\u3000\U0001f600 \u00a0 a\u2028b \x00\x1c\x85",
    "It's  here ,there.\n\n\nNew. line\r\n 'll 3.14 a.b,c...\n",
    "<|endoftext|> inside <|endoftext|>.",
    "x" * 3000,
    "again and " * 400,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of fake words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(FAKE_WORD_SYLLABLES, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (id, text) rows, with extra columns whose names collide with the operators' internal ones."""
    return create_local_df(spark, rows, "doc_id long, text string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, an exact duplicate, an id with two texts, and a null id."""
    duplicates = [
        (50, generate_text(2, 40)),
        (50, generate_text(2, 40)),
        (51, generate_text(3, 40)),
        (51, generate_text(4, 40)),
        (None, generate_text(2, 40)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), (-7, generate_text(1, 30_000)), *duplicates]


def deduplicate_by_id(
    rows: Iterable[tuple[int | None, str | None]],
) -> dict[int | None, str]:
    """Return the lexicographically greatest text for each id, ordered by id with nulls last."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    return {doc_id: text or "" for doc_id, text in sorted_rows}


def read_sample_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns (id and text) of a sample table."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist(), strict=True))


def reference_token_ids(name: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Return the token ids from encoding each full text directly with the `tokenizers` library."""
    encodings = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


def run_reference_sql(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named SQL file in DuckDB against the given tables and return the result."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(get_query(name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
