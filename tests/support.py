"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom import equivalent_sql
from tickerloom.sources.schemas import SCHEMAS

NOON = datetime(2024, 6, 20, 12, tzinfo=UTC)
FIRST_DAY = date(2024, 1, 1)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(folder, scale)


def day(number: int) -> date:
    return FIRST_DAY + timedelta(number)


def append_input_file(
    folder: Path, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to an input table. Columns missing from a row are written as null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partially written file.
    temp_path = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(rows, temp_path)
    temp_path.rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*'))):04d}.parquet"
    )


def create_input_tables(folder: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Create all input tables in `folder` and return its path. Tables that are not passed in are empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def make_bar_rows(
    ticker: str, closes: Iterable[float], volumes: Iterable[int | None] | None = None
) -> list[dict]:
    """Build daily_bars rows for consecutive days. Use `add_sequential_ids` to assign their IDs."""
    closes = list(closes)
    volumes = (
        list(volumes)
        if volumes is not None
        else [1000 + 37 * (i * i % 11) for i in range(len(closes))]
    )
    return [
        dict(
            ticker=ticker,
            trade_date=day(i),
            open_price=c,
            high_price=c,
            low_price=c,
            close_price=c,
            volume=v,
        )
        | {"stored_at": NOON}
        for i, (c, v) in enumerate(zip(closes, volumes, strict=True))
    ]


def add_sequential_ids(column: str, rows: Iterable[Mapping]) -> list[dict]:
    return [{column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def random_walk(length: int, seed: int, start: float = 100.0) -> list[float]:
    return (
        start * np.exp(np.cumsum(np.random.default_rng(seed).normal(0, 0.015, length)))
    ).tolist()


def to_json_text(value: object) -> str | None:
    """Serialize a value to JSON, passing strings and None through unchanged."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def run_sql(data_dir: str, query: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = f"{data_dir}/{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    return run_sql(data_dir, equivalent_sql.get_query(name))


def to_sorted_pandas(rows: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.to_pandas().sort_values(list(sort_columns), ignore_index=True)


def to_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as deterministically sorted tuples with UTC timestamps, optionally selecting only `columns`."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    table = table.select(list(columns)) if columns else table
    indices_floats_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )

    def sort_key(row: tuple) -> list:
        return [
            (
                row[i] is not None,
                repr(row[i]) if isinstance(row[i], list | dict) else row[i],
            )
            for i in indices_floats_last
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    if isinstance(actual, list | tuple) and isinstance(wanted, list | tuple):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    return actual == wanted


def assert_same_rows(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual, wanted = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, wanted)
    )
    assert (
        actual.column_names == wanted.column_names
    ), f"{actual.column_names} != {wanted.column_names}"
    assert len(actual) == len(wanted), f"{len(actual)} rows, not {len(wanted)}"
    for actual_row, wanted_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(wanted), strict=True
    ):
        assert _values_match(actual_row, wanted_row), f"{actual_row} != {wanted_row}"
