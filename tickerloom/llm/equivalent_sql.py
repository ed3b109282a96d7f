"""Reference DuckDB queries that the tests compare corpus jobs against. They read views named after the input tables."""

from __future__ import annotations

from importlib import resources


def get_query(name: str) -> str:
    """Load the query from `sql/<name>.sql`."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
