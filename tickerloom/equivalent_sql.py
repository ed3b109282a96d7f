"""Reference DuckDB queries that define each job's output with default options. Tests compare the jobs against them.

Each query is stored in `sql/<name>.sql` next to the jobs and reads from views named after the input tables. A query
can select from other queries by declaring them as dependencies in lines like `-- uses: <name>, <name>`.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

SQL_PACKAGES = ("tickerloom.plans", "tickerloom.streaming")


@cache
def _load_sql_files() -> dict[str, str]:
    files = (
        file
        for package in SQL_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def names() -> list[str]:
    """Return the sorted names of all job queries and shared subqueries."""
    return sorted(_load_sql_files())


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of a query's direct and transitive dependencies in topological order."""
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
        )
    )


def inline_dependencies(sql: str) -> str:
    """Return the query with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_query(name: str) -> str:
    """Return the named query with its dependencies inlined."""
    return inline_dependencies(_load_sql_files()[name])
