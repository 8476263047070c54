"""Reference SQL for each result, written for DuckDB and as documentation.

The statements live in the ``sql`` directory next to the code they describe. They favour readability
over performance, and the tests validate the Spark output against them. A first line of
``-- uses: a, b`` declares dependencies, letting the statement select from results ``a`` and ``b``.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

_PACKAGES = ("plans", "jobs", "streaming")


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = (resources.files("fieldwork") / package / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def _parse_dependencies(statement: str) -> list[str]:
    match = re.match(r"\s*-- uses: (.+)", statement)
    return match[1].split(", ") if match else []


def inline_dependencies(statement: str) -> str:
    """Build a self-contained query by prepending the statement's transitive dependencies as CTEs."""
    dependencies = {}
    pending = _parse_dependencies(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = _parse_dependencies(_load_sql_statements()[name])
        pending += dependencies[name]
    if not dependencies:
        return statement
    ctes = (
        f"{name} AS (\n{_load_sql_statements()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def names() -> set[str]:
    """Return the names of all SQL definitions, including those used only as dependencies."""
    return set(_load_sql_statements())


def get_definition_sql(name: str) -> str:
    """Return the reference query that computes report, job or stream ``name`` from the input tables."""
    return inline_dependencies(_load_sql_statements()[name])
