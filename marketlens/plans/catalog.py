"""Discover named queries and their equivalent DuckDB SQL, where available."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

TOPICS = ("prices", "signals", "forecasts", "filings", "posts", "studies", "streams")

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"marketlens.plans.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for topic in TOPICS
        for file in resources.files(f"marketlens.plans.{topic}").iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_sql_dependencies(name: str) -> list[str]:
    """Return a SQL file's transitive "-- uses:" dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_sql_dependencies(dep), dep)
        )
    )


def equivalent_sql() -> dict[str, str]:
    """Build a self-contained statement over input table views for each query with a SQL file."""
    sql_by_name, statements = _read_sql_files(), {}
    for name in filter(sql_by_name.__contains__, named_queries()):
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in (*_resolve_sql_dependencies(name), name)
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM {name}"
    return statements
