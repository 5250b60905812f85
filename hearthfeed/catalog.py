"""Discover the built-in queries: the public functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "ingest",
    "retention",
    "dashboard",
    "streaming",
    "audit",
    "history",
    "market",
    "matching",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a session and a directory of landed tables."""
    modules = (import_module(f"hearthfeed.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Return a query's reference implementation in DuckDB SQL, or None if it has none.

    Reference SQL lives in the `sql` directory next to each query and is not written to scale. Tests compare the two results.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text() if sql_path.is_file() else None
