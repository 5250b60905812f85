"""Read tables without Spark, and compare results row by row."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthfeed.schema.tables import Table


def read_landed_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Mapping], in_order: bool = False
) -> None:
    """Assert that rows match on the columns of `actual`, comparing floats to nine significant digits."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    actual_rows, expected_rows = (
        [[_normalize_value(row[name]) for name in table.column_names] for row in rows]
        for rows in (table.to_pylist(), expected)
    )
    if not in_order:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, got, want)
        ), f"{table.column_names}\n  got {got}\n want {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: list) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return type(got) is type(want) and got == want
