"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def read_part_file_lines(directory: str) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def _to_naive_utc(value):
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if _is_timezone_aware(value)
        else value
    )


def _is_timezone_aware(value) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps converted to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list)
    ]
    return repr(exact_values), repr(
        [f"{value:.6e}" for value in row if isinstance(value, float)]
    )


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples of `columns` (default: all), sorted ascending with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in records(table)]
    return sorted(rows, key=lambda row: [_value_sort_key(value) for value in row])


def _value_sort_key(value) -> tuple:
    return value is not None, repr(value) if isinstance(value, list | dict) else value


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames, Arrow tables or tuple lists have the same rows, in any order."""
    actual, expected = (
        sorted(
            side if isinstance(side, list) else to_sorted_rows(side), key=_row_sort_key
        )
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, wanted {expected_row}"


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_type_name(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same schema (column names, order and types) and rows."""
    actual_table = actual.toArrow()
    actual_columns, expected_columns = (
        [(field.name, _type_name(field.type)) for field in side.schema]
        for side in (actual_table, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"found {actual_columns}, wanted {expected_columns}"
    assert_same_rows(actual_table, expected)
