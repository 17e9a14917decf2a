"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = ("landing_files", "radio_feed", "rf_feed", "legacy_hourly")

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')")
    return connection


def query_sorted_rows(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in a deterministic order."""
    with connect_duckdb(folder) as connection:
        return sort_rows(connection.sql(sql).fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, rounding floats so floating-point error does not affect order."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                value is not None,
                round(value + 1.234e-7, 5) if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right), f"{left} != {right}"
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{actual_df.dtypes} != {expected_types}"
        assert_same_rows(collect_sorted_rows(actual_df), expected.fetchall())


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
