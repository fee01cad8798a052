"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from chalkline.sources.schemas import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_sql(source: str, sql: str) -> list[tuple]:
    return connect_duckdb(source).sql(sql).fetchall()


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a Counter for order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, df.collect()))


def collect_sorted_column(df: DataFrame, column: str) -> list:
    return sorted(row[column] for row in df.collect())


def assert_matches_sql(result_df: DataFrame, source: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's (1e-9 relative float tolerance)."""
    expected_schema = run_sql(source, f"DESCRIBE {sql}")
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    actual = sorted(map(tuple, result_df.collect()), key=_row_sort_key)
    expected = sorted(run_sql(source, sql), key=_row_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or row == tuple(map(_approx_if_float, expected_row))


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
