"""Assertions that compare a DataFrame with expected rows or with DuckDB results over the same tables."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spendloom.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@cache
def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the tables into an in-memory DuckDB connection. Views would mishandle NaN, which Parquet statistics omit."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(tables_dir, name))
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, [value is None for value in row], float_keys


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def collect_sorted(rows: DataFrame | Iterable) -> list[tuple]:
    """Collect the rows into a sorted list of tuples."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats get a tolerance for summation order."""
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}\nexpected {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    actual: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> int:
    """Assert that the column names, types and rows match the SQL result, and return the row count."""
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert_same_rows(actual, expected_rows)
    return len(expected_rows)
