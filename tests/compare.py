"""Helpers for comparing results as multisets of rows and running reference SQL in DuckDB."""

from __future__ import annotations

import math
from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from waybill.crosscheck import build_duckdb_sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        spark_types = [_SPARK_TYPES[str(dtype)] for dtype in result.types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def run_named_sql(name: str, data_dir: str) -> list[tuple]:
    """Run a named query in DuckDB and return its rows as named tuples."""
    schema, rows = run_sql(build_duckdb_sql(name), data_dir)
    return list(map(namedtuple("Row", [column for column, _ in schema])._make, rows))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    schema, rows = run_sql(sql, data_dir)
    assert actual.dtypes == schema
    assert_same_rows(actual, rows)
