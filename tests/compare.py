"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BLOB": "binary",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _normalize_value(value: object) -> object:
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_rows, expected_rows = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (
            actual.collect() if isinstance(actual, DataFrame) else actual,
            expected,
        )
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame,
    sql: str,
    data_dir: str | Path,
    ignore_columns: Sequence[str] = (),
) -> None:
    """Assert that the result matches the SQL's column names, order, types and rows, excluding ``ignore_columns``."""
    actual = result.select(
        *(name for name in result.columns if name not in ignore_columns)
    )
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.dtypes == list(
            zip(
                expected.columns, (_SPARK_TYPES[str(dtype)] for dtype in expected.types)
            )
        )
        assert_rows_equal(actual, expected.fetchall())
