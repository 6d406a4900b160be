"""Helpers for comparing Spark DataFrames with DuckDB results and expected rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in order, converting timestamps to naive UTC regardless of the local time zone."""

    def normalize_value(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(normalize_value(value) for value in row) for row in df.collect()]


def assert_rows(df: DataFrame, expected: list[tuple], ordered: bool = False) -> None:
    """Assert that the DataFrame contains exactly the expected rows, comparing floats with a tolerance."""
    actual = collect_rows(df)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query on the dataset."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types))
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_rows(df, result.fetchall(), ordered)


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (value is None, value if isinstance(value, float) else 0.0) for value in row
    ]
