"""Helpers to collect rows from Spark, DuckDB and Parquet and compare them ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = rows_of(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(tables_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(tables_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    """Assert equal rows and column order, ignoring row order and floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(expected_row)
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _equal(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> list:
        values = (
            float(f"{v:.9g}") if isinstance(v, float) else v for v in row.values()
        )
        return [(value is not None, value) for value in values]

    return sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=sort_key)


def _equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
