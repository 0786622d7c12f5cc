"""Helpers for comparing Spark results against DuckDB reference results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet source in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation, ordered=False
) -> None:
    """Assert that column names and rows match, allowing for floating-point error in doubles."""
    assert sorted(actual.columns) == sorted(expected.columns)
    # Sort by non-double columns first so that rounding differences cannot misalign rows.
    columns = [
        name
        for name, dtype in sorted(actual.dtypes, key=lambda item: item[1] == "double")
    ]
    actual_rows = list(
        zip(*actual.toArrow().select(columns).to_pydict().values(), strict=True)
    )
    expected_rows = expected.select(*[f'"{name}"' for name in columns]).fetchall()
    assert len(actual_rows) == len(expected_rows)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            cells = zip(columns, actual_row, expected_row, strict=True)
            differences = {
                name: pair for name, *pair in cells if not _values_match(*pair)
            }
            assert not differences, f"{differences} in {actual_row[:3]}"


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
