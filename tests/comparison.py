"""Helpers for comparing results against DuckDB reference queries on the same tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple[str, str]:
    values = [
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    ]
    non_floats = [value for value in values if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 4) + 0 for value in values if isinstance(value, float)]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: pa.Table, query: str, data_dir) -> None:
    """Assert that `result` has the same columns and rows as the output of `query`."""
    expected = run_sql(query, data_dir)
    assert result.column_names == expected.column_names, expected.column_names
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (result, expected))
    )
