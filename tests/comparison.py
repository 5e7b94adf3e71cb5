"""Compare Spark results with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, folder: str):
    """Run the query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table) -> list[tuple]:
    """Return an Arrow table's rows as sorted tuples, with timestamps in UTC."""
    columns = [map(_to_utc, column.to_pylist()) for column in table.columns]
    return sorted(
        zip(*columns),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(to_sorted_tuples(df.toArrow()))


def _to_utc(value):
    is_naive = isinstance(value, datetime) and value.tzinfo is None
    value = value.replace(tzinfo=timezone.utc) if is_naive else value
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, types and rows match the query result; return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} {_columns(expected)}"
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))
    return actual.num_rows


def _columns(table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]
