"""Order-insensitive result comparison. Only floats are compared with a tolerance."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb

from tillwright.equivalent_sql import get_equivalent_sql
from tillwright.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples have the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_expected_sql_rows(query, data_dir: str) -> list[tuple]:
    """Run a query's equivalent SQL in DuckDB and return the rows."""
    return _run_sql(query, data_dir)[1]


def assert_matches_sql(spark, query, data_dir: str) -> None:
    """Assert that a query returns the same column names, types and rows as its equivalent SQL."""
    result_df, (expected_dtypes, expected_rows) = query(spark, data_dir), _run_sql(
        query, data_dir
    )
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)


def _run_sql(query, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        result = connection.sql(get_equivalent_sql(query))
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal | None)
    ]
    rounded_values = [
        round(float(value), 6) for value in row if isinstance(value, float | Decimal)
    ]
    return exact_values, [value is None for value in row], rounded_values


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
