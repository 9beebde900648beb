"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from truthlag.plans import sql
from truthlag.sources.tables import TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(conn.sql(query))


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query with the shared CTEs to load brute-force check input without Spark."""
    return to_pandas(run_sql(data_dir, sql.with_shared_ctes(query)))


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(result), columns=result.schema.names)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC and maps to dicts."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (column.to_pylist(maps_as_pydicts="strict") for column in table.columns)
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def assert_rows_equal(
    result: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    expected = run_sql(data_dir, sql.load_sql(query_name))
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_rows(expected))


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(value) for value in row if not isinstance(value, float | dict | None)
    ]
    approx_key = [
        f"{value:.5e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact_key, approx_key


def _values_equal(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[k], right[k], tolerance) for k in left
        )
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(
            _values_equal(*pair, tolerance) for pair in zip(left, right)
        )
    return type(left) is type(right) and left == right
