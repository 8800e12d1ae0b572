"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tellerwatch import schemas
from tellerwatch.plans.expected import load_expected_sql, with_shared_tables

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared derived tables, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_tables(query)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to naive UTC."""
    return _sort_rows(tuple(map(_normalize_value, row)) for row in df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Doubles use a tolerance, as summation order varies."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job: Callable, data_dir: str) -> int:
    """Assert that the schema and rows match the job's reference SQL, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_expected_sql(job))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        expected_rows = expected.fetchall()
    assert_same_rows(collect_sorted_rows(result_df), expected_rows)
    return len(expected_rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_doubles = [
            (0,) if value is None else (1, value)
            for value in row
            if not _is_double(value)
        ]
        doubles = [
            (1, 0) if math.isnan(value) else (0, value)
            for value in filter(_is_double, row)
        ]
        return [_is_double(value) for value in row], non_doubles, doubles

    return sorted(rows, key=sort_key)


def _is_double(value: object) -> bool:
    return isinstance(value, float)


def _is_close(left: object, right: object) -> bool:
    if _is_double(left) and _is_double(right):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
