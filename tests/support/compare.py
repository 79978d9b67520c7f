"""Helpers for reading tables without Spark and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from halocline.plain_sql import with_shared_views


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, replacing NaN with None."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [
        {name: None if value != value else value for name, value in row.items()}
        for row in rows
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@cache
def _get_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    return _get_duckdb_connection(data_dir).sql(sql).to_arrow_table()


def query_with_views(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query with access to the shared views from `plain_sql` and return its rows."""
    return query_duckdb(data_dir, with_shared_views(sql)).to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: Iterable[dict],
    columns: list[str] | None = None,
):
    """Assert multiset equality over ``columns`` (default: the DataFrame's columns). Missing columns count as null."""
    if isinstance(actual, DataFrame):
        columns, actual = columns or actual.columns, collect_rows(actual)
    actual_rows, expected_rows = (
        sorted(
            ([_plain(row.get(name)) for name in columns] for row in rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _plain(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _row_sort_key(row: list) -> str:
    """Build a sort key with non-float values first, so that rounding error in a mean cannot change the row order."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(
        (
            exact_values,
            [
                round(value, 5) + 0.0 if isinstance(value, float) else None
                for value in row
            ],
        )
    )


def _close(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else one == other
    )
