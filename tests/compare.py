"""Helpers for order-insensitive row comparison and for running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.plans.catalog import with_shared_views
from tallyhouse.sources.recording import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples. The sort key omits floats so rounding can't affect the order."""
    return sorted(
        map(tuple, rows), key=lambda row: repr([v for v in row if type(v) is not float])
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, and sort the rows with ``sort_rows``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that both inputs are equal as multisets of rows, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table of a recording."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against a recording and the shared views, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_views(statement)).fetchall()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``statement`` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
