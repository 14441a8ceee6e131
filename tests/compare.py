"""Helpers for comparing Spark results with rows from DuckDB or plain Python."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO

import duckdb
from pyspark.sql import DataFrame

from auditsift.definitions import build_definition_sql
from auditsift.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def query_sql_definition(
    data_dir: str, name: str, statement: str = "SELECT * FROM defined"
) -> list[tuple]:
    """Run ``statement`` against a SQL definition, exposed as the CTE ``defined``, and return the rows."""
    return (
        connect(data_dir)
        .sql(f"WITH defined AS ({build_definition_sql(name)}) {statement}")
        .fetchall()
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, converting timestamps to naive UTC regardless of the system time zone."""

    def to_naive_utc(value: object) -> object:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return list(
        zip(*[map(to_naive_utc, column.to_pylist()) for column in df.toArrow().columns])
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""

    def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
        return sorted(
            rows,
            key=lambda row: repr(
                [f"{v:.6g}" if isinstance(v, float) else v for v in row]
            ),
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``df`` is collected, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
