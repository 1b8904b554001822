"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.model import SCHEMAS, stored_name
from shoptrail.sources.inputs import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(table_path(data_dir, table))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(stored_name(table))
    return connection


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, ignoring order."""
    assert to_row_multiset(df) == Counter(expected)


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(left: float | None, right: float | None) -> bool:
    return left == right or (
        None not in (left, right)
        and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as `sql` run in DuckDB against `data_dir`."""
    actual, expected = df.toArrow(), connect(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], expected.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        if actual[field.name].equals(expected[field.name]):
            continue
        for row_index, pair in enumerate(
            zip(actual[field.name].to_pylist(), expected[field.name].to_pylist())
        ):
            values_match = (
                _is_close(*pair)
                if pa.types.is_floating(field.type)
                else pair[0] == pair[1]
            )
            assert (
                values_match
            ), f"{actual.slice(row_index, 1).to_pylist()} instead of {expected.slice(row_index, 1).to_pylist()}"
