"""Helpers for comparing a job's result with the DuckDB reference query stored next to its module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def create_duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column without nulls contains no NaN.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point rounding differences cannot change the row order."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_matches_sql(result: pa.Table, job: Callable, tables_dir: str) -> None:
    expected = (
        create_duckdb_connection(tables_dir)
        .sql(get_sql_path(job).read_text(encoding="utf-8"))
        .to_arrow_table()
    )
    assert_tables_equal(result, expected)
