"""Helpers for comparing a job's output with its DuckDB reference query."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from amberline.sources.tables import COLUMNS, table_path
from amberline.sql import with_shared_views


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = table_path(data_dir, name)
            files = connection.execute(
                "SELECT file FROM glob(?)", [f"{path}/*.parquet"]
            ).fetchall()
            connection.read_parquet([file for (file,) in files] or path).create_view(
                name
            )
        return pa.table(connection.sql(query))


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    """Query the input tables and shared views, returning a pandas DataFrame for brute-force reference computations."""
    return run_sql(with_shared_views(query), data_dir).to_pandas()


def table_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, with timestamps as naive UTC."""
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order. Floats may differ by ``tolerance``, relative or absolute."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_signatures(actual) == _column_signatures(
        expected
    ), f"{_column_signatures(actual)} is not {_column_signatures(expected)}"
    if not _tables_match(actual, expected):
        assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def _tables_match(actual: pa.Table, expected: pa.Table) -> bool:
    """Compare column-wise as a fast path. The slower row-wise comparison only runs to explain a mismatch."""
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    return actual.select(exact_columns).equals(expected.select(exact_columns)) and all(
        actual[name].is_null().equals(expected[name].is_null())
        and np.allclose(
            actual[name], expected[name], rtol=5e-10, atol=5e-10, equal_nan=True
        )
        for name in float_columns
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _column_signatures(table: pa.Table) -> list[str]:
    return [f"{field.name} {_normalize_type(field.type)}" for field in table.schema]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]
