"""Helpers for comparing results, ignoring row order and tolerating floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sheetmill.sources.tables import SCHEMAS


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each standard table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result into a list of plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_values_equal, left, right))
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}: {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[:3]}"


def _check_and_drop_display_columns(table: pa.Table) -> pa.Table:
    """Validate formatted columns against their row's totals, then drop them, since half a cent may round either way."""
    display_columns = {"hours_text": "total_hours", "fees_text": "total_fees"}
    for text_col, amount_col in display_columns.items():
        if text_col in table.column_names:
            for formatted, value in zip(
                table[text_col].to_pylist(), table[amount_col].to_pylist()
            ):
                assert formatted in (
                    f"{value - 1e-6:,.2f}",
                    f"{value:,.2f}",
                    f"{value + 1e-6:,.2f}",
                )
            table = table.drop_columns([text_col])
    return table


def assert_matches_sql(
    result: DataFrame, statement: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that `result` has the same schema and rows as the SQL statement returns in DuckDB."""
    expected = connection.sql(statement).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(
        _check_and_drop_display_columns(result.toArrow()),
        _check_and_drop_display_columns(expected),
    )
