"""Helpers for comparing results with each other and with their reference SQL definitions."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.definitions import build_sql_definition


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(build_sql_definition(name)))


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    rows = list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    return (value is not None, repr(value) if isinstance(value, list | dict) else value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
