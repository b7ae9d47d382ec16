"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gpumeter.runtime import run_concurrently


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding errors are unlikely to affect the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    left = _to_arrow_table(actual)
    right = _to_arrow_table(expected)
    assert left.column_names == right.column_names, (
        left.column_names,
        right.column_names,
    )
    assert left.schema.types == right.schema.types, (
        left.schema.types,
        right.schema.types,
    )
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"
    for row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_all_same(
    actual: Mapping[str, DataFrame], expected: Mapping[str, DataFrame | pa.Table]
) -> None:
    """Assert that the keys match and each pair of results passes :func:`assert_same`."""
    assert actual.keys() == expected.keys()
    spark = next(iter(actual.values())).sparkSession
    run_concurrently(
        spark, [partial(assert_same, actual[name], expected[name]) for name in actual]
    )
