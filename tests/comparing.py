"""Helpers for comparing Spark results with each other and with the library's SQL statements run on DuckDB."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.sources.schemas import INPUT_SCHEMAS
from larder.statements import statement


def run_named_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement against the input tables in ``data_dir``."""
    return run_sql(statement(name), data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL on DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert list(actual.schema.names) == list(expected.schema.names)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_is_close, left, right))
    ]
    assert not mismatches[
        :3
    ], f"{len(actual_rows)} rows found, {len(expected_rows)} wanted; first differences: {mismatches[:3]}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    non_float_keys = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_float_values
    ]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and isinstance(one, float) == isinstance(other, float)
