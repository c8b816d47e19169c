"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.9g}" for value in row if isinstance(value, float)
        ]

    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"list of {type_name(kind.value_type)}"
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)


def assert_matches(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert list(map(type_name, actual.schema.types)) == list(
        map(type_name, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
