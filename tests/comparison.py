"""Helpers for comparing Spark results with each other and with reference SQL run in DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstock.definitions import load_sql_definition


def connect_duckdb(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per table in the warehouse directory."""
    connection = duckdb.connect()
    for table_path in Path(warehouse_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def run_reference_sql(name: str, warehouse_dir: str) -> pa.Table:
    with connect_duckdb(warehouse_dir) as connection:
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, optionally projected onto ``columns``."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def _sorted_row_counts(table: pa.Table) -> list[tuple]:
    """Return distinct rows with their counts, in an order robust to floating-point error."""
    row_counts = table.group_by(table.column_names).aggregate([([], "count_all")])
    is_float = [pa.types.is_floating(field.type) for field in row_counts.schema]
    exact_columns_first = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            (
                ()
                if row[i] is None
                else (float(f"{row[i]:.9g}") if is_float[i] else row[i],)
            )
            for i in exact_columns_first
        ]

    return sorted(
        zip(*(column.to_pylist() for column in row_counts.columns)), key=sort_key
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    for row, expected_row in zip(
        _sorted_row_counts(actual_table), _sorted_row_counts(expected_table)
    ):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert actual_table.num_rows == expected_table.num_rows


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, name: str, warehouse_dir: str
) -> None:
    assert_same_rows(actual, run_reference_sql(name, warehouse_dir))
