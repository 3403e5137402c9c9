"""Helpers for comparing a Spark result with the equivalent DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from payledger.sources.schemas import SCHEMAS
from payledger.sql_text import load_sql


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query_name: str, data_dir: Path | str) -> pa.Table:
    return run_statement(load_sql(query_name), data_dir)


def run_statement(statement: str, data_dir: Path | str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(statement))


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: Path | str) -> None:
    assert_same_table(df.toArrow(), run_sql(query_name, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert _normalize_type(actual_item.type) == _normalize_type(
            expected_item.type
        ), actual_item.name
    for actual_item, expected_item in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: (actual_item[name], expected_item[name])
            for name in actual_item
            if not _values_match(actual_item[name], expected_item[name])
        }
        assert not differences, f"{differences} in {actual_item}"
    assert actual.num_rows == expected.num_rows


def _normalize_type(data_type: pa.DataType):
    """Normalize a type to ignore width and precision, which differ between Spark and DuckDB."""
    if pa.types.is_nested(data_type):
        return [
            _normalize_type(data_type.field(index).type)
            for index in range(data_type.num_fields)
        ]
    if pa.types.is_decimal(data_type):
        return f"decimal of {data_type.scale} places" if data_type.scale else "whole"
    return "whole" if pa.types.is_integer(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[dict]:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [str(row[name]) for name in non_float_columns],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
