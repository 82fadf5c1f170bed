"""Helpers for comparing a Spark result with a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall time"
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the sorted rows, with timezone-aware timestamps cast to integers.

    Float columns go last so that rounding differences cannot change the row order.
    """
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    cast_types = {"instant": pa.int64(), "list of instant": pa.list_(pa.int64())}
    values = [
        column.cast(
            cast_types.get(_normalize_type(column.type), column.type)
        ).to_pylist()
        for column in columns
    ]
    return sorted(
        zip(*values, strict=True),
        key=lambda row: [(value is None, value) for value in row],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the query result, ignoring row order, and return the row count."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    return len(actual)
