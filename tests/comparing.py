"""Compare Spark results with each other and with DuckDB, by column names, types and rows."""

import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plantdesk.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignoring: Collection[str] = (),
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual_table, expected_table = (
        _normalize_result(result, ignoring) for result in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"{actual_table.schema.types} != {expected_table.schema.types}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _normalize_result(
    result: DataFrame | pa.Table, ignoring: Collection[str]
) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    compared_columns = (name for name in table.column_names if name not in ignoring)
    return pa.table({name: _to_utc(table[name]) for name in compared_columns})


def _to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
