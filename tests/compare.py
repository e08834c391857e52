"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tonearm.queries.definitions import expand_references
from tonearm.schemas import EVENT_KINDS


def run_sql(data_dir: str | Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over `data_dir` and any extra tables, expanding definition references."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in (name for kind in EVENT_KINDS for name in (kind.table, kind.topic)):
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(expand_references(sql)).to_arrow_table()


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Convert timestamps to epoch microseconds so that comparisons ignore time zones."""
    columns = [
        (
            column.cast(pa.int64()).cast(pa.duration("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(row: tuple) -> list:
    def value_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value)

    return [value_key(value) for value in row]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        _normalize_timestamps(
            table.toArrow() if isinstance(table, DataFrame) else table
        )
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
