"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each data file under a directory."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} is not {_get_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected_table)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, getattr(f.type, "value_type", f.type), f.type.id) for f in table.schema
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by non-float columns first so that rounding differences don't change the row order.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return _sort_rows(zip(*(table[field.name].to_pylist() for field in fields)))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return (0, 0) if value is None else (2, 0) if value != value else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-18) or (a != a and b != b)
    return a == b
