"""Helpers for comparing Spark results against the SQL specifications."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.plans.specifications import get_specification


def run_sql_spec(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL specification against a directory of input tables."""
    return run_duckdb_query(get_specification(name), data_dir)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_naive_utc(value: object) -> object:
        if isinstance(value, dt.datetime) and value.tzinfo:
            return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value

    exact_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    rows = zip(*[map(to_naive_utc, column.to_pylist()) for column in table.columns])
    return sorted(
        rows,
        key=lambda row: repr([v for v, is_exact in zip(row, exact_mask) if is_exact]),
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
