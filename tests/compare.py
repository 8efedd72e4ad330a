"""Helpers for querying a dataset folder with DuckDB and comparing results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from listenhouse.definitions import with_shared_ctes


def run_duckdb_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            conn.read_parquet(file_glob).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def select(folder: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return _to_tuples(run_duckdb_sql(folder, with_shared_ctes(query)))


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return _sort_rows(_to_tuples(frame.toArrow()))


def get_physical_plan(frame: DataFrame) -> str:
    """Return the initial physical plan of a DataFrame."""
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing for rounding error in float sums."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        _sort_rows(_to_tuples(actual)), _sort_rows(_to_tuples(expected))
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (0,) if value is None else (2,) if value != value else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
