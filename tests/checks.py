"""Helpers for running reference queries and comparing results."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.queries import with_sql_terms
from tallyhouse.schemas import INPUT_TABLES


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order as tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(folder: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared SQL definitions and return its rows."""
    return collect_tuples(run_sql(folder, with_sql_terms(query)))


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets of rows, within floating-point tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    if len(actual) == len(expected) and all(map(_rows_equal, actual, expected)):
        return
    actual_counts, expected_counts = (
        Counter(map(_sort_key, rows)) for rows in (actual, expected)
    )
    raise AssertionError(
        f"{len(actual)} rows against {len(expected)} expected\n"
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value.timestamp() if hasattr(value, "timestamp") else value
        for value in row
        if not isinstance(value, float)
    ]
    return repr(exact_values), repr(
        [value for value in row if isinstance(value, float)]
    )


def _rows_equal(left: tuple, right: tuple) -> bool:
    return left == right or (
        len(left) == len(right) and all(map(_values_equal, left, right))
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return repr(left) == repr(right) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-12
        )
    return left == right
