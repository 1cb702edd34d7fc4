"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from meterloom.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    arrow_table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def get_query_plan(df: DataFrame) -> str:
    """Return the physical plan, as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(df.value)))]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact-valued columns first so floating-point errors cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=2e-9, abs_tol=1e-8)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name + '.parquet')}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)
