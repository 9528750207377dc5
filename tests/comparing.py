"""Helpers for comparing a job's result with a DuckDB reference query over the same tables."""

import math
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from faultboard.sources.schemas import ALL_TABLES


def parametrize_jobs(statements: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each ``job`` and its reference SQL ``statement``."""
    test_ids = [job.__name__ for job in statements]
    return pytest.mark.parametrize(
        "job, statement", list(statements.items()), ids=test_ids
    )


def run_query(tables: str, statement: str) -> pa.Table:
    """Run a DuckDB query with each table in the ``tables`` folder registered as a view."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(tables) / f"{table.name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def query_records(tables: str, statement: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    return run_query(tables, statement).to_pylist()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names), schema
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_sort_key
    )


def assert_matches_sql(result: DataFrame, tables: str, statement: str) -> None:
    """Assert that the result matches the query's columns, types and rows, ignoring row order."""
    actual = result.toArrow()
    expected = run_query(tables, statement)
    assert len(expected), "the statement gives no rows, so a match would show nothing"
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple((0,) if value is None else (1, value) for value in row)


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
