"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from servewatch.schemas import INPUT_TABLES


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference query for a built-in job, or None if it has no SQL equivalent."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as sorted tuples, normalizing timestamps to naive UTC and maps to sorted lists of pairs."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(
            *(column.to_pylist(maps_as_pydicts="strict") for column in table.columns)
        )
    return sorted((tuple(map(_plain, row)) for row in table), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for left, right in zip_longest(actual, expected):
        assert _is_close(
            left, right, tolerance
        ), f"got {left}, expected {right} ({len(actual)} and {len(expected)} rows)"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, tolerance: float = 1e-7
) -> None:
    """Assert that the result has the same column names, integer types and rows as the query output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert expected.num_rows, "the comparison would prove nothing"
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(actual_field.type) or pa.types.is_integer(
            expected_field.type
        ):
            assert actual_field.type == expected_field.type, actual_field.name
    assert_same_rows(actual, expected, tolerance)


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if isinstance(value, dict):
        return sorted((key, _plain(entry)) for key, entry in value.items())
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point error rarely affects the order."""
    exact = [
        repr(value) for value in row if value is not None and not _has_floats(value)
    ]
    inexact = [value for value in row if value is None or _has_floats(value)]
    return exact, [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in inexact
    ]


def _has_floats(value) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list | tuple)
        and any(map(_has_floats, value))
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
