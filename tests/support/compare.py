"""Compare Spark results with DuckDB and with plain Python rows."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.schemas import SCHEMAS


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps as timezone-aware datetimes."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            (0,)
            if value is None
            else (1, round(value, 7) if isinstance(value, float) else value)
        )
        for value in row
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that the result has exactly the expected rows, including duplicates."""
    actual, expected = to_tuples(result), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    """Return (name, type) pairs without engine-specific time zones and element names."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0]) for field in schema
    ]


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, query: str) -> None:
    """Assert that the result matches the query's schema, rows and, if specified, row order."""
    actual = _as_arrow(result)
    expected = run_sql(folder, query)
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema), (
        actual.schema,
        expected.schema,
    )
    assert_rows(actual, to_tuples(expected), ordered="\nORDER BY" in query)
