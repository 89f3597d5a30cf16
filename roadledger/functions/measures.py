"""Aggregate expressions that never return null, and related threshold helpers."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, raise_error, try_sum, when


def total(value: Column | str) -> Column:
    """Sum the values, treating nulls as 0. Returns 0 for empty input."""
    return coalesce(F.sum(value), lit(0))


def fail_on_overflow(count: Column) -> Column:
    """Raise if a count from a `try_` function overflowed to null, regardless of ANSI mode."""
    return coalesce(count, raise_error("a count has overflowed the range of bigint"))


def checked_sum(count: Column | str) -> Column:
    """Sum like `total`, but raise on overflow. The counts must be non-null."""
    return when(F.count("*") > 0, fail_on_overflow(try_sum(count))).otherwise(0)


def any_row(condition: Column | str) -> Column:
    """Check whether the condition is true for at least one row."""
    return coalesce(bool_or(condition), lit(False))


def row_count(name: str = "count") -> Column:
    """Return the row count, aliased as `name`."""
    return F.count("*").alias(name)


def sum_injuries_and_deaths() -> list[Column]:
    """Return the `injuries` and `deaths` aggregates for a group of rows from the units table."""
    return [
        total("tot_injry_cnt").alias("injuries"),
        total("death_cnt").alias("deaths"),
    ]


def min_count_for_share(share: float, total_count: int) -> int:
    """Return `ceil(share * total_count)`, using the exact decimal `share` to avoid float error."""
    return math.ceil(Fraction(str(share)) * total_count)
