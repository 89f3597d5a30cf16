"""Column expressions that process long arrays in near-linear time."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row.

    Spark would otherwise re-evaluate an expression inside a lambda for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute prefix sums of non-negative integers, or running maxima with `F.greatest`.

    Appending to an array copies it, so this uses a stride-doubling scan (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), length(F.bin(size(items))) - 1)
        return aggregate(steps, items, scan_step)

    return let(values, scan)


def array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each array element and sum the results as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))
