"""Row-level expressions that derive numbers, dates and lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    substring,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType

from roadledger import labels
from roadledger.schemas import FACTOR_COLUMNS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MAX_AGE = 119


def add_columns(left: str, right: str) -> Column:
    """Add two count columns as bigint to avoid overflow; null if either is null."""
    return col(left).cast("long") + col(right)


def casualties() -> Column:
    """Return a unit's injuries plus deaths; null if either count is null."""
    return add_columns("tot_injry_cnt", "death_cnt")


def may_be_number(text: Column) -> Column:
    """Prefilter to skip the regex for most words: digits, signs and whitespace sort below ':'."""
    return text < ":"


def strict_int_cast(text: Column, data_type: DataType | str = "int") -> Column:
    """Cast optionally signed ASCII digits to `data_type`; null if malformed or out of range."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(data_type))


def lenient_int_cast(text: Column) -> Column:
    """Cast to a 32-bit integer, ignoring surrounding whitespace; null if invalid. Never raises."""
    # A failed cast throws an expensive exception internally, so exclude long serial numbers first.
    is_candidate = may_be_number(text) & text.rlike(r"^\s*[+-]?0*[0-9]{1,10}\s*\z")
    return when(is_candidate, text.try_cast("int"))


def floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide `value` by `divisor`. The result is exact for every bigint."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def micros_between(start: str, end: str) -> Column:
    """Return elapsed microseconds. Unlike timestamp subtraction, ignores the session time zone."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def damage_level(column: str) -> Column:
    """Parse a damage label into a numeric level from 0; null for labels outside the scale."""
    label = col(column)
    digit = F.ascii(substring(label, len(labels.DAMAGED) + 1, 1)) - ord("0")
    has_level = label.startswith(labels.DAMAGED) & digit.between(0, 9)
    return when(has_level, digit).when(label == labels.NO_DAMAGE, 0)


def age_band() -> Column:
    """Round a person's age down to the decade; null if malformed or out of range."""
    age = when(col("prsn_age").rlike(r"^[0-9]{1,3}\z"), col("prsn_age").try_cast("int"))
    return when(age <= MAX_AGE, age - age % 10)


def contributing_factors() -> list[Column]:
    """Return a unit's three contributing factor columns, with placeholders replaced by null."""
    return [
        when(~col(column).isin(*labels.FACTOR_PLACEHOLDERS), col(column))
        for column in FACTOR_COLUMNS
    ]
