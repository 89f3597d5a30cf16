"""Strict parsing of a single RFC 4180 record.

`from_csv` requires one schema for all rows and silently repairs malformed quoting. Each delivered
file has its own schema, and malformed lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

# The quantifiers are possessive so that matching never backtracks or recurses in a long field.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
# Both patterns expect a comma after every field, including the last.
_RECORD_PATTERN = rf'^(?:"{_QUOTED_TEXT}",|{_UNQUOTED_TEXT},)*+\z'
_NEXT_FIELD_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'


def split_record(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes; null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(_RECORD_PATTERN),
        regexp_extract_all(terminated, lit(_NEXT_FIELD_PATTERN), 1),
    )


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_record`; null if the field is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether the line leaves a quoted field open or closes one from an earlier line."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
