"""Normalisation and tokenisation of free text. Input is never truncated."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)


def clean_text(text: Column | str) -> Column:
    """Uppercase the text, collapse runs of ASCII whitespace to one space, and trim it."""
    return trim(regexp_replace(upper(text), r"\s+", " "))


def extract_words(text: Column | str, min_length: int = 3) -> Column:
    """Extract distinct uppercased words, defined as runs of `min_length` or more Unicode letters."""
    pattern = lit(rf"\p{{L}}{{{min_length},}}+")
    return array_distinct(regexp_extract_all(upper(text), pattern, 0))


def extract_trigrams(text: Column | str) -> Column:
    """Extract character trigrams in order, padding with spaces to capture the text boundaries."""
    padded = concat(lit(" "), text, lit(" "))
    return regexp_extract_all(padded, lit("(?s)(?=(...))."), 1)
