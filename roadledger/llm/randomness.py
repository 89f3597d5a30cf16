"""Distinguish random strings from natural language with statistical tests in column expressions.

Each test gives a score that is standard normal for a random string and grows with the square root
of the length for words and identifiers. A token is flagged when its scores are too *small* for
natural language of the same length, so passing the tests is only weak evidence for a short token.
"""

import string
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    cbrt,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    position,
    replace,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from roadledger.llm.arrays import array_sum, let

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# Single-case encodings, smallest alphabet first. A digit is required, or any word would match.
SINGLE_CASE_ENCODINGS = [
    ("hex", _DIGITS + "abcdef"),
    ("hex", _DIGITS + "ABCDEF"),
    ("base32", "234567" + _UPPER),
    ("base32", "234567" + _LOWER),
    ("base36", _DIGITS + _UPPER),
    ("base36", _DIGITS + _LOWER),
]
MIXED_CASE_ENCODINGS = [
    ("base62", _DIGITS + _UPPER + _LOWER),
    ("base64", "+/" + _DIGITS + _UPPER + _LOWER),
    ("base64url", "-" + _DIGITS + _UPPER + "_" + _LOWER),
]
# Minimum contribution of each natural-language character to the sum of squared scores. Camel-case
# identifiers, which look the most random, contribute about 1.
LANGUAGE_DEPARTURE = 0.8
# Right shift that maps an ASCII code to its character class: digit, uppercase or lowercase.
_CLASS_SHIFT = 5


def _build_encoding_struct(name: str, alphabet: str) -> Column:
    """Build an encoding struct with the probabilities that 2 and 3 random symbols share a class."""
    class_sizes = Counter(ord(symbol) >> _CLASS_SHIFT for symbol in alphabet).values()
    p_two, p_three = (
        sum((size / len(alphabet)) ** n for size in class_sizes) for n in (2, 3)
    )
    fields = {
        "name": name,
        "alphabet": alphabet,
        "two_alike": p_two,
        "three_alike": p_three,
    }
    return struct(*[lit(value).alias(field) for field, value in fields.items()])


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding that matches `token`; null if none does or it has no letter."""

    def find_first_match(encodings: list[tuple[str, str]]) -> Column:
        return coalesce(
            *[
                when(
                    token.rlike(rf"^[{alphabet}]++\z"),
                    _build_encoding_struct(name, alphabet),
                )
                for name, alphabet in encodings
            ]
        )

    single_case = when(token.rlike("[0-9]"), find_first_match(SINGLE_CASE_ENCODINGS))
    encoding = coalesce(single_case, find_first_match(MIXED_CASE_ENCODINGS))
    return when(token.rlike("[A-Za-z]"), encoding)


def _sum_adjacent_pairs(values: Column, pair_fn) -> Column:
    def sum_pairs(items: Column) -> Column:
        num_pairs = F.size(items) - 1
        terms = zip_with(
            F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), pair_fn
        )
        return array_sum(terms, lambda value: value)

    return let(values, sum_pairs)


def uniformity_score(token: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared of the symbol counts as a Wilson-Hilferty z-score."""
    length = F.length(token)
    num_symbols = F.length(encoding["alphabet"])
    sum_squares = array_sum(
        array_distinct(split(token, "")),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    chi_squared = sum_squares * num_symbols / length - length
    variance = 2 / (9 * (num_symbols - 1))
    return (cbrt(chi_squared / (num_symbols - 1)) - 1 + variance) / sqrt(variance)


def runs_score(token: Column, encoding: Column) -> Column:
    """Return the z-score of the number of runs of digits, uppercase and lowercase letters."""
    classes = transform(
        split(token, ""), lambda c: shiftright(F.ascii(c), _CLASS_SHIFT)
    )
    transitions = _sum_adjacent_pairs(
        classes, lambda left, right: (left != right).cast("int")
    )
    num_pairs = F.length(token) - 1
    p_two = encoding["two_alike"]
    p_three = encoding["three_alike"]
    variance = num_pairs * p_two * (1 - p_two) + 2 * (num_pairs - 1) * (
        p_three - p_two * p_two
    )
    return (transitions - num_pairs * (1 - p_two)) / sqrt(variance)


def serial_score(token: Column, encoding: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols' alphabet positions."""
    num_symbols = F.length(encoding["alphabet"])
    centred = transform(
        split(token, ""),
        lambda c: position(c, encoding["alphabet"]) - (num_symbols + 1) / 2,
    )
    sum_products = _sum_adjacent_pairs(centred, lambda left, right: left * right)
    return sum_products / (
        (num_symbols * num_symbols - 1) / 12 * sqrt(F.length(token) - 1)
    )


def _normal_cdf(score: Column) -> Column:
    """Approximate the normal CDF to within 0.0002 with a logistic curve (Bowling et al., 2009)."""
    return 1 / (1 + exp(-1.5976 * score - 0.07056 * F.pow(score, 3)))


def language_p_value(token: Column) -> Column:
    """Return the p-value under the null hypothesis that `token` is natural language.

    Natural language repeats symbols and stays within a character class, so the first two tests are
    one-sided. The root of the summed squares is then approximately normal with unit variance.
    The result is null if no encoding matches.
    """

    def compute_p_value(encoding: Column) -> Column:
        scores = [
            greatest(uniformity_score(token, encoding), lit(0.0)),
            least(runs_score(token, encoding), lit(0.0)),
            serial_score(token, encoding),
        ]
        statistic = sqrt(sum(F.pow(score, 2) for score in scores))
        expected = sqrt(LANGUAGE_DEPARTURE * F.length(token) + len(scores) - 1)
        return when(encoding.isNotNull(), let(statistic - expected, _normal_cdf))

    return let(infer_encoding(token), compute_p_value)


def select_significant_tokens(scored_tokens: Column, fdr: float) -> Column:
    """Select a text's significant tokens, limiting the false discovery rate to about `fdr`.

    `scored_tokens` holds structs with `start`, `end` and `p_value`. Uses the Benjamini-Hochberg
    procedure weighted by token length (Genovese, Roeder and Wasserman, 2006), so that a long key
    is still detected among many short words.
    """

    def get_length(token: Column) -> Column:
        return token["end"] - token["start"]

    def select(tokens: Column, total_length: Column) -> Column:
        def get_min_rank(token: Column) -> Column:
            weighted = token["p_value"] * total_length / (get_length(token) * fdr)
            return when(token["p_value"] <= fdr, weighted).otherwise(float("inf"))

        min_ranks = sort_array(transform(tokens, get_min_rank))
        passing = transform(
            min_ranks, lambda rank, index: when(rank <= index + 1, index + 1)
        )
        return let(
            array_max(passing),
            lambda cutoff: F.filter(tokens, lambda t: get_min_rank(t) <= cutoff),
        )

    testable = F.filter(scored_tokens, lambda token: token["p_value"].isNotNull())
    return let(
        testable,
        lambda ts: let(array_sum(ts, get_length), lambda total: select(ts, total)),
    )
