"""Detect and redact credentials by regex and randomness tests, without Python UDFs or shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from roadledger.llm.arrays import let, prefix_scan
from roadledger.llm.corpus import text_or_empty
from roadledger.llm.randomness import select_significant_tokens, language_p_value

# Known secret formats, as (kind, regex, capture group of the secret, minimum secret length).
# The capture group must extend to the end of the match.
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
RANDOM_KIND = "random"
SECRET_KINDS = [*(spec[0] for spec in SECRET_PATTERNS), RANDOM_KIND]
# Candidates for the randomness tests. Shorter tokens are indistinguishable from natural language.
TOKEN_PATTERN = r"(?<![\w+/-])[\w+/-]{16,}+"
# No encoding uses both separator sets, so a token that mixes them (e.g. a path) is tested in parts:
# those with no separators, and those with one set, excluding leading and trailing plain words.
_SEPARATORS, _WORD = ("+/", "_-"), "[a-z]{3,15}"
_TOKEN_PART_PATTERNS = [
    r"[A-Za-z0-9]{16,}+",
    *(
        rf"(?<![A-Za-z0-9])(?!{_WORD}[{seps}])[A-Za-z0-9{seps}]{{16,}}"
        rf"(?![A-Za-z0-9])(?<![{seps}]{_WORD})"
        for seps in _SEPARATORS
    ),
]
FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with `value` and `end` offset in code points."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, v: F.length(gap) + F.length(v))
        )
        # Skip the second regex pass when there are no matches, which is the common case.
        ends = when(size(values) > 0, ends).otherwise(array())
        return zip_with(
            values, ends, lambda v, end: struct(v.alias("value"), end.alias("end"))
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _build_span(kind: str, start: Column, end: Column) -> Column:
    """Build a span struct that sorts by start offset, then by kind in `SECRET_KINDS` order."""
    rank = lit(SECRET_KINDS.index(kind))
    return struct(start.alias("start"), rank.alias("rank"), end.alias("end"))


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int,
    min_length: int,
    whole_matches: bool,
) -> Column:
    def extract_secret(match: Column) -> Column:
        return regexp_extract(match["value"], pattern, group)

    def to_span(match: Column) -> Column:
        span_text = match["value"] if whole_matches else extract_secret(match)
        return _build_span(kind, match["end"] - F.length(span_text), match["end"])

    matches = F.filter(
        _find_matches(text, pattern),
        lambda m: F.length(extract_secret(m)) >= min_length,
    )
    return transform(matches, to_span)


def _split_mixed_token(match: Column) -> Column:
    """Return the match's distinct parts if it mixes separators, else itself. Parts may overlap."""
    token = match["value"]

    def find_parts(start: Column) -> Column:
        parts = array_distinct(
            concat(*[_find_matches(token, pattern) for pattern in _TOKEN_PART_PATTERNS])
        )
        return transform(parts, lambda part: part.withField("end", start + part["end"]))

    has_base64_sep, has_url_sep = (token.rlike(f"[{seps}]") for seps in _SEPARATORS)
    return when(
        has_base64_sep & has_url_sep, let(match["end"] - F.length(token), find_parts)
    ).otherwise(array(match))


def _score_match(match: Column) -> Column:
    return struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        match["end"].alias("end"),
        language_p_value(match["value"]).alias("p_value"),
    )


def _drop_nested_tokens(tokens: Column) -> Column:
    """Drop tokens contained in another token, so that a key and its parts are counted once."""

    def build_sort_key(token: Column) -> Column:
        start, end = token["start"], token["end"]
        return struct(start.alias("start"), (-end).alias("order"), end.alias("end"))

    def keep_outermost(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda t, index: t["end"] > coalesce(get(max_ends, index - 1), lit(0)),
        )

    return let(
        sort_array(transform(tokens, build_sort_key)),
        lambda ts: let(
            prefix_scan(ts["end"], greatest), lambda ends: keep_outermost(ts, ends)
        ),
    )


def _with_kind_name(span: Column) -> Column:
    kind = lit(SECRET_KINDS)[span["rank"]]
    return struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    output: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add an `output` column with the (`kind`, `start`, `end`) spans of the secrets in each text.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start and may overlap.
    Null or empty texts have no spans, and long texts are scanned in full. Rows are processed
    independently, so IDs, ties and duplicates have no effect, and empty input gives empty output.
    An existing `output` column is replaced.

    An assignment's span covers its value, or starts at the keyword if `whole_matches` is set.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false-discovery rate must lie between 0 and 1")
    text, tokens = text_or_empty(), col(output)
    pattern_spans = [
        _find_pattern_spans(text, *spec, whole_matches) for spec in SECRET_PATTERNS
    ]
    random_spans = transform(
        tokens, lambda t: _build_span(RANDOM_KIND, t["start"], t["end"])
    )
    # Build the column in steps, because Spark's analyzer fails on deeply nested lambdas.
    return (
        docs.withColumn(output, _find_matches(text, TOKEN_PATTERN))
        .withColumn(output, flatten(transform(tokens, _split_mixed_token)))
        .withColumn(output, transform(tokens, _score_match))
        .withColumn(output, select_significant_tokens(tokens, false_discovery_rate))
        .withColumn(output, _drop_nested_tokens(tokens))
        .withColumn(
            output,
            transform(
                sort_array(concat(*pattern_spans, random_spans)), _with_kind_name
            ),
        )
    )


def redact_spans(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each span in `text` with `placeholder`, merging overlaps. `spans` must be sorted."""

    def replace_spans(spans: Column, max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(slice_text(prev_end, span["start"]), lit(placeholder))
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(array_max(max_ends), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        # Slice a character array, because each substring call would rescan the text from the start.
        redacted = let(
            prefix_scan(spans["end"], greatest),
            lambda ends: let(
                split(text, ""), lambda chars: replace_spans(spans, ends, chars)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact)


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the secrets in the `text` column with `placeholder`.

    If `docs` contains `length_column`, it is updated for each redacted text. All other texts, nulls
    and columns are left unchanged, regardless of column names.
    """
    # The temporary column name is longer than any existing one, so it cannot collide.
    spans_col = "_" * max(map(len, docs.columns)) + "spans"
    result = find_secrets(docs, false_discovery_rate, output=spans_col)
    result = result.withColumn(
        "text", redact_spans(col("text"), col(spans_col), placeholder)
    )
    if length_column in docs.columns:
        length = when(size(spans_col) > 0, F.length("text")).otherwise(
            col(length_column)
        )
        result = result.withColumn(length_column, length)
    return result.drop(spans_col)
