"""Read and write CSV with a header: UTF-8, comma-delimited, doubled quotes, empty field as null."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    posexplode,
    raise_error,
    size,
    substring,
    when,
)
from pyspark.sql.types import StructField, StructType

from roadledger.functions.csv_fields import (
    field_value,
    split_record,
    strip_carriage_return,
)
from roadledger.functions.scalars import may_be_number, strict_int_cast
from roadledger.schemas import TEXT
from roadledger.sources import storage
from roadledger.sources.csv_records import read_records

_ERROR_EXCERPT_LENGTH = 200
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
# Gzip is not splittable, so cap the records per file. This also bounds the rows per read task.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 50_000}

# Column types that `scan_csv` can infer, narrowest first, mapped to the value types each accepts.
_INFERRED_TYPES = {
    "int": {"int"},
    "bigint": {"int", "bigint"},
    "double": {"int", "bigint", "double"},
    "boolean": {"boolean"},
    "date": {"date"},
    "timestamp": {"date", "timestamp"},
}
_TYPE_BITS = {
    dtype: 1 << index for index, dtype in enumerate([*_INFERRED_TYPES, "string"])
}
_FLOAT_PATTERN = r"^[+-]?(?=.*[.eE])([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _quoted_column(name: str) -> Column:
    """Reference a column by its exact header name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _column_names(header: Sequence[str]) -> list[str]:
    """Return the header's column names, appending the index to empty or duplicate names."""
    name_counts = Counter(name.lower() for name in header)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    ]


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, with all columns as strings.

    Parsing follows RFC 4180 at any file size: quoted fields keep all their characters, including
    CR and LF, and blank lines are skipped. Malformed quoting, a wrong field count or a mismatched
    header raises an error that names the file.
    """
    text = strip_carriage_return(col("record"))
    fields = col("fields")
    records, headers = read_records(spark, path)
    header = headers.select("file_id", split_record(text).alias("fields")).first()
    if header is None:
        raise FileNotFoundError(f"no CSV file at {path}")
    if header.fields is None:
        raise ValueError(
            f"{header.file_id}: a quote is stray or never closed in the header"
        )

    def normalize(names: Column) -> Column:
        return lower(array_join(names, '","'))

    reason = (
        when(fields.isNull(), "a quote is stray or never closed")
        .when(col("is_first"), "the header differs")
        .otherwise(f"a record does not have {len(header.fields)} fields")
    )
    # A single error expression keeps the generated code small enough for the JVM to compile.
    message = concat_ws(
        ": ", "file_id", reason, substring("record", 1, _ERROR_EXCERPT_LENGTH)
    )
    is_data = (
        when(~col("is_first") & (size(fields) == len(header.fields)), True)
        .when(
            col("is_first") & (normalize(fields) == normalize(lit(header.fields))),
            False,
        )
        .otherwise(raise_error(message))
    )
    names = _column_names([name.replace('""', '"') for name in header.fields])
    values = [
        field_value(get(fields, index)).alias(name) for index, name in enumerate(names)
    ]
    # The generator stops Spark from re-parsing each record for validation and for every column.
    parsed_fields = explode(array(split_record(text))).alias("fields")
    non_blank_records = records.filter(col("is_first") | (text != ""))
    return non_blank_records.select("*", parsed_fields).filter(is_data).select(values)


def read_csv_file(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read a `write_csv_file` report as strings in a single task, preserving row order."""
    reader = spark.read.options(**_DIALECT, multiLine=True, enforceSchema=False)
    return reader.schema(StructType([StructField(name, TEXT) for name in header])).csv(
        path
    )


def _cast_or_fail(text: Column, field: StructField, path: str) -> Column:
    if field.dataType == TEXT:
        return text
    error_prefix = (
        f"{path}: column {field.name} is {field.dataType.simpleString()} but holds "
    )
    cast_error = raise_error(concat(lit(error_prefix), text))
    return coalesce(text.try_cast(field.dataType), when(text.isNotNull(), cast_error))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in `schema`, matching header names case-insensitively in any order.

    A missing column raises immediately. A value that cannot be cast fails when it is evaluated.
    """
    raw_df = read_text_columns(spark, path)
    header = {name.lower(): name for name in raw_df.columns}
    missing = [name for name in schema.names if name.lower() not in header]
    if missing:
        raise ValueError(
            f"{path}: the header must name once each of: {', '.join(missing)}"
        )
    return raw_df.select(
        [
            _cast_or_fail(
                _quoted_column(header[field.name.lower()]), field, path
            ).alias(field.name)
            for field in schema
        ]
    )


def _infer_type_bit(text: Column) -> Column:
    def matches_type(pattern: str, dtype: str) -> Column:
        return text.rlike(pattern) & text.try_cast(dtype).isNotNull()

    # Range-check the bigint instead of casting to int: each failed cast costs an exception.
    bigint_value = strict_int_cast(text, "bigint")
    return (
        when(text.isNull(), 0)
        .when(
            text.isin("true", "false", "True", "False", "TRUE", "FALSE"),
            _TYPE_BITS["boolean"],
        )
        .when(~may_be_number(text), _TYPE_BITS["string"])
        .when(bigint_value.between(-(2**31), 2**31 - 1), _TYPE_BITS["int"])
        .when(bigint_value.isNotNull(), _TYPE_BITS["bigint"])
        .when(matches_type(_FLOAT_PATTERN, "double"), _TYPE_BITS["double"])
        .when(matches_type(_DATE_PATTERN + r"\z", "date"), _TYPE_BITS["date"])
        .when(
            matches_type(_DATE_PATTERN + "[T ][0-9]", "timestamp"),
            _TYPE_BITS["timestamp"],
        )
        .otherwise(_TYPE_BITS["string"])
    )


def _narrowest_type(type_mask: int) -> str:
    seen = {dtype for dtype, bit in _TYPE_BITS.items() if bit & type_mask}
    candidates = (
        name for name, accepted in _INFERRED_TYPES.items() if seen and seen <= accepted
    )
    return next(candidates, "string")


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV, taking column names from its header and inferring types from all its values.

    Types are inferred in a single aggregation. Spark's `inferSchema` is avoided because it is
    lossy: it parses codes such as `1D` and non-ASCII digits as numbers.
    """
    raw_df = read_text_columns(spark, path)
    cells = raw_df.select(
        posexplode(array(*map(_quoted_column, raw_df.columns))).alias("place", "text")
    )
    type_masks = dict(
        cells.groupBy("place").agg(bit_or(_infer_type_bit(col("text")))).collect()
    )
    return raw_df.select(
        [
            _quoted_column(name)
            .cast(_narrowest_type(type_masks.get(index, 0)))
            .alias(name)
            for index, name in enumerate(raw_df.columns)
        ]
    )


def write_csv(
    df: DataFrame,
    path: str,
    header: Sequence[str] | None = None,
    compressed: bool = False,
) -> None:
    """Write `df` in parallel to a folder of CSV files, replacing any previous export.

    Strings are not trimmed or modified. The header defaults to the uppercased column names.
    With `compressed`, the output is `.csv.gz`, which this module's readers handle transparently.
    """
    options = _WRITE_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    renamed_df = df.toDF(*(header or [name.upper() for name in df.columns]))
    with storage.replacement_folder(df.sparkSession, path) as staging_path:
        renamed_df.write.options(**options).csv(staging_path)


def write_csv_file(
    df: DataFrame,
    folder: str,
    order: Sequence[Column],
    header: Sequence[str] | None = None,
) -> str:
    """Write a small result to `folder` as a single sorted CSV file and return its path."""
    write_csv(df.repartition(1).sortWithinPartitions(*order), folder, header)
    (name,) = storage.glob_paths(df.sparkSession, folder, "part-*")
    return f"{folder}/{name}"
