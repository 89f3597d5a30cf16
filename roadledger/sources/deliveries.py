"""Validate delivered CSV files line by line, each against its own header.

Offices send files with reordered or extra columns, byte-order marks, carriage returns and malformed
lines. Each line after the header is assigned the first matching outcome:

* `blank`: the line is empty.
* `bad_header`: the header is missing or malformed, or omits or duplicates a required column.
* `malformed`: the line has invalid quoting, or its field count differs from the header's.
* `bad_integer`: a non-empty integer field is not a valid integer within its type's range.
* `accepted`.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    forall,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from roadledger.functions.csv_fields import (
    field_value,
    split_record,
    strip_carriage_return,
)
from roadledger.functions.measures import row_count
from roadledger.functions.scalars import strict_int_cast
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join
from roadledger.schemas import FILE_KEY, RECORD_TABLES, TEXT, get_required_fields
from roadledger.session import map_concurrently
from roadledger.sources import storage
from roadledger.sources.tables import TableSource, read_table, replace_table

ACCEPTED = "accepted"


def _required_column_names(tables: Sequence[str]) -> Column:
    names = {
        table: [field.name for field in get_required_fields(table)] for table in tables
    }
    return coalesce(*[when(col("table_name") == t, lit(names[t])) for t in tables])


def _parse_headers(headers: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return each header's `width` (null if invalid) and the `positions` of required columns."""
    text = regexp_replace(
        strip_carriage_return(col("line_text")), "^\N{BYTE ORDER MARK}", ""
    )
    # Column names are ASCII, so avoid `lower`, which takes seconds to load Unicode case tables.
    names = split_record(translate(text, ascii_uppercase, ascii_lowercase))
    positions = transform(
        "needed", lambda name: array_position("names", name).cast("int") - 1
    )
    is_valid_header = forall(
        "needed", lambda name: size(F.filter("names", lambda other: other == name)) == 1
    )
    width = when(is_valid_header, size("names"))
    return (
        headers.select(
            *FILE_KEY,
            names.alias("names"),
            _required_column_names(tables).alias("needed"),
        )
        .select(*FILE_KEY, width.alias("width"), positions.alias("positions"))
        .distinct()
    )


def _field(index: int) -> Column:
    """Return the field for the table column at `index`, regardless of the file's column order."""
    return get("fields", get("positions", index))


def _has_bad_integer(tables: Sequence[str]) -> Column:
    # Most tables have integer columns at the same positions, so share one check per index and type.
    tables_by_index_and_type = defaultdict(list)
    for table in tables:
        for index, field in enumerate(get_required_fields(table)):
            if field.dataType != TEXT:
                tables_by_index_and_type[index, field.dataType].append(table)
    invalid_conditions = [
        col("table_name").isin(*table_names)
        & (_field(index) != "")
        & strict_int_cast(_field(index), dtype).isNull()
        for (index, dtype), table_names in tables_by_index_and_type.items()
    ]
    return reduce(or_, invalid_conditions)


def _prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark cannot inline it into downstream filters."""
    return explode(array(expr))


def validate_lines(
    lines: DataFrame, tables: Sequence[str] = RECORD_TABLES
) -> DataFrame:
    """Return the data lines for `tables` with their parsed fields and validation `outcome`.

    Headers are the lookup side of the join, so the lines of a large file stay distributed across
    tasks and are not shuffled as long as the headers are small enough to broadcast.
    """
    lines = lines.filter(col("table_name").isin(*tables))
    is_header = col("line_nbr") == 1
    headers = checkpoint(_parse_headers(lines.filter(is_header), tables))
    fields = split_record(strip_carriage_return(col("line_text")))
    outcome = (
        when(col("line_text").isin("", "\r"), "blank")
        .when(col("width").isNull(), "bad_header")
        .when(col("fields").isNull() | (size("fields") != col("width")), "malformed")
        .when(_has_bad_integer(tables), "bad_integer")
        .otherwise(ACCEPTED)
    )
    return (
        lookup_join(
            lines.filter(~is_header), headers, FILE_KEY, "left", spread_by=["line_nbr"]
        )
        .withColumn("fields", _prevent_inlining(fields))
        .withColumn("outcome", _prevent_inlining(outcome))
    )


def accepted_rows(validated: DataFrame, table: str) -> DataFrame:
    """Return the accepted lines for `table` as typed rows, with their `file_id` and `line_nbr`."""
    is_accepted = (col("table_name") == table) & (col("outcome") == ACCEPTED)
    texts = transform(
        "positions", lambda position: field_value(get("fields", position))
    )
    values = [
        get("texts", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(get_required_fields(table))
    ]
    return (
        validated.filter(is_accepted)
        .withColumn("texts", texts)
        .select("file_id", "line_nbr", *values)
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine with their rejection `reason`, excluding blank lines."""
    return validated.filter(~col("outcome").isin(ACCEPTED, "blank")).select(
        *FILE_KEY, "line_nbr", col("outcome").alias("reason"), "line_text"
    )


def delivery_audit(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the line count and first line number for each file and validation outcome."""
    return (
        validate_lines(read_table(spark, source, "csv_lines"))
        .groupBy(*FILE_KEY, "outcome")
        .agg(row_count("line_count"), F.min("line_nbr").alias("first_line_nbr"))
    )


def ingest_deliveries(
    spark: SparkSession,
    source: TableSource,
    table: str = "units",
    folder: str | None = None,
) -> DataFrame:
    """Ingest the files delivered for `table` into one typed table and return the stored result.

    Writes `<table>.parquet` and `<table>_quarantine.parquet` to `folder`, which defaults to a
    session-scoped temporary folder.
    """
    folder = folder or storage.create_session_folder(spark, "ingest")
    validated = validate_lines(read_table(spark, source, "csv_lines"), [table])
    outputs = {
        table: accepted_rows(validated, table),
        f"{table}_quarantine": rejected_lines(validated),
    }
    stored_tables = map_concurrently(
        spark,
        lambda name: replace_table(outputs[name], f"{folder}/{name}.parquet"),
        outputs,
    )
    return stored_tables[table]
