"""Split CSV files into records using multiple tasks per file, even with multiline fields.

A line break ends a record if an even number of quotes precede it in the file. Lines with an odd
quote count ("odd lines") are tracked in one bitmask per 64-line stripe. Counts are accumulated
across stripes per block, then across blocks per file. Only lines of multiline records need a
shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    getbit,
    lead,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from roadledger.functions.csv_fields import has_unbalanced_quotes
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.operators.joins import lookup_join, merge_join
from roadledger.sources.text_files import read_blocks

# Upper bound on Spark string length. Quotes further apart cannot belong to the same record.
_MAX_RECORD_LENGTH = 2**31
_STRIPE_LINES = 64
_BLOCK_KEY = ["file_id", "block"]
_STRIPE_KEY = [*_BLOCK_KEY, "stripe"]
_RECORD_COLUMNS = ["file_id", "is_first", "record"]


class Records(NamedTuple):
    """CSV records as DataFrames with `record`, `file_id` and an `is_first` header flag."""

    every: DataFrame
    # The first record of each file. Skips multiline reassembly unless a header spans lines.
    headers: DataFrame


def _stripe_offset(line_id_col: str) -> Column:
    """Return a line's offset within its stripe."""
    return (col(line_id_col) % _STRIPE_LINES).cast("int")


def _block_totals(stripes: DataFrame) -> DataFrame:
    """Compute each block's `first_line` and `odd_before`, the file's preceding odd line count."""
    block = col("block")
    odd_lines = col("odd_lines")
    odd_before = col("odd_before")
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    open_quote_block = F.max(when(odd_lines > 0, block)).over(preceding_window)
    is_too_long = (odd_before % 2 == 1) & (
        block - open_quote_block > _MAX_RECORD_LENGTH
    )
    is_unclosed = lead("block").over(file_window).isNull() & (
        (odd_before + odd_lines) % 2 == 1
    )
    return (
        stripes.groupBy(_BLOCK_KEY)
        .agg(
            F.sum(bit_count("odd_bits")).alias("odd_lines"),
            F.min("start").alias("first_line"),
        )
        .withColumn("odd_before", F.sum(odd_lines).over(file_window) - odd_lines)
        .withColumn("broken", is_too_long | is_unclosed)
    )


def _find_header_and_multiline_stripes(lines: DataFrame) -> Checkpoint:
    """Find the stripes that contain a `header_line` or any part of a multiline record.

    `odd_bits` is the stripe's odd line bitmask, and `odd_before` counts the odd lines before it.
    """
    line_bit = call_function(
        "shiftleft", col("odd").cast("long"), _stripe_offset("line_id")
    )
    stripes = lines.groupBy(_STRIPE_KEY).agg(
        bit_or(line_bit).alias("odd_bits"), F.min("line_id").alias("start")
    )
    odd_lines = bit_count("odd_bits")
    odd_before = col("odd_before")
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("stripe")
    is_first_stripe = (col("block") == 0) & (col("start") == col("first_line"))
    stats = merge_join(stripes, _block_totals(stripes), _BLOCK_KEY).select(
        *_STRIPE_KEY,
        "broken",
        "odd_bits",
        (odd_before + F.sum(odd_lines).over(block_window) - odd_lines).alias(
            "odd_before"
        ),
        when(is_first_stripe, col("start")).alias("header_line"),
    )
    return checkpoint(
        stats.filter(
            col("header_line").isNotNull() | (odd_lines > 0) | (odd_before % 2 == 1)
        ),
        broken_file=F.min(when(col("broken"), col("file_id"))),
        odd_lines=F.sum(odd_lines),
        odd_headers=count_if(getbit("odd_bits", _stripe_offset("header_line")) == 1),
    )


def _join_lines(lines: DataFrame) -> DataFrame:
    """Reassemble `lines` into records. Odd lines alternately open and close a multiline record."""
    shift = _STRIPE_LINES - 1 - _stripe_offset("line_id")
    prefix_bits = call_function("shiftleft", col("odd_bits"), shift)
    counted = lines.withColumn("odd_so_far", col("odd_before") + bit_count(prefix_bits))
    is_fragment = col("odd_bits").isNotNull() & (
        col("odd") | (col("odd_so_far") % 2 == 1)
    )
    fragments = sort_array(collect_list(struct("block", "line_id", "record")))["record"]
    merged = (
        counted.filter(is_fragment)
        .groupBy("file_id", ceil(col("odd_so_far") / 2))
        .agg(
            bool_or("is_first").alias("is_first"),
            array_join(fragments, "\n").alias("record"),
        )
    )
    return (
        counted.filter(~is_fragment)
        .select(_RECORD_COLUMNS)
        .union(merged.select(_RECORD_COLUMNS))
    )


def read_records(spark: SparkSession, path: str) -> Records:
    """Read CSV records from the files at `path`. An unclosed quote raises immediately."""
    raw_df = read_blocks(spark.read, path).withColumnRenamed("line_text", "record")
    metadata = {
        "line_id": monotonically_increasing_id(),
        "odd": has_unbalanced_quotes(col("record")),
    }
    # Blocks and IDs depend on the scan plan, so checkpoint them to keep them stable.
    stable_df = checkpoint(raw_df.withColumns(metadata)).frame
    striped_df = stable_df.withColumn(
        "stripe", col("line_id") - _stripe_offset("line_id")
    )
    stripes = _find_header_and_multiline_stripes(striped_df)
    if malformed_file := stripes.metrics["broken_file"]:
        raise ValueError(f"{malformed_file}: a quote is stray or never closed")

    lines = lookup_join(
        striped_df, stripes, _STRIPE_KEY, "left", spread_by=["line_id"], sparse=True
    )
    lines = lines.withColumn("is_first", col("line_id").eqNullSafe(col("header_line")))
    unmerged_lines = lines.select(_RECORD_COLUMNS)
    records = _join_lines(lines) if stripes.metrics["odd_lines"] else unmerged_lines
    headers = records if stripes.metrics["odd_headers"] else unmerged_lines
    return Records(records, headers.filter("is_first"))
