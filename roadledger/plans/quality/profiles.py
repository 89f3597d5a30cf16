"""Column-level data profiling. Each table is scanned once."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    posexplode,
    regexp_replace,
    struct,
    unix_micros,
    upper,
    when,
)
from pyspark.sql.types import StructField

from roadledger import labels
from roadledger.functions.measures import row_count, total
from roadledger.functions.scalars import lenient_int_cast
from roadledger.operators.aggregates import group_count, union_by_name
from roadledger.operators.ranking import descending_order
from roadledger.schemas import BIGINT, INSTANT, INT, RECORD_TABLES, text_columns
from roadledger.sources.tables import TableSource, read_table


def _as_text(field: StructField) -> Column:
    # Use epoch microseconds, since distinct timestamps can format identically when DST ends.
    value = unix_micros(field.name) if field.dataType == INSTANT else col(field.name)
    return value.cast("string")


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the tables to (`column_no`, `text`) rows, numbering columns across all tables.

    One short expression over long-format data compiles far better than one per column over wide
    rows.
    """
    unpivoted_dfs, offset = [], 0
    for df in tables.values():
        exploded = df.select(posexplode(array(*map(_as_text, df.schema))))
        unpivoted_dfs.append(
            exploded.select(col("pos") + offset, "col").toDF("column_no", "text")
        )
        offset += len(df.columns)
    return union_by_name(*unpivoted_dfs)


def _with_column_metadata(
    tables: Mapping[str, DataFrame], metrics: DataFrame
) -> DataFrame:
    """Replace `column_no` with table name, column name and type. Empty tables get zero metrics."""
    columns = [
        (name, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for field in df.schema
    ]
    header = ["column_no", "table_name", "column_name", "data_type"]
    metadata = pa.table([range(len(columns)), *zip(*columns)], header)
    joined = metrics.sparkSession.createDataFrame(metadata).join(
        metrics, "column_no", "left"
    )
    return joined.drop("column_no").fillna(0)


def placeholder_profile(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the null, placeholder, integer and space-padded values in each text column."""
    tables = {
        name: read_table(spark, source, name).select(text_columns(name))
        for name in RECORD_TABLES
    }
    text = col("text")
    metrics = (
        _unpivot_tables(tables)
        .groupBy("column_no")
        .agg(
            row_count("row_count"),
            count_if(text.isNull()).alias("null_rows"),
            count_if(text.isin(*labels.ALL_PLACEHOLDERS)).alias("placeholder_rows"),
            count(lenient_int_cast(text)).alias("integer_rows"),
            count_if(text.startswith(" ") | text.endswith(" ")).alias("padded_rows"),
        )
    )
    return _with_column_metadata(tables, metrics).drop("data_type")


def label_twins(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, whitespace or punctuation.

    The analyses match labels exactly, so they miss these near-duplicates or group them separately.
    """
    label_columns = {
        name: [c for c in text_columns(name) if c.endswith("_id")]
        for name in RECORD_TABLES
    }
    tables = {
        name: read_table(spark, source, name).select(columns)
        for name, columns in label_columns.items()
        if columns
    }
    unpivoted = _unpivot_tables(tables).dropna().toDF("column_no", "label")
    normalised_label = regexp_replace(upper("label"), r"[^\p{L}\p{N}]", "")
    order = descending_order("label_rows", "label")
    label_window = Window.partitionBy("column_no", normalised_label).orderBy(*order)
    variants = (
        group_count(unpivoted, "column_no", "label", name="label_rows")
        .withColumn("usual_label", first("label").over(label_window))
        .withColumn("usual_rows", first("label_rows").over(label_window))
    )
    return (
        _with_column_metadata(tables, variants)
        .filter(col("label") != col("usual_label"))
        .drop("data_type")
    )


def column_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type and its exact row, non-null and distinct counts.

    Compare the results from before and after a load to check that the data arrived intact.
    """
    metrics = (
        group_count(_unpivot_tables(tables), "column_no", "text")
        .groupBy("column_no")
        .agg(
            total("count").alias("row_count"),
            total(when(col("text").isNotNull(), col("count"))).alias("filled"),
            count("text").alias("distinct_values"),
        )
    )
    return _with_column_metadata(tables, metrics)


def inferred_layout(df: DataFrame) -> DataFrame:
    """Return each column's inferred type (int, bigint or other) and non-null count."""
    by_position = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    columns = [
        struct(
            lit(index + 1).alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(
                field.dataType.simpleString()
                if field.dataType in (INT, BIGINT)
                else "other"
            ).alias("inferred_type"),
            count(f"c{index}").alias("filled"),
        )
        for index, field in enumerate(df.schema)
    ]
    return by_position.agg(array(*columns).alias("columns")).select(inline("columns"))
