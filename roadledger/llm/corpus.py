"""Corpus table readers and DataFrame helpers shared by several operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from roadledger.functions.measures import any_row, row_count
from roadledger.operators.checkpoints import checkpoint
from roadledger.session import short_lived_shuffles, shuffle_partitions
from roadledger.sources import storage


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `pages` Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Folds are deterministic and exclude null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def materialise_table(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate a large DataFrame's lineage by writing compressed Parquet to shared storage."""
    spark = df.sparkSession
    path = f"{storage.create_session_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_bucketed_table(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Materialise `df` bucketed by `key`, so grouping and joining on it need no shuffle.

    Each task writes one file per bucket it has rows for, so input partitions should hold few keys.
    """
    spark = df.sparkSession
    table_name = f"spark_catalog.default.roadledger_{uuid.uuid4().hex}"
    path = f"{storage.create_session_folder(spark, purpose)}/rows"
    writer = df.write.bucketBy(shuffle_partitions(spark), key)
    with short_lived_shuffles(spark):
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so its files remain, and the DataFrame already has the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def row_key_columns() -> list[Column]:
    """Return the row key (`doc_id`, `text_hash`), which also works for null or duplicate ids."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `decisions` marks as `kept`, joined on `row_key_columns`.

    At most one row is kept for each combination of id and text.
    """
    per_key = decisions.groupBy(struct("doc_id", "text_hash").alias("identity")).agg(
        any_row("kept").alias("one_stays"), row_count("rows")
    )
    affected_keys = checkpoint(
        per_key.filter(~col("one_stays") | (col("rows") > 1)).drop("rows"),
        repeated=count_if("one_stays"),
    )
    rows = docs.select(
        struct(*row_key_columns()).alias("identity"), struct("*").alias("row")
    )
    # The affected keys grow with the corpus. A shuffle hash join avoids sorting the texts.
    joined = rows.join(affected_keys.frame.hint("shuffle_hash"), "identity", "left")
    kept_rows = joined.filter(col("one_stays").isNull()).select("row")
    if affected_keys.metrics["repeated"]:
        canonical_row = min_by("row", to_json("row")).alias("row")
        deduplicated = joined.filter("one_stays").groupBy("identity").agg(canonical_row)
        kept_rows = kept_rows.unionByName(deduplicated.select("row"))
    return kept_rows.select("row.*")
