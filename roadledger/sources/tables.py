"""Helpers for reading a job's input tables and overwriting its output tables."""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadledger.schemas import SCHEMAS
from roadledger.sources import storage

# A folder with one `<table>.parquet` file or directory per table, or DataFrames by table name.
TableSource = str | PathLike | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: TableSource, name: str) -> DataFrame:
    """Read a table from `source`. The explicit schema avoids a Spark job for schema inference."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return the stored table. A failure keeps the previous version."""
    spark = df.sparkSession
    with storage.replacement_folder(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)
