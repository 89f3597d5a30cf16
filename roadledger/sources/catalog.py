"""Load typed tables from a manifest that maps table names to CSV files or folders."""

from collections.abc import Collection, Mapping
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.schemas import RECORD_SCHEMAS
from roadledger.session import map_concurrently
from roadledger.sources.csv_files import read_csv

Manifest = Mapping[str, str | PathLike]

# Table name aliases accepted in a manifest. Any name may also have the suffix `_data`.
SHORT_NAMES = {"endorsements": "endorse", "restrictions": "restrict"}


def _get_table_path(manifest: Manifest, table: str) -> str:
    for key, path in manifest.items():
        if key.removesuffix("_data") in (table, SHORT_NAMES.get(table)):
            return str(path)
    raise ValueError(f"the input manifest has no entry for table {table}")


def load_catalog(
    spark: SparkSession,
    manifest: Manifest,
    columns: Mapping[str, Collection[str]] | None = None,
) -> dict[str, DataFrame]:
    """Load the six record tables, keyed by name, for use as any job's source.

    With `columns`, only those tables and columns are read, and only they need to exist. A missing
    manifest entry, input or column raises here, before any job runs on the tables.
    """
    if columns is None:
        columns = {table: schema.names for table, schema in RECORD_SCHEMAS.items()}
    paths = {table: _get_table_path(manifest, table) for table in columns}

    def load_table(table: str) -> DataFrame:
        fields = [
            field for field in RECORD_SCHEMAS[table] if field.name in columns[table]
        ]
        try:
            return read_csv(spark, paths[table], StructType(fields))
        except (AnalysisException, FileNotFoundError) as error:
            if (
                isinstance(error, AnalysisException)
                and error.getCondition() != "PATH_NOT_FOUND"
            ):
                raise
            raise FileNotFoundError(
                f"no input for table {table} at {paths[table]}"
            ) from error

    return map_concurrently(spark, load_table, paths)
