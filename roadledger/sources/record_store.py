"""Storage for the six record tables, with exactly-once ingestion of delivered files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from roadledger.functions.measures import row_count, total
from roadledger.operators.aggregates import distinct_keys, union_by_name
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join
from roadledger.schemas import (
    BIGINT,
    FILE_KEY,
    RECORD_SCHEMAS,
    RECORD_TABLES,
    TEXT,
    struct,
)
from roadledger.session import map_concurrently
from roadledger.sources.deliveries import accepted_rows, validate_lines, rejected_lines
from roadledger.sources.stored_tables import BatchTable
from roadledger.sources.tables import TableSource, read_table

# File IDs are strings because some deliveries use numeric IDs and others use paths.
_LINEAGE_SCHEMA = struct(file_id=TEXT, line_nbr=BIGINT)
_LEDGER_SCHEMA = struct(table_name=TEXT, file_id=TEXT)
QUARANTINE_SCHEMA = struct(
    table_name=TEXT, file_id=TEXT, line_nbr=BIGINT, reason=TEXT, line_text=TEXT
)


class RecordStore:
    """Six record tables, a quarantine table and a ledger of loaded files under one folder.

    A load writes a batch to every table, then commits by recording its files in the ledger. Readers
    see only committed batches, so a load is atomic across tables. An interrupted load is never
    visible and is overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        schemas = {
            name: StructType([*fields, *_LINEAGE_SCHEMA])
            for name, fields in RECORD_SCHEMAS.items()
        }
        self._parts = {
            name: BatchTable(spark, f"{folder}/{name}", schema)
            for name, schema in {**schemas, "quarantine": QUARANTINE_SCHEMA}.items()
        }

    def _load(self, table_dfs: Mapping[str, DataFrame], files: DataFrame) -> None:
        batch_id = self._ledger.next_batch()

        def write_table(name: str) -> None:
            table = self._parts[name]
            table.write(table_dfs[name].to(table.schema), batch_id)

        map_concurrently(self._spark, write_table, self._parts)
        self._ledger.write(files, batch_id)

    def seed(self, source: TableSource) -> None:
        """Initialize the store from existing tables. No-op once any batch has been committed."""
        if not self._ledger.batches():
            table_dfs = {
                name: read_table(self._spark, source, name) for name in RECORD_TABLES
            }
            self._load(
                {**table_dfs, "quarantine": self.quarantine()}, self.loaded_files()
            )

    def append(self, lines: DataFrame) -> int:
        """Ingest the files in `lines` that are not yet loaded and return their count."""
        lines = lines.withColumn("file_id", col("file_id").cast("string"))
        input_files = distinct_keys(
            lines.filter(col("table_name").isin(*RECORD_TABLES)), FILE_KEY
        )
        new_files = checkpoint(
            input_files.join(self.loaded_files(), FILE_KEY, "left_anti")
        )
        if new_files.rows:
            new_lines = lookup_join(
                lines, new_files, FILE_KEY, "left_semi", spread_by=["line_nbr"]
            )
            validated = validate_lines(new_lines)
            table_dfs = {name: accepted_rows(validated, name) for name in RECORD_TABLES}
            self._load(
                {**table_dfs, "quarantine": rejected_lines(validated)}, new_files.frame
            )
        return new_files.rows

    def tables(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the six tables, usable as the source of any job.

        Rows ingested from a file include `file_id` and `line_nbr` for lineage.
        """
        batch_ids = self._ledger.batches()
        return {name: self._parts[name].read(batch_ids) for name in RECORD_TABLES}

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all loaded files."""
        return self._parts["quarantine"].read(self._ledger.batches())

    def loaded_files(self) -> DataFrame:
        return self._ledger.read()

    def summary(self) -> DataFrame:
        """Count the total rows, rows ingested from files and distinct crashes in each table."""

        def summarize(name: str, df: DataFrame) -> DataFrame:
            crashes = df.groupBy("crash_id").agg(
                row_count(), count("file_id").alias("filed")
            )
            return crashes.select(
                lit(name).alias("table_name"),
                total("count").alias("row_count"),
                total("filed").alias("appended_rows"),
                count("crash_id").alias("crashes"),
            )

        return union_by_name(
            *[summarize(name, df) for name, df in self.tables().items()]
        )
