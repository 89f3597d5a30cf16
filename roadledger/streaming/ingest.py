"""Continuously ingest delivered CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.schemas import get_required_fields
from roadledger.session import run_concurrently
from roadledger.sources.deliveries import accepted_rows, validate_lines, rejected_lines
from roadledger.sources.record_store import QUARANTINE_SCHEMA
from roadledger.sources.stored_tables import BatchTable
from roadledger.sources.text_files import as_delivery, read_blocks
from roadledger.streaming.jobs import StreamJob, file_stream


def quarantine(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of lines rejected by the job in `folder`, with file, line and reason."""
    return BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)


def delivery_ingest(
    spark: SparkSession,
    landing_folder: str,
    folder: str,
    table: str = "charges",
    files_per_batch: int | None = None,
) -> StreamJob:
    """Validate each incoming file against its own header and append its valid rows to a table.

    Files must appear in `landing_folder` atomically, for example through a rename.
    """
    accepted_table = BatchTable(
        spark, f"{folder}/{table}", StructType(get_required_fields(table))
    )
    quarantine_table = quarantine(spark, folder)

    def write_batch(blocks: DataFrame, batch_id: int) -> None:
        validated = validate_lines(as_delivery(blocks, table), [table])
        run_concurrently(
            blocks.sparkSession,
            lambda: accepted_table.write_once(
                accepted_rows(validated, table), batch_id
            ),
            lambda: quarantine_table.write_once(rejected_lines(validated), batch_id),
        )

    blocks = read_blocks(file_stream(spark, files_per_batch), landing_folder)
    return StreamJob(folder, blocks, "append", write_batch, accepted_table)
