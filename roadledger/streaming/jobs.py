"""Streaming file readers and a job wrapper that writes a stream to a stored table."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from roadledger.schemas import RECORD_SCHEMAS
from roadledger.sources.stored_tables import BatchTable, KeyedTable

# Use RocksDB to keep unbounded state on disk, and checkpoint only each batch's changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader limited to `files_per_batch` new files per micro-batch, if set."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the record schema of `table`."""
    reader = file_stream(spark, files_per_batch).schema(RECORD_SCHEMAS[table])
    return reader.parquet(folder, recursiveFileLookup=True)


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose checkpoint and output table are stored under `folder`.

    Spark replays the last micro-batch on restart, so `store` must be idempotent. A job recreated
    with the same folder resumes from the checkpoint.
    """

    folder: str
    changes: DataFrame
    output_mode: str
    store: Callable[[DataFrame, int], None]
    table: BatchTable | KeyedTable
    large_state: bool = False

    def start(
        self, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        `every` is a trigger interval such as "1 minute". If omitted, the query processes all
        available input and stops. `state_partitions` defaults to the session's shuffle partitions
        and cannot be changed after the first run.
        """
        settings = dict(_LARGE_STATE_SETTINGS) if self.large_state else {}
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        # A query copies the session config at startup, so it is safe to restore afterwards.
        with _session_settings(self.changes.sparkSession, settings):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input, stop the query, and return the output table."""
        self.start(state_partitions=state_partitions).awaitTermination()
        return self.table.read()
