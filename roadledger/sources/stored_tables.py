"""Parquet tables that are updated in batches and stay readable if a job is interrupted.

Each write goes to its own numbered folder and is committed by Spark's `_SUCCESS` marker.
Committed folders are never modified or deleted. A table supports one writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit
from pyspark.sql.types import StructType

from roadledger.operators.aggregates import union_by_name
from roadledger.operators.ranking import top_per_group
from roadledger.sources import storage
from roadledger.sources.tables import empty_table


def _parse_partition_values(relative_path: str) -> list[int]:
    return [int(value) for value in re.findall(r"=(\d+)", relative_path)]


@dataclass(frozen=True)
class BatchTable:
    """A table made of numbered batches, each written at most once."""

    spark: SparkSession
    path: str
    schema: StructType
    # Overrides the session's Parquet compression codec.
    compression: str | None = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = storage.glob_paths(self.spark, self.path, "batch=*/_SUCCESS")
        return sorted(_parse_partition_values(marker)[0] for marker in markers)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch, overwriting any previous attempt."""
        writer = df.select(*self.schema.names, *partition_by).write.partitionBy(
            *partition_by
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}", compression=self.compression
        )

    def write_once(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, making stream replays idempotent."""
        if storage.exists(self.spark, f"{self.path}/batch={batch_id}/_SUCCESS"):
            # A stateful stream saves its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            self.write(df, batch_id)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given table subfolders, or return an empty DataFrame if none are given."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all committed batches."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        return self.read_folders([f"batch={batch_id}" for batch_id in batch_ids])


class SnapshotTable(BatchTable):
    """A table in which each batch is a full snapshot that replaces the previous one."""

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given snapshots, defaulting to the latest committed snapshot."""
        return super().read(self.batches()[-1:] if batch_ids is None else batch_ids)

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer use, for a retention policy to remove."""
        return [f"{self.path}/batch={batch_id}" for batch_id in self.batches()[:-1]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    The row with the highest `precedence` values is kept, with ties going to the latest upsert. Each
    upsert writes only its own rows as a new layer, and readers deduplicate across layers. Once the
    newer layers together reach the size of an older one, they are compacted with it, so the layer
    count and write amplification grow only logarithmically with table size.
    """

    versions: BatchTable
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    # Minimum number of layers for automatic compaction to be worthwhile.
    least_to_fold: int = 4

    def _layers(self) -> list[str]:
        """List active layer folders, oldest first. `since` is the oldest version each includes."""
        committed, layers = set(self.versions.batches()), []
        folders = storage.glob_paths(
            self.versions.spark, self.versions.path, "batch=*/since=*"
        )
        for folder in sorted(folders, key=_parse_partition_values):
            version, since = _parse_partition_values(folder)
            if version in committed:
                layers = [
                    *(
                        layer
                        for layer in layers
                        if _parse_partition_values(layer)[0] < since
                    ),
                    folder,
                ]
        return layers

    def _winners(
        self, df: DataFrame, *tiebreakers: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        columns = columns or self.versions.schema.names
        sort_cols = [*self.precedence, *tiebreakers]
        # Drop trailing sort columns that only break ties between identical output rows.
        while sort_cols and set(columns) <= {*self.keys, *sort_cols[:-1]}:
            sort_cols.pop()
        order = [desc_nulls_last(name) for name in (*sort_cols, *self.keys)]
        return top_per_group(df, self.keys, order).select(*columns)

    def _read_layers(
        self, layers: Sequence[str], columns: Sequence[str] = ()
    ) -> DataFrame:
        if len(layers) < 2:
            return self.versions.read_folders(layers).select(
                *columns or self.versions.schema.names
            )
        layer_dfs = [
            self.versions.read_folders([layer]).withColumn("_layer", lit(index))
            for index, layer in enumerate(layers)
        ]
        return self._winners(union_by_name(*layer_dfs), "_layer", columns=columns)

    def _write(self, df: DataFrame, replaced_layers: Sequence[str] = ()) -> None:
        version = self.versions.next_batch()
        since = (
            _parse_partition_values(replaced_layers[0])[1]
            if replaced_layers
            else version
        )
        self.versions.write(df.withColumn("since", lit(since)), version, ["since"])

    def read(self, *columns: str) -> DataFrame:
        """Read the current row for each key, with all columns by default.

        Passing `columns` is cheaper than a later `select`, which still reads all of `precedence`.
        """
        return self._read_layers(self._layers(), columns)

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer use, for a retention policy to remove."""
        active = {_parse_partition_values(layer)[0] for layer in self._layers()}
        obsolete = [
            version for version in self.versions.batches()[:-1] if version not in active
        ]
        return [f"{self.versions.path}/batch={version}" for version in obsolete]

    def upsert(self, changes: DataFrame, _batch_id: int | None = None) -> None:
        """Upsert `changes` atomically. Can also be used as a `foreachBatch` callback."""
        self._write(self._winners(changes))
        layers, table = self._layers(), self.versions
        sizes = [
            storage.folder_bytes(table.spark, f"{table.path}/{layer}")
            for layer in layers
        ]
        for start in range(len(layers) - self.least_to_fold + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self._write(self._read_layers(layers[start:]), layers[start:])
                return

    def compact(self) -> None:
        """Compact all layers into one so that reads need no shuffle."""
        if len(layers := self._layers()) > 1:
            self._write(self._read_layers(layers), layers)
