"""Storage for the six record tables, with closed years moved to a year-partitioned archive."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    when,
)

from roadledger.functions.scalars import utc_date
from roadledger.operators.aggregates import group_count, union_by_name
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.operators.joins import lookup_join, split_by_bloom_filter
from roadledger.schemas import INT, RECORD_SCHEMAS, struct
from roadledger.session import map_concurrently, unsorted_writes
from roadledger.sources import storage
from roadledger.sources.stored_tables import BatchTable
from roadledger.sources.tables import TableSource, read_table

_LIVE = "live"
# Suffix appended to the year in the value of a partition whose rows are still live.
_OPEN = f"-{_LIVE}"
_CODEC = "zstd"
# Units from years with at least this share of crashes skip the shuffle. Such years are few enough
# for a task to keep a file open for each. All other units use the same join as the other tables.
_COMMON_SHARE = 0.05


def _row_year() -> Column:
    """Return the UTC year of a row's own `crash_ts`, or null if `crash_id` is null."""
    return when(col("crash_id").isNotNull(), F.year(utc_date("crash_ts")))


def crash_years(units: DataFrame) -> DataFrame:
    """Return each dated crash with its `crash_year`, the UTC year of its earliest timestamp.

    `disputed` is true if any of the crash's rows has a different or null year.
    """
    by_crash = units.select("crash_id", _row_year().alias("year")).groupBy("crash_id")
    has_conflict = (F.count("year") < F.count("*")) | (F.min("year") < F.max("year"))
    return by_crash.agg(
        F.min("year").alias("crash_year"), has_conflict.alias("disputed")
    ).dropna()


def _with_crash_year(df: DataFrame, year_lookup: Checkpoint) -> DataFrame:
    """Add `crash_year` to `df`; it is null for crashes missing from `year_lookup`."""
    return lookup_join(df, year_lookup, ["crash_id"], "left", hashed=True)


def _units_with_crash_year(
    units: DataFrame, year_lookup: Checkpoint, common_years: Sequence[int]
) -> DataFrame:
    """Add `crash_year` to units like `_with_crash_year`, skipping the join where possible.

    A unit can use its own timestamp if its crash is in `common_years` and is not `disputed`.
    """
    reduced_lookup = checkpoint(
        year_lookup.frame.filter(
            col("disputed") | ~col("crash_year").isin(*common_years)
        )
    )
    candidate_units, unmatched_units = split_by_bloom_filter(
        units, reduced_lookup, ["crash_id"]
    )
    df = union_by_name(
        _with_crash_year(candidate_units, reduced_lookup), unmatched_units
    )
    return df.withColumn("crash_year", coalesce("crash_year", _row_year()))


class YearArchive:
    """Stores live and archived rows under one folder. A crash is never split between the two.

    The first `close` assigns crash years and partitions each table by year (the `shelf` column),
    including years that stay open. Later calls need no shuffle and do not rewrite open years.
    Writes become visible only once recorded in the commit log, so an interrupted `close` can
    safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = BatchTable(spark, f"{folder}/closings", struct(year=INT))
        self._tables = {
            name: BatchTable(spark, f"{folder}/{name}", schema, _CODEC)
            for name, schema in RECORD_SCHEMAS.items()
        }

    def _folders(self, table: str, batch_ids: list[int], partition: str) -> list[str]:
        path = self._tables[table].path
        matches = (
            storage.glob_paths(self._spark, path, f"batch={n}/shelf={partition}")
            for n in batch_ids
        )
        return [folder for folders in matches for folder in folders]

    def _read(self, table: str, batch_ids: list[int], partition: str) -> DataFrame:
        return self._tables[table].read_folders(
            self._folders(table, batch_ids, partition)
        )

    def _open_years(self, batch_ids: list[int]) -> list[int]:
        """Return the years that have their own live partition and are not yet archived."""
        partitions = {
            folder.rpartition("=")[2]
            for folder in self._folders("units", batch_ids, "*")
        }
        return sorted(
            map(
                int,
                {partition.removesuffix(_OPEN) for partition in partitions}
                - partitions,
            )
        )

    def _commit(
        self, build_batch: Callable[[str], DataFrame], year: int | None
    ) -> None:
        batch_id = self._log.next_batch()

        def write_batch(name: str) -> None:
            self._tables[name].write(build_batch(name), batch_id, ["shelf"])

        with unsorted_writes(self._spark):
            map_concurrently(self._spark, write_batch, self._tables)
        self._log.write(
            self._spark.range(1).select(lit(year).cast(INT).alias("year")), batch_id
        )

    def live(self, table: str) -> DataFrame:
        """Read the rows of a table that have not been archived."""
        batch_ids = self._log.batches()
        folders = self._folders(table, batch_ids[-1:], _LIVE)
        for year in self._open_years(batch_ids):
            folders += self._folders(table, batch_ids, f"{year}{_OPEN}")
        return self._tables[table].read_folders(folders)

    def archived(self, table: str, year: int | None = None) -> DataFrame:
        """Read the archived rows of a table. With `year`, only that year's files are opened."""
        return self._read(
            table, self._log.batches(), "*[0-9]" if year is None else str(year)
        )

    def seed(self, source: TableSource) -> None:
        """Initialise the live tables from `source`. Does nothing if they are already seeded."""

        def build_batch(name: str) -> DataFrame:
            return read_table(self._spark, source, name).withColumn("shelf", lit(_LIVE))

        if not self._log.batches():
            self._commit(build_batch, None)

    def close(self, year: int) -> None:
        """Archive all rows of crashes from `year` or earlier. Undated crashes stay live."""
        batch_ids = self._log.batches()
        years_to_close = [y for y in self._open_years(batch_ids) if y <= year]
        year_lookup = checkpoint(
            crash_years(self._read("units", batch_ids[-1:], _LIVE))
        )
        crash_counts = dict(group_count(year_lookup.frame, "crash_year").collect())
        common_years = [
            y
            for y, count in crash_counts.items()
            if count >= _COMMON_SHARE * year_lookup.rows
        ]
        suffix = when(col("crash_year") > year, _OPEN).otherwise("")
        partition = coalesce(
            concat(col("crash_year").cast("string"), suffix), lit(_LIVE)
        )

        def build_batch(name: str) -> DataFrame:
            live_df = self._read(name, batch_ids[-1:], _LIVE)
            if name == "units" and common_years:
                with_year_df = _units_with_crash_year(
                    live_df, year_lookup, common_years
                )
            else:
                with_year_df = _with_crash_year(live_df, year_lookup)
            archive_dfs = [
                self._read(name, batch_ids, f"{y}{_OPEN}").withColumn(
                    "shelf", lit(str(y))
                )
                for y in years_to_close
            ]
            return union_by_name(
                with_year_df.withColumn("shelf", partition), *archive_dfs
            )

        if years_to_close or any(y <= year for y in crash_counts):
            self._commit(build_batch, year)

    def summary(self) -> DataFrame:
        """Return row and crash counts by table, store (live or archive) and `crash_year`.

        All tables are unioned and aggregated per crash, which derives the year without a join.
        """
        readers = {_LIVE: self.live, "archive": self.archived}
        tagged_dfs, count_exprs = [], []
        for index, (name, store) in enumerate(product(self._tables, readers)):
            timestamp_columns = ["crash_ts"] if name == "units" else []
            df = readers[store](name)
            tagged_dfs.append(
                df.select(lit(index).alias("place"), "crash_id", *timestamp_columns)
            )
            labels = lit(name).alias("table_name"), lit(store).alias("store")
            count_exprs.append(
                F.struct(*labels, count_if(col("place") == index).alias("count"))
            )
        return (
            union_by_name(*tagged_dfs)
            .groupBy("crash_id")
            .agg(
                F.min("crash_ts").alias("crash_ts"), array(*count_exprs).alias("counts")
            )
            .select("crash_id", _row_year().alias("crash_year"), inline("counts"))
            .filter(col("count") > 0)
            .groupBy("table_name", "store", "crash_year")
            .agg(
                F.sum("count").alias("row_count"), F.count("crash_id").alias("crashes")
            )
        )
