"""Running totals over a stream of `units` rows."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from roadledger.functions import predicates as P
from roadledger.functions.measures import sum_injuries_and_deaths, row_count
from roadledger.functions.scalars import (
    MICROS_PER_HOUR,
    casualties,
    micros_between,
    utc_date,
)
from roadledger.operators.aggregates import group_count, group_sum, union_by_name
from roadledger.operators.checkpoints import checkpoint
from roadledger.schemas import BIGINT, TEXT, UNIT_KEY, struct
from roadledger.sources.stored_tables import BatchTable, KeyedTable, SnapshotTable
from roadledger.streaming.jobs import StreamJob

_ZIP_COUNT_SCHEMA = struct(drvr_zip=TEXT, count=BIGINT)
_LOOKUP_RANGES = 32


def make_casualty_totals(units: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains casualty totals per known vehicle make (analysis 6)."""
    totals = (
        units.filter(P.has_known_make())
        .groupBy("veh_make_id")
        .agg(
            row_count("unit_rows"),
            F.sum(casualties()).alias("total_injry_and_death_sum"),
        )
    )
    table = SnapshotTable(units.sparkSession, f"{folder}/totals", totals.schema)
    return StreamJob(folder, totals, "complete", table.write_once, table)


def daily_casualty_totals(
    units: DataFrame, folder: str, late_after_hours: int = 168
) -> StreamJob:
    """Build a job that upserts totals per UTC crash date, including late-arriving reports."""
    is_late = (
        micros_between("crash_ts", "received_ts") > late_after_hours * MICROS_PER_HOUR
    )
    daily_totals = (
        units.filter(col("crash_ts").isNotNull())
        .groupBy(utc_date("crash_ts").alias("crash_date"))
        .agg(
            row_count("unit_rows"),
            *sum_injuries_and_deaths(),
            count_if(is_late).alias("late_rows"),
        )
    )
    versions = BatchTable(units.sparkSession, f"{folder}/days", daily_totals.schema)
    table = KeyedTable(versions, keys=["crash_date"])
    return StreamJob(folder, daily_totals, "update", table.upsert, table)


def filter_by_key_ranges(
    sorted_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter a table sorted by `key` to a few ranges that cover the keys in `keys_df`.

    The range predicates are pushed down to the Parquet reader, which skips row groups and pages
    outside them.
    """
    partitioned_keys = (
        keys_df.select(key).dropna().repartitionByRange(_LOOKUP_RANGES, key)
    )
    bounds = (
        partitioned_keys.groupBy(spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    range_predicates = [col(key).between(low, high) for _, low, high in bounds]
    return sorted_df.filter(reduce(or_, range_predicates, lit(False)))


def alcohol_zip_counts(units: DataFrame, people: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains alcohol-related counts per driver ZIP (analysis 8).

    The first micro-batch counts the static `people` table by vehicle and ZIP and stores the result
    as a lookup table sorted by crash ID. Each batch reads only the key ranges covering its crashes
    and adds its counts to the previous snapshot. Both sides are pre-aggregated to avoid join
    fan-out from duplicate rows.
    """
    spark = units.sparkSession
    unit_zips = group_count(
        people.select(*UNIT_KEY, "drvr_zip").dropna(), *UNIT_KEY, "drvr_zip"
    )
    zip_lookup = BatchTable(spark, f"{folder}/homes", unit_zips.schema)
    table = SnapshotTable(spark, f"{folder}/counts", _ZIP_COUNT_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch():
            return
        if not zip_lookup.batches():
            zip_lookup.write(unit_zips.orderBy(*UNIT_KEY, "drvr_zip"), 0)
        unit_counts = checkpoint(group_count(batch_df, *UNIT_KEY, name="filings")).frame
        joined = unit_counts.join(
            filter_by_key_ranges(zip_lookup.read(), unit_counts, "crash_id"), UNIT_KEY
        )
        deltas = joined.select(
            "drvr_zip", (col("filings") * col("count")).alias("count")
        )
        table.write(
            group_sum(union_by_name(deltas, table.read()), "drvr_zip", of="count"),
            batch_id,
        )

    alcohol_units = units.filter(P.involves_alcohol()).select(*UNIT_KEY)
    return StreamJob(folder, alcohol_units, "append", merge_batch, table)
