"""Per-vehicle crash timelines: repeat crashes and likely duplicate crash reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
)

from roadledger.functions.scalars import MICROS_PER_DAY, MICROS_PER_SECOND, floor_divide
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import salted_join
from roadledger.operators.sequences import number_rows
from roadledger.plans.vehicles.repeaters import get_repeat_vehicle_rows
from roadledger.sources.tables import TableSource, read_table

# Rows per salt bucket. Kept small because each event joins to every other in its time bucket.
_LANE_ROWS = 100


def _get_repeat_vehicle_events(spark: SparkSession, source: TableSource) -> DataFrame:
    timestamped_units = read_table(spark, source, "units").filter(
        col("crash_ts").isNotNull()
    )
    return get_repeat_vehicle_rows(
        timestamped_units, unix_micros("crash_ts").alias("micros")
    )


def repeat_crash_vehicles(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each vehicle's crashes after its first, with the previous crash and gap in days."""
    crashes = (
        _get_repeat_vehicle_events(spark, source)
        .groupBy("vin", "crash_id")
        .agg(F.min("micros").alias("at"))
    )
    gap_micros = col("at") - col("previous.at")
    return (
        number_rows(crashes, ["vin"], ["at", "crash_id"], name="crash_no")
        .filter(col("crash_no") > 1)
        .select(
            "vin",
            "crash_id",
            "crash_no",
            col("previous.crash_id").alias("previous_crash_id"),
            floor_divide(gap_micros, MICROS_PER_DAY).alias("gap_days"),
        )
    )


def duplicate_crash_reports(
    spark: SparkSession, source: TableSource, within_seconds: int = 3600
) -> DataFrame:
    """Find likely duplicates: pairs of crashes that share a vehicle within `within_seconds`.

    The self-join uses time buckets of `within_seconds`, so an event is compared only with the same
    vehicle's events in the same or the next bucket, not its full history. A crash's events in each
    second are first reduced to their min and max timestamps, which suffice for a gap in seconds.
    """
    events = checkpoint(
        _get_repeat_vehicle_events(spark, source)
        .withColumn("second", floor_divide(col("micros"), MICROS_PER_SECOND))
        .groupBy("vin", "crash_id", "second")
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    ).frame
    time_bucket = floor_divide(col("second"), within_seconds)
    earlier = events.withColumn("stretch", explode(array(time_bucket, time_bucket + 1)))
    later = events.select(
        "vin",
        time_bucket.alias("stretch"),
        struct("crash_id", "second", "first").alias("later"),
    )
    gap_micros = greatest(col("later.first") - col("last"), lit(0))
    return (
        salted_join(
            earlier,
            later,
            ["vin", "stretch"],
            "inner",
            ["crash_id", "second"],
            _LANE_ROWS,
        )
        .filter(
            (col("crash_id") != col("later.crash_id"))
            & (col("second") <= col("later.second"))
            & (gap_micros <= within_seconds * MICROS_PER_SECOND)
        )
        .select(
            least("crash_id", "later.crash_id").alias("crash_id"),
            greatest("crash_id", "later.crash_id").alias("other_crash_id"),
            "vin",
            floor_divide(gap_micros, MICROS_PER_SECOND).alias("gap_seconds"),
        )
        .groupBy("crash_id", "other_crash_id")
        .agg(
            count_distinct("vin").alias("shared_vehicles"),
            F.min("gap_seconds").alias("gap_seconds"),
        )
    )
