"""Approximate distinct counts, quantiles and frequent items, each computed in a single pass."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    trunc,
    year,
)

from roadledger.functions import predicates as P
from roadledger.functions.measures import row_count
from roadledger.functions.scalars import MICROS_PER_HOUR, micros_between, utc_date
from roadledger.operators.aggregates import union_by_name
from roadledger.sources import storage
from roadledger.sources.tables import TableSource, read_table, replace_table

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
_DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_PRECISION).alias("sketch")


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def approx_crashes_by_make_and_state(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Estimate distinct crashes per make, per plate state and overall."""
    units = read_table(spark, source, "units").filter(P.has_crash_id())

    def build_sketches(column: str) -> DataFrame:
        return units.groupBy(col(column).alias("label")).agg(_hll_sketch("crash_id"))

    def select_breakdown(
        name: str, df: DataFrame, label: Column, estimate: Column
    ) -> DataFrame:
        return df.select(lit(name), label, estimate).toDF(
            "breakdown", "label", "crashes"
        )

    by_make = build_sketches("veh_make_id")
    by_state = build_sketches("veh_lic_state_id")
    label = col("label")
    estimate = hll_sketch_estimate("sketch")
    return union_by_name(
        select_breakdown("make", by_make, label, estimate),
        select_breakdown("state", by_state, label, estimate),
        select_breakdown("all", by_state, lit(None).cast("string"), _merged_estimate()),
    )


def monthly_vehicle_sketches(units: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of distinct VINs per UTC month and make."""
    month_start = trunc(utc_date("crash_ts"), "month").alias("month_start")
    valid_units = units.filter(col("crash_ts").isNotNull() & P.has_full_vin())
    return valid_units.groupBy(month_start, "veh_make_id").agg(_hll_sketch("vin"))


def yearly_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per year and make by merging monthly sketches."""
    return sketches.groupBy(year("month_start").alias("crash_year"), "veh_make_id").agg(
        size(collect_set("month_start")).alias("months"),
        _merged_estimate().alias("vehicles"),
    )


def approx_yearly_vehicles(
    spark: SparkSession, source: TableSource, path: str | None = None
) -> DataFrame:
    """Write the monthly vehicle sketches to `path`, and estimate yearly counts from them."""
    sketches = monthly_vehicle_sketches(read_table(spark, source, "units"))
    path = path or storage.create_session_folder(spark, "vehicle-sketches")
    return yearly_vehicles(replace_table(sketches, path))


def approx_report_delay_quantiles(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Estimate quantiles of the vehicle reporting delay, in hours, per plate state.

    These indicate when a period's data can be considered complete.
    """
    delay = micros_between("crash_ts", "received_ts") / MICROS_PER_HOUR
    quantiles = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, source, "units")
        .filter(col("received_ts") >= col("crash_ts"))
        .groupBy("veh_lic_state_id")
        .agg(
            row_count("unit_rows"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ],
        )
    )


def approx_frequent_charges(
    spark: SparkSession,
    source: TableSource,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return every charge found in at least `min_share` of the rows, with its estimated count.

    No charge below `min_share - tolerance` is reported, and the count error is less than
    `tolerance` of all rows. Both bounds are guaranteed: a frequent-items sketch with m counters has
    an error of at most 3.5 / m of the rows, and it is sized for a quarter of the tolerance.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must lie between 0 and min_share")
    k = math.ceil(1 / (min_share - tolerance))
    num_counters = max(math.ceil(4 * 3.5 / tolerance), k)
    top_charges = call_function(
        "approx_top_k", col("charge"), lit(k), lit(num_counters)
    )
    return (
        read_table(spark, source, "charges")
        .filter(col("charge").isNotNull())
        .agg(top_charges.alias("leaders"), row_count("all_rows"))
        .select(inline("leaders"), "all_rows")
        .filter(col("count") >= col("all_rows") * (min_share - tolerance / 2))
        .select(col("item").alias("charge"), col("count").alias("charge_rows"))
    )
