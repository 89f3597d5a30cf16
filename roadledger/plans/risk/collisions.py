"""Collision statistics: body style pairs, at-fault ratios and damage levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    posexplode,
    try_divide,
    when,
)

from roadledger.functions import predicates as P
from roadledger.functions.measures import any_row, row_count, total
from roadledger.functions.scalars import (
    damage_level,
    floor_divide,
    contributing_factors,
)
from roadledger.operators.aggregates import group_count
from roadledger.operators.joins import merge_join
from roadledger.schemas import DAMAGE_COLUMNS, UNIT_KEY
from roadledger.sources.tables import TableSource, read_table


def body_style_collision_matrix(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count same-crash vehicle pairs and distinct crashes for each pair of body styles.

    Pair counts are derived from per-crash style counts without enumerating vehicle pairs, so the
    self-join's cost for a large crash depends only on its number of styles.
    """
    unit_styles = (
        read_table(spark, source, "units")
        .filter(P.has_unit_key() & P.has_known_body_style())
        .groupBy(*UNIT_KEY)
        .agg(F.min("veh_body_styl_id").alias("style"))
    )
    style_counts = group_count(unit_styles, "crash_id", "style")
    count_a = col("count_a")
    count_b = col("count_b")
    pair_count = when(col("style_a") < col("style_b"), count_a * count_b).when(
        col("style_a") == col("style_b"), floor_divide(count_a * (count_a - 1), 2)
    )
    join_sides = [
        style_counts.toDF("crash_id", f"style_{side}", f"count_{side}") for side in "ab"
    ]
    return (
        merge_join(*join_sides, ["crash_id"])
        .filter(pair_count > 0)
        .groupBy("style_a", "style_b")
        .agg(F.sum(pair_count).alias("unit_pairs"), row_count("crashes"))
    )


def make_fault_ratios(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each make's ratio of at-fault to not-at-fault vehicles in two-vehicle crashes.

    Not-at-fault vehicles are a proxy for a make's share of traffic (quasi-induced exposure), which
    corrects for popularity.
    """
    at_fault = col("blamed")
    make = col("veh_make_id")
    vehicles = (
        read_table(spark, source, "units")
        .filter(P.has_unit_key())
        .groupBy(*UNIT_KEY)
        .agg(
            any_row(coalesce(*contributing_factors()).isNotNull()).alias("blamed"),
            F.min(when(P.has_known_make(), make)).alias("veh_make_id"),
        )
    )
    makes_by_fault = array(F.min(when(at_fault, make)), F.min(when(~at_fault, make)))
    is_single_fault_pair = (count_if(at_fault) == 1) & (count_if(~at_fault) == 1)
    return (
        vehicles.groupBy("crash_id")
        .agg(when(is_single_fault_pair, makes_by_fault).alias("sides"))
        .select(posexplode("sides").alias("side", "veh_make_id"))
        .filter(make.isNotNull())
        .groupBy("veh_make_id")
        .agg(
            count_if(col("side") == 0).alias("blamed_units"),
            count_if(col("side") == 1).alias("blameless_units"),
        )
        .withColumn("fault_ratio", try_divide("blamed_units", "blameless_units"))
    )


def damage_level_by_insurance(
    spark: SparkSession, source: TableSource, severe_above: int = 4
) -> DataFrame:
    """Compute the mean, exact median and severe share of damage levels by insurance type.

    All three come from a histogram of at most ten levels, which avoids sorting the raw rows.
    """
    level, count = col("level"), col("count")
    histogram = group_count(
        read_table(spark, source, "units"),
        "fin_resp_type_id",
        greatest(*map(damage_level, DAMAGE_COLUMNS)).alias("level"),
    ).filter(level.isNotNull())
    window = Window.partitionBy("fin_resp_type_id")
    reaches_median = 2 * F.sum(count).over(window.orderBy(level)) >= F.sum(count).over(
        window
    )
    return (
        histogram.withColumn("reaches_half", reaches_median)
        .groupBy("fin_resp_type_id")
        .agg(
            F.sum(count).alias("rated_rows"),
            (F.sum(level * count) / F.sum(count)).alias("mean_level"),
            F.min(when(col("reaches_half"), level)).alias("median_level"),
            (total(when(level > severe_above, count)) / F.sum(count)).alias(
                "severe_share"
            ),
        )
    )
