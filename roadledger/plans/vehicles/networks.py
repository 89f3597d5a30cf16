"""Analyses of the vehicle-crash graph that help identify fleets and staged collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from roadledger.functions import predicates as P
from roadledger.operators.aggregates import distinct_keys
from roadledger.operators.graphs import connected_components, find_nearest_sources
from roadledger.operators.joins import merge_join
from roadledger.plans.vehicles.repeaters import get_repeat_vehicle_rows
from roadledger.sources.tables import TableSource, read_table


def vehicle_crash_networks(spark: SparkSession, source: TableSource) -> DataFrame:
    """Assign each crash to its network: the connected component formed by shared vehicles."""
    units = read_table(spark, source, "units")
    # Linking each crash to the vehicle's `first_crash` gives the same components as all pairs.
    repeat_rows = get_repeat_vehicle_rows(units).filter(
        col("crash_id") != col("first_crash")
    )
    edges = distinct_keys(repeat_rows, ["first_crash", "crash_id"])
    components = connected_components(edges).withColumnRenamed("node", "crash_id")
    crashes = distinct_keys(units.filter(P.has_crash_id()), ["crash_id"])
    return merge_join(crashes, components, ["crash_id"], "left").select(
        "crash_id",
        coalesce("component", "crash_id").alias("network_id"),
        coalesce("size", lit(1)).alias("network_crashes"),
    )


def hit_and_run_link_distance(
    spark: SparkSession, source: TableSource, max_hops: int = 5
) -> DataFrame:
    """Return the vehicles within `max_hops` of a hit-and-run vehicle, each with the nearest one.

    Two vehicles are one hop apart if they share a crash.
    """
    units = read_table(spark, source, "units").filter(P.has_full_vin())
    member = col("vin").alias("member")
    group = col("crash_id").alias("group")
    nearest_sources = find_nearest_sources(
        memberships=units.filter(P.has_crash_id()).select(member, group),
        bridges=get_repeat_vehicle_rows(units).select(member, group),
        sources=units.filter(P.is_hit_and_run()).select(member),
        max_hops=max_hops,
    )
    return nearest_sources.toDF("vin", "hops", "source_vin")
