"""Risk statistics by driver age, licence and home ZIP code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from roadledger import labels
from roadledger.functions import predicates as P
from roadledger.functions.measures import row_count, total
from roadledger.functions.scalars import age_band
from roadledger.operators.aggregates import union_by_name
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import merge_join, prefilter_for_join
from roadledger.plans.unit_facts import (
    count_units_by,
    select_unit_flags,
    marked,
    aggregate_flags_per_unit,
)
from roadledger.schemas import UNIT_KEY
from roadledger.sources.tables import TableSource, read_table


def age_risk_rates(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute driver death, alcohol and speeding rates by ten-year age band and gender."""
    driver_counts = (
        read_table(spark, source, "primary_person")
        .filter(P.is_driver())
        .groupBy(*UNIT_KEY, age_band().alias("age_band"), "prsn_gndr_id")
        .agg(row_count(), count_if(P.is_killed()).alias("killed"))
    )
    alcohol_units = read_table(spark, source, "units").filter(P.involves_alcohol())
    speeding_charges = read_table(spark, source, "charges").filter(
        P.is_speeding_charge()
    )
    unit_flags = aggregate_flags_per_unit(
        union_by_name(
            marked(alcohol_units, "alcohol"), marked(speeding_charges, "speeding")
        )
    )
    numerators = {
        "killed_rate": col("killed"),
        "alcohol_rate": when(col("alcohol"), col("count")),
        "speeding_rate": when(col("speeding"), col("count")),
    }
    rates = [
        (total(count) / F.sum("count")).alias(name)
        for name, count in numerators.items()
    ]
    return (
        merge_join(driver_counts, unit_flags, UNIT_KEY, "left")
        .groupBy("age_band", "prsn_gndr_id")
        .agg(F.sum("count").alias("driver_rows"), *rates)
    )


def licence_restriction_outcomes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count vehicles by licence restriction, in total and with alcohol, charges or casualties."""
    restrictions = read_table(spark, source, "restrictions").filter(
        col("drvr_lic_restric_id").isNotNull()
    )
    outcomes = aggregate_flags_per_unit(
        select_unit_flags(
            read_table(spark, source, "units"),
            alcohol=P.involves_alcohol(),
            casualty=(col("tot_injry_cnt") > 0) | P.has_deaths(),
        ),
        marked(read_table(spark, source, "charges"), "charged"),
    ).select(*UNIT_KEY, "alcohol", "charged", "casualty")
    return count_units_by("drvr_lic_restric_id", restrictions, outcomes)


def unendorsed_motorcyclists(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return motorcycles that have a recorded driver but no motorcycle endorsement."""
    motorcycles = read_table(spark, source, "units").filter(P.is_motorcycle())
    people = prefilter_for_join(
        read_table(spark, source, "primary_person"), motorcycles, UNIT_KEY
    )
    endorsements = prefilter_for_join(
        read_table(spark, source, "endorsements"), motorcycles, UNIT_KEY
    )
    is_endorsed = col("drvr_lic_endors_id") == labels.MOTORCYCLE
    unit_flags = aggregate_flags_per_unit(
        select_unit_flags(motorcycles),
        select_unit_flags(
            people.filter(P.is_driver()), ridden=lit(True), licensed=P.is_licensed()
        ),
        select_unit_flags(
            endorsements, endorsements_on_file=lit(True), endorsed=is_endorsed
        ),
    )
    return unit_flags.filter(col("ridden") & ~col("endorsed")).drop(
        "ridden", "endorsed"
    )


def zip_alcohol_smoothed_rates(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each home ZIP's alcohol rate, shrinking small samples toward the overall rate.

    This is the empirical Bayes estimator of Marshall (Applied Statistics, 1991): the between-ZIP
    variance in excess of sampling variance determines the weight given to a ZIP's observed rate.
    """
    people = read_table(spark, source, "primary_person").filter(
        col("drvr_zip").isNotNull()
    )
    unit_flags = aggregate_flags_per_unit(
        select_unit_flags(
            read_table(spark, source, "units"), alcohol=P.involves_alcohol()
        )
    )
    unit_count = col("unit_count")
    rate = col("alcohol_units") / unit_count
    zips = checkpoint(
        count_units_by("drvr_zip", people, unit_flags),
        units=total(unit_count),
        alcohol=total("alcohol_units"),
        squares=total(unit_count * rate * rate),
    )
    total_units = max(zips.metrics["units"], 1)
    mean = zips.metrics["alcohol"] / total_units
    within_var = mean * (1 - mean)
    between_var = (
        zips.metrics["squares"] / total_units
        - mean**2
        - zips.rows * within_var / total_units
    )
    weight = (
        between_var / (between_var + within_var / unit_count)
        if between_var > 0
        else lit(0.0)
    )
    return zips.frame.withColumn("smoothed_rate", mean + weight * (rate - mean))
