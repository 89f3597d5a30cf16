"""Casualty statistics by vehicle attributes, month and safety equipment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    greatest,
    grouping_id,
    lit,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from roadledger import labels
from roadledger.functions import predicates as P
from roadledger.functions.measures import sum_injuries_and_deaths, row_count, total
from roadledger.functions.scalars import strict_int_cast, utc_date
from roadledger.operators.joins import weighted_join
from roadledger.plans.unit_facts import select_unit_flags
from roadledger.schemas import UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

_SEVERITY_COLUMNS = {
    "killed": labels.KILLED,
    "serious": labels.SERIOUS_INJURY,
    "minor": labels.MINOR_INJURY,
    "possible": labels.POSSIBLE_INJURY,
    "not_injured": labels.NOT_INJURED,
}


def casualty_rollup(spark: SparkSession, source: TableSource) -> DataFrame:
    """Aggregate casualties by plate state, make and body style, with subtotals.

    `depth` is the number of dimensions a row is grouped by, which distinguishes a subtotal from a
    null dimension value.
    """
    dimensions = ["veh_lic_state_id", "veh_make_id", "veh_body_styl_id"]
    measures = ["unit_rows", "injuries", "deaths"]
    depth = len(dimensions) - bit_count(grouping_id())
    # Pre-aggregate at the finest grain, since a rollup replicates its input once per grouping set.
    return (
        read_table(spark, source, "units")
        .groupBy(*dimensions)
        .agg(row_count("unit_rows"), *sum_injuries_and_deaths())
        .rollup(*dimensions)
        .agg(depth.alias("depth"), *[F.sum(name).alias(name) for name in measures])
        .select("depth", *dimensions, *measures)
    )


def monthly_casualty_trend(spark: SparkSession, source: TableSource) -> DataFrame:
    """Aggregate crashes and casualties by UTC month.

    Includes rolling 12-month deaths and the crash count for the same month of the previous year.
    A crash is assigned to the month of its earliest timestamp, since its rows may disagree.
    """
    # The unpartitioned window processes only one row per month, regardless of the crash count.
    month_window = Window.orderBy(year("month_start") * 12 + month("month_start"))
    return (
        read_table(spark, source, "units")
        .filter(P.has_crash_id())
        .groupBy("crash_id")
        .agg(F.min("crash_ts").alias("crash_ts"), *sum_injuries_and_deaths())
        .filter(col("crash_ts").isNotNull())
        .groupBy(trunc(utc_date("crash_ts"), "month").alias("month_start"))
        .agg(
            row_count("crashes"),
            *[F.sum(name).alias(name) for name in ("injuries", "deaths")]
        )
        .select(
            "*",
            F.sum("deaths")
            .over(month_window.rangeBetween(-11, 0))
            .alias("deaths_12_months"),
            F.sum("crashes")
            .over(month_window.rangeBetween(-12, -12))
            .alias("crashes_year_before"),
        )
    )


def vehicle_age_casualty_rates(
    spark: SparkSession, source: TableSource, years_per_band: int = 5
) -> DataFrame:
    """Compute casualties per vehicle row by vehicle age at the time of the crash.

    Implausible ages get a null `age_band`.
    """
    age = year(utc_date("crash_ts")).cast("long") - strict_int_cast(col("veh_mod_year"))
    # Treat an age of -1 as 0, since vehicles can be sold before their model year.
    valid_age = when(age.between(-1, 99), greatest(age, lit(0)).cast("int"))
    return (
        read_table(spark, source, "units")
        .groupBy((valid_age - valid_age % years_per_band).alias("age_band"))
        .agg(row_count("unit_rows"), *sum_injuries_and_deaths())
        .withColumn(
            "casualty_rate", (col("injuries") + col("deaths")) / col("unit_rows")
        )
    )


def injury_by_airbag_and_restraint(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Count person rows by airbag status and restraint, pivoted on injury severity."""
    severity_counts = {
        name: count_if(col("prsn_injry_sev_id") == severity)
        for name, severity in _SEVERITY_COLUMNS.items()
    }
    severity_counts["unclassified"] = F.count("*") - sum(severity_counts.values())
    return (
        read_table(spark, source, "primary_person")
        .groupBy("prsn_airbag_id", "prsn_rest_id")
        .agg(*[count.alias(name) for name, count in severity_counts.items()])
    )


def airbag_fatality_odds(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate the odds ratio of driver death when the airbag did not deploy, by make.

    Airbags deploy in more severe crashes, so severity confounds the crude odds ratio. This uses
    the Mantel-Haenszel estimator, stratified by vehicle damage label.
    """
    deployed = col("prsn_airbag_id").startswith(labels.AIRBAG_DEPLOYED)
    drivers = read_table(spark, source, "primary_person").filter(
        (col("prsn_type_id") == labels.DRIVER)
        & col("prsn_injry_sev_id").isNotNull()
        & (P.airbag_not_deployed() | deployed)
    )
    vehicles = read_table(spark, source, "units").filter(col("veh_make_id").isNotNull())
    pairs = weighted_join(
        vehicles.select(*UNIT_KEY, "veh_make_id", "veh_dmag_scl_1_id"),
        select_unit_flags(
            drivers, exposed=P.airbag_not_deployed(), killed=P.is_killed()
        ),
        UNIT_KEY,
    )

    def count_pairs(exposed: bool, killed: bool) -> Column:
        condition = (col("exposed") == exposed) & (col("killed") == killed)
        return total(when(condition, col("matches"))).cast("double")

    stratum_size = F.sum("matches")
    strata = pairs.groupBy("veh_make_id", "veh_dmag_scl_1_id").agg(
        stratum_size.alias("size"),
        (count_pairs(True, True) * count_pairs(False, False) / stratum_size).alias(
            "concordant"
        ),
        (count_pairs(True, False) * count_pairs(False, True) / stratum_size).alias(
            "discordant"
        ),
    )
    return strata.groupBy("veh_make_id").agg(
        F.sum("size").alias("pair_count"),
        try_divide(F.sum("concordant"), F.sum("discordant")).alias("odds_ratio"),
    )
