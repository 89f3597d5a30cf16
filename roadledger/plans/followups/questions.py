"""One follow-up to each standard analysis, in the same order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    rank,
    row_number,
    try_divide,
)

from roadledger import labels
from roadledger.functions import predicates as P
from roadledger.functions.measures import (
    any_row,
    sum_injuries_and_deaths,
    row_count,
    total,
)
from roadledger.operators.aggregates import (
    distinct_keys,
    flags_by_key,
    group_count,
    group_sum,
    union_by_name,
)
from roadledger.operators.joins import merge_join, prefilter_for_join, semi_join_domain
from roadledger.operators.ranking import (
    descending_order,
    most_frequent,
    top_k,
    with_rank_and_totals,
)
from roadledger.plans.standard.analyses import (
    TOP_COLOUR_COUNT,
    TOP_STATE_COUNT,
    ethnicity_by_body_style,
)
from roadledger.plans.unit_facts import (
    count_units_by,
    select_unit_flags,
    marked,
    aggregate_flags_per_unit,
)
from roadledger.schemas import PERSON_KEY, UNIT_KEY
from roadledger.sources.tables import TableSource, read_table


def multiple_fatality_crashes(
    spark: SparkSession, source: TableSource, min_fatalities: int = 2
) -> DataFrame:
    """Return crashes with at least `min_fatalities` deaths, deduplicated by person key."""
    fatalities = read_table(spark, source, "primary_person").filter(P.is_killed())
    people = flags_by_key(
        PERSON_KEY,
        fatalities.select(
            *PERSON_KEY, P.is_male().alias("male"), P.is_driver().alias("driving")
        ),
    )
    return (
        people.groupBy("crash_id")
        .agg(
            row_count("killed"),
            count_if("male").alias("males_killed"),
            count_if("driving").alias("drivers_killed"),
        )
        .filter(col("killed") >= min_fatalities)
    )


def charged_two_wheelers(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count all vehicles and those with at least one charge, per motorcycle body style."""
    motorcycles = read_table(spark, source, "units").filter(P.is_motorcycle())
    charges = prefilter_for_join(
        read_table(spark, source, "charges"), motorcycles, UNIT_KEY
    )
    units = aggregate_flags_per_unit(
        select_unit_flags(motorcycles), marked(charges, "charged")
    )
    return count_units_by("veh_body_styl_id", motorcycles, units)


def fatal_crash_present_makes(
    spark: SparkSession, source: TableSource, k: int = 5
) -> DataFrame:
    """Return the top `k` makes of all vehicles in crashes where a driver died without an airbag."""
    deaths = read_table(spark, source, "primary_person").filter(
        P.is_driver_killed_without_airbag()
    )
    units = read_table(spark, source, "units").filter(
        P.has_unit_key() & P.has_known_make()
    )
    # Pre-aggregate by crash and make, so a very large crash adds only a few rows to the join.
    vehicles = distinct_keys(
        prefilter_for_join(units, deaths, ["crash_id"]), [*UNIT_KEY, "veh_make_id"]
    )
    counts = group_count(vehicles, "crash_id", "veh_make_id")
    matched_counts = merge_join(
        counts, distinct_keys(deaths, ["crash_id"]), ["crash_id"]
    )
    makes = group_sum(matched_counts, "veh_make_id", of="count", name="unit_count")
    return top_k(makes, descending_order("unit_count", "veh_make_id"), k)


def hit_and_run_by_licence_type(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute the share of hit-and-run vehicles per driver licence type."""
    drivers = read_table(spark, source, "primary_person").filter(P.is_driver())
    units = aggregate_flags_per_unit(
        select_unit_flags(
            read_table(spark, source, "units"), hit_and_run=P.is_hit_and_run()
        )
    )
    return count_units_by("drvr_lic_type_id", drivers, units).withColumn(
        "hit_and_run_rate", col("hit_and_run_units") / col("unit_count")
    )


def female_free_crashes_by_state(spark: SparkSession, source: TableSource) -> DataFrame:
    """Rank licence states by distinct crashes with no person recorded as female."""
    states_in_crash = (
        read_table(spark, source, "primary_person")
        .filter(P.has_crash_id())
        .groupBy("crash_id", "drvr_lic_state_id")
        .agg(any_row(col("prsn_gndr_id") == labels.FEMALE).alias("female"))
        .withColumn("female", bool_or("female").over(Window.partitionBy("crash_id")))
        .filter(~col("female") & (col("drvr_lic_state_id") != labels.OTHER_STATE))
    )
    states = group_count(states_in_crash, "drvr_lic_state_id", name="crashes")
    return with_rank_and_totals(states, "crashes").select(
        "drvr_lic_state_id", "crashes", "place"
    )


def make_casualty_ranking(spark: SparkSession, source: TableSource) -> DataFrame:
    """Rank all known makes by casualties, treating a null injury or death count as zero."""
    makes = (
        read_table(spark, source, "units")
        .filter(P.has_known_make())
        .groupBy("veh_make_id")
        .agg(*sum_injuries_and_deaths())
        .withColumn("casualties", col("injuries") + col("deaths"))
    )
    tiebreak_rank = row_number().over(
        Window.partitionBy("casualties").orderBy("veh_make_id")
    )
    running_total = col("total_ahead") + tiebreak_rank * col("casualties")
    return with_rank_and_totals(makes, "casualties").select(
        *makes.columns,
        (col("place") + tiebreak_rank - 1).alias("place"),
        try_divide(running_total, "grand_total").alias("cumulative_share"),
    )


def body_style_ethnicity_shares(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each ethnic group's share and rank per body style. Ties share a rank."""
    style_window = Window.partitionBy("veh_body_styl_id")
    return ethnicity_by_body_style(spark, source).select(
        "veh_body_styl_id",
        "prsn_ethnicity_id",
        col("count").alias("pair_count"),
        (col("count") / F.sum("count").over(style_window)).alias("share"),
        rank().over(style_window.orderBy(desc("count"))).cast("long").alias("place"),
    )


def alcohol_crashes_by_zip(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count distinct crashes and alcohol-related crashes per driver home ZIP code.

    A crash is alcohol-related for a driver only if alcohol was a factor for their own vehicle.
    """
    drivers = read_table(spark, source, "primary_person").filter(
        P.is_driver() & col("drvr_zip").isNotNull()
    )
    units = aggregate_flags_per_unit(
        select_unit_flags(
            read_table(spark, source, "units"), alcohol=P.involves_alcohol()
        )
    )
    return (
        distinct_keys(drivers, [*UNIT_KEY, "drvr_zip"])
        .join(units, UNIT_KEY)
        .groupBy("drvr_zip", "crash_id")
        .agg(any_row("alcohol").alias("alcohol"))
        .groupBy("drvr_zip")
        .agg(row_count("crashes"), count_if("alcohol").alias("alcohol_crashes"))
        .withColumn("alcohol_share", col("alcohol_crashes") / col("crashes"))
    )


def no_property_damage_crashes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return crashes with an insured, severely damaged vehicle and no recorded property damage."""
    severe_units = read_table(spark, source, "units").filter(
        P.has_unit_key() & P.is_insured() & P.is_severely_damaged()
    )
    damages = read_table(spark, source, "damages").select(
        "crash_id", P.reports_no_property().alias("says_none")
    )
    return (
        union_by_name(distinct_keys(severe_units, UNIT_KEY), damages)
        .groupBy("crash_id")
        .agg(
            count("unit_nbr").alias("severe_units"),
            any_row("says_none").alias("none_recorded"),
            any_row(~col("says_none")).alias("property_damaged"),
        )
        .filter((col("severe_units") > 0) & ~col("property_damaged"))
        .drop("property_damaged")
    )


def _is_valid_label(column: str) -> Column:
    return (col(column) != labels.NOT_AVAILABLE) & ~col(column).rlike(r"^[0-9]+\z")


def _most_charged_states(units: DataFrame, charges: DataFrame, k: int) -> DataFrame:
    state_col = "veh_lic_state_id"
    unit_states = distinct_keys(
        units.filter(_is_valid_label(state_col)), [*UNIT_KEY, state_col]
    )
    offences = merge_join(unit_states, group_count(charges, *UNIT_KEY), UNIT_KEY)
    states = offences.groupBy(state_col).agg(total("count").alias("offences"))
    return top_k(states, descending_order("offences", state_col), k)


def charged_speeder_makes(
    spark: SparkSession,
    source: TableSource,
    k: int = 5,
    num_states: int = TOP_STATE_COUNT,
    num_colours: int = TOP_COLOUR_COUNT,
) -> DataFrame:
    """Return the top `k` makes by distinct vehicles with a speeding charge and a licensed driver.

    The charge and the driver must belong to the same vehicle. Only vehicles in the most frequent
    colours and from the plate states with the most charges are counted.
    """
    units = read_table(spark, source, "units")
    charges = read_table(spark, source, "charges")
    speeding = charges.filter(P.is_speeding_charge())
    people = prefilter_for_join(
        read_table(spark, source, "primary_person"), speeding, UNIT_KEY
    )

    top_colours = most_frequent(
        units.filter(_is_valid_label("veh_color_id")), "veh_color_id", num_colours
    )
    top_states = _most_charged_states(units, charges, num_states)
    eligible = prefilter_for_join(units, speeding, UNIT_KEY).filter(
        col("veh_make_id").isNotNull()
    )
    eligible = semi_join_domain(eligible, top_colours, "veh_color_id")
    eligible = semi_join_domain(eligible, top_states, "veh_lic_state_id")

    licensed = marked(people.filter(P.is_driver() & P.is_licensed()), "licensed")
    speeders = aggregate_flags_per_unit(select_unit_flags(speeding), licensed).filter(
        "licensed"
    )
    vehicles = merge_join(
        distinct_keys(eligible, [*UNIT_KEY, "veh_make_id"]), speeders, UNIT_KEY
    )
    return most_frequent(vehicles, "veh_make_id", k, name="unit_count")
