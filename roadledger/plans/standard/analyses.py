"""The ten standard analyses.

Input rows are not deduplicated: duplicates are counted again and fan out in joins. The jobs in
`plans.followups` compute the same metrics over distinct crashes, vehicles and people.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger import labels
from roadledger.functions import predicates as P
from roadledger.functions.measures import checked_sum
from roadledger.functions.scalars import casualties
from roadledger.operators.aggregates import count_groups_having, count_rows, group_sum
from roadledger.operators.joins import (
    count_matches,
    join_on_crash,
    prefilter_for_join,
    semi_join_domain,
    weighted_join,
)
from roadledger.operators.ranking import (
    descending_order,
    most_frequent,
    rank_slice,
    top_k,
    top_k_domains,
    top_per_group,
)
from roadledger.plans.standard.tallies import read_preaggregate_or_table
from roadledger.plans.unit_facts import (
    select_unit_flags,
    marked,
    aggregate_flags_per_unit,
)
from roadledger.schemas import UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

TOP_STATE_COUNT = 25
TOP_COLOUR_COUNT = 10


def male_fatality_crashes(
    spark: SparkSession, source: TableSource, more_than: int = 2
) -> DataFrame:
    """Analysis 1: count crashes with more than `more_than` male fatality records."""
    people, _ = read_preaggregate_or_table(spark, source, "primary_person", by="fate")
    return count_groups_having(
        people.filter(P.is_male() & P.is_killed()), "crash_id", more_than
    )


def two_wheelers(spark: SparkSession, source: TableSource) -> DataFrame:
    """Analysis 2: count vehicle rows with a motorcycle body style."""
    units, weight = read_preaggregate_or_table(spark, source, "units", by="kind")
    return count_rows(units.filter(P.is_motorcycle()), weight)


def no_airbag_fatal_makes(
    spark: SparkSession, source: TableSource, k: int = 5
) -> DataFrame:
    """Analysis 3: return the top `k` makes by driver deaths where the airbag did not deploy."""
    people, _ = read_preaggregate_or_table(spark, source, "primary_person", by="fate")
    deaths = people.filter(P.is_driver_killed_without_airbag())
    units = read_table(spark, source, "units").filter(P.has_known_make())
    make_counts = count_matches(units, deaths, UNIT_KEY, "veh_make_id")
    return top_k(make_counts, descending_order("count", "veh_make_id"), k)


def licensed_hit_and_run(spark: SparkSession, source: TableSource) -> DataFrame:
    """Analysis 4: count distinct hit-and-run vehicles with a licensed occupant."""
    hit_and_run_units = read_table(spark, source, "units").filter(P.is_hit_and_run())
    licensed = read_table(spark, source, "primary_person").filter(P.is_licensed())
    unit_flags = aggregate_flags_per_unit(
        select_unit_flags(hit_and_run_units),
        marked(prefilter_for_join(licensed, hit_and_run_units, UNIT_KEY), "licensed"),
    )
    return count_rows(unit_flags.filter("licensed"))


def top_non_female_state(
    spark: SparkSession, source: TableSource, k: int = 1
) -> DataFrame:
    """Analysis 5: return the top `k` licence states by people whose recorded gender is not female."""
    people, weight = read_preaggregate_or_table(
        spark, source, "primary_person", by="fate"
    )
    people = people.filter(
        (col("prsn_gndr_id") != labels.FEMALE)
        & (col("drvr_lic_state_id") != labels.OTHER_STATE)
    )
    return most_frequent(people, "drvr_lic_state_id", k, weight=weight)


def casualties_by_make(spark: SparkSession, source: TableSource) -> DataFrame:
    """Sum injuries and deaths for each known make. Rows with either count null add nothing."""
    units, _ = read_preaggregate_or_table(spark, source, "units", by="kind")
    units = units.filter(P.has_known_make())
    return group_sum(
        units, "veh_make_id", of=casualties(), name="total_injry_and_death_sum"
    )


def casualty_make_ranks(
    spark: SparkSession, source: TableSource, first: int = 3, last: int = 5
) -> DataFrame:
    """Analysis 6: return the makes ranked `first` to `last` by injuries plus deaths."""
    order = descending_order("total_injry_and_death_sum", "veh_make_id")
    return rank_slice(casualties_by_make(spark, source), order, first, last)


def ethnicity_by_body_style(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count person-vehicle pairs by body style (including placeholders) and known ethnicity."""
    people = read_table(spark, source, "primary_person").filter(P.has_known_ethnicity())
    units = read_table(spark, source, "units").select(*UNIT_KEY, "veh_body_styl_id")
    pairs = weighted_join(
        units, people.select(*UNIT_KEY, "prsn_ethnicity_id"), UNIT_KEY
    )
    groups = pairs.groupBy("veh_body_styl_id", "prsn_ethnicity_id")
    return groups.agg(checked_sum("matches").alias("count"))


def top_ethnicity_by_body_style(
    spark: SparkSession, source: TableSource, n: int = 1
) -> DataFrame:
    """Analysis 7: return the `n` most frequent occupant ethnicities for each known body style."""
    counts = ethnicity_by_body_style(spark, source).filter(P.has_known_body_style())
    order = descending_order("count", "prsn_ethnicity_id")
    return top_per_group(counts, ["veh_body_styl_id"], order, n).drop("place")


def alcohol_zip_codes(
    spark: SparkSession, source: TableSource, k: int = 5
) -> DataFrame:
    """Analysis 8: return the top `k` home ZIPs of people in vehicles with alcohol as a factor."""
    people = read_table(spark, source, "primary_person").filter(
        col("drvr_zip").isNotNull()
    )
    alcohol_units = read_table(spark, source, "units").filter(P.involves_alcohol())
    zip_counts = count_matches(people, alcohol_units, UNIT_KEY, "drvr_zip")
    return top_k(zip_counts, descending_order("count", "drvr_zip"), k)


def insured_severe_damage(spark: SparkSession, source: TableSource) -> DataFrame:
    """Analysis 9: count insured, severely damaged vehicle rows with no property damage reported.

    A vehicle row counts once for each no-damage entry in its crash.
    """
    units = read_table(spark, source, "units").filter(
        P.is_insured() & P.is_severely_damaged()
    )
    no_damage_rows = read_table(spark, source, "damages").filter(
        P.reports_no_property()
    )
    joined = join_on_crash(units.select("crash_id"), no_damage_rows.select("crash_id"))
    return joined.agg(checked_sum("matches").alias("value"))


def ordinary_looking_units(
    spark: SparkSession,
    source: TableSource,
    states: int = TOP_STATE_COUNT,
    colours: int = TOP_COLOUR_COUNT,
) -> DataFrame:
    """Return vehicle rows whose plate state and colour are both among the most frequent overall."""
    units = read_table(spark, source, "units")
    weighted_units, weight = read_preaggregate_or_table(
        spark, source, "units", by="looks"
    )
    domains = top_k_domains(
        weighted_units, {"veh_lic_state_id": states, "veh_color_id": colours}, weight
    )
    for column, domain in domains.items():
        units = semi_join_domain(units, domain, column)
    return units.select(*UNIT_KEY, "veh_make_id", "veh_lic_state_id", "veh_color_id")


def speeding_makes(
    spark: SparkSession,
    source: TableSource,
    k: int = 5,
    states: int = TOP_STATE_COUNT,
    colours: int = TOP_COLOUR_COUNT,
) -> DataFrame:
    """Analysis 10: return the top `k` makes in crashes with speeding charges and licensed people.

    A vehicle with a common colour and plate state counts once for every combination of a speeding
    charge and a licensed person in its crash, regardless of which vehicle they belong to.
    """
    speeding_charges = (
        read_table(spark, source, "charges")
        .filter(P.is_speeding_charge())
        .select("crash_id")
    )
    licensed = read_table(spark, source, "primary_person").filter(P.is_licensed())
    units = ordinary_looking_units(spark, source, states, colours)
    joined = join_on_crash(
        speeding_charges,
        prefilter_for_join(licensed, speeding_charges, ["crash_id"]).select("crash_id"),
        prefilter_for_join(units, speeding_charges, ["crash_id"]).select(
            "crash_id", "veh_make_id"
        ),
    )
    make_counts = joined.groupBy("veh_make_id").agg(
        checked_sum("matches").alias("count")
    )
    return top_k(make_counts, descending_order("count", "veh_make_id"), k)
