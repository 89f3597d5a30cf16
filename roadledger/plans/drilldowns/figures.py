"""Intermediate aggregates, joins and rankings behind the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadledger.functions import predicates as P
from roadledger.functions.measures import sum_injuries_and_deaths
from roadledger.operators.aggregates import (
    count_groups_having,
    count_rows,
    distinct_keys,
    group_count,
    union_by_name,
)
from roadledger.operators.joins import join_on_crash, join_on_unit
from roadledger.operators.ranking import (
    descending_order,
    most_frequent,
    rank_slice,
    top_k_domain,
    top_per_group,
)
from roadledger.operators.sequences import global_row_number
from roadledger.plans.standard.analyses import (
    TOP_COLOUR_COUNT,
    TOP_STATE_COUNT,
    casualties_by_make,
)
from roadledger.schemas import UNIT_KEY
from roadledger.sources.tables import TableSource, read_table


def unit_row_count(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count all vehicle rows, as a baseline for the scalar results."""
    return count_rows(read_table(spark, source, "units"))


def people_by_licence_state(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count person rows per licence state, before the filters of analysis 5."""
    return group_count(read_table(spark, source, "primary_person"), "drvr_lic_state_id")


def units_by_make_and_style(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count vehicle rows per make and body style."""
    return group_count(
        read_table(spark, source, "units"), "veh_make_id", "veh_body_styl_id"
    )


def commonest_style_by_make(
    spark: SparkSession, source: TableSource, n: int = 1
) -> DataFrame:
    """Return the `n` most frequent body styles for each make."""
    order = descending_order("count", "veh_body_styl_id")
    return top_per_group(
        units_by_make_and_style(spark, source), ["veh_make_id"], order, n
    )


def casualties_by_body_style(spark: SparkSession, source: TableSource) -> DataFrame:
    """Sum injuries and deaths per body style, using readable column names."""
    body_style = col("veh_body_styl_id").alias("body_style")
    return (
        read_table(spark, source, "units")
        .groupBy(body_style)
        .agg(*sum_injuries_and_deaths())
    )


def makes_by_casualties(spark: SparkSession, source: TableSource) -> DataFrame:
    """Sort all makes by casualties. Analysis 6 selects three ranks from this ordering."""
    order = descending_order("total_injry_and_death_sum", "veh_make_id")
    return casualties_by_make(spark, source).orderBy(*order)


def pile_up_count(
    spark: SparkSession, source: TableSource, more_than: int = 2
) -> DataFrame:
    """Count the crashes with more than `more_than` vehicle rows."""
    units = read_table(spark, source, "units").filter(P.has_crash_id())
    return count_groups_having(units, "crash_id", more_than)


def crashes_of_size(
    spark: SparkSession,
    source: TableSource,
    low: int = 3,
    high: int = 5,
    inclusive: bool = True,
) -> DataFrame:
    """Return the crashes whose vehicle row count is between `low` and `high`."""
    count = col("count")
    crashes = group_count(
        read_table(spark, source, "units").filter(P.has_crash_id()), "crash_id"
    )
    return crashes.filter(
        count.between(low, high) if inclusive else (count > low) & (count < high)
    )


def hit_and_run_units(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return distinct hit-and-run vehicle keys, including those too incomplete for analysis 4."""
    return distinct_keys(
        read_table(spark, source, "units").filter(P.is_hit_and_run()), UNIT_KEY
    )


def injuries_with_makes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Join injury severities to makes per vehicle, with match counts that include duplicates."""
    return join_on_unit(
        read_table(spark, source, "primary_person").select(
            *UNIT_KEY, "prsn_injry_sev_id"
        ),
        read_table(spark, source, "units").select(*UNIT_KEY, "veh_make_id"),
    )


def property_entries_with_cover(spark: SparkSession, source: TableSource) -> DataFrame:
    """Join property damage rows to vehicle rows per crash, before the filters of analysis 9."""
    damages = read_table(spark, source, "damages")
    return join_on_crash(
        damages.select("crash_id", P.reports_no_property().alias("no_property")),
        read_table(spark, source, "units").select("crash_id", "fin_resp_type_id"),
    )


def speeding_triples(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count analysis 10's join matches per crash and make, before the colour and state filters."""
    return join_on_crash(
        read_table(spark, source, "charges")
        .filter(P.is_speeding_charge())
        .select("crash_id"),
        read_table(spark, source, "primary_person")
        .filter(P.is_licensed())
        .select("crash_id"),
        read_table(spark, source, "units").select("crash_id", "veh_make_id"),
    )


def _people_by_zip(spark: SparkSession, source: TableSource) -> DataFrame:
    people = read_table(spark, source, "primary_person").filter(
        col("drvr_zip").isNotNull()
    )
    return group_count(people, "drvr_zip")


def zip_league_table(spark: SparkSession, source: TableSource) -> DataFrame:
    """Rank all home ZIP codes by person row count, the exposure baseline for analysis 8."""
    return global_row_number(
        _people_by_zip(spark, source), descending_order("count", "drvr_zip")
    )


def zips_in_places(
    spark: SparkSession, source: TableSource, first: int = 3, last: int = 5
) -> DataFrame:
    """Return the ZIP codes ranked `first` to `last`, without computing the full ranking."""
    order = descending_order("count", "drvr_zip")
    return rank_slice(_people_by_zip(spark, source), order, first, last)


def commonest_charges(
    spark: SparkSession, source: TableSource, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent charge descriptions with exact counts."""
    charges = read_table(spark, source, "charges").filter(col("charge").isNotNull())
    return most_frequent(charges, "charge", k)


def common_states_and_colours(
    spark: SparkSession,
    source: TableSource,
    num_states: int = TOP_STATE_COUNT,
    num_colours: int = TOP_COLOUR_COUNT,
) -> DataFrame:
    """Return the plate states and colours included in analysis 10, with their overall ranks."""
    units = read_table(spark, source, "units")
    domains = [
        top_k_domain(units, column, k).select(lit(column), column, "count", "place")
        for column, k in (
            ("veh_lic_state_id", num_states),
            ("veh_color_id", num_colours),
        )
    ]
    return union_by_name(
        *[
            domain.toDF("column_name", "label", "unit_rows", "place")
            for domain in domains
        ]
    )
