"""Wide tables that denormalise the record tables at person, crash and vehicle grain.

Persisted tables are written to `path`, which defaults to a session-scoped temporary folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_set, count, lit, sort_array

from roadledger.functions import predicates as P
from roadledger.functions.measures import any_row, sum_injuries_and_deaths
from roadledger.functions.scalars import casualties
from roadledger.operators.aggregates import distinct_keys, union_by_name
from roadledger.operators.joins import merge_join
from roadledger.schemas import PERSON_KEY, UNIT_KEY
from roadledger.sources import storage
from roadledger.sources.tables import TableSource, read_table, replace_table

# Maps each array column of `unit_case_files` to its source table and column.
_CASE_LISTS = {
    "charge_list": ("charges", "charge"),
    "endorsement_list": ("endorsements", "drvr_lic_endors_id"),
    "restriction_list": ("restrictions", "drvr_lic_restric_id"),
}


def person_vehicle_table(
    spark: SparkSession, source: TableSource, path: str | None = None
) -> DataFrame:
    """Join person rows to vehicle rows on the unit key, then write and return the table.

    Both shuffles feed the join directly, which is the plan shape that adaptive query execution
    (AQE) needs to split skewed partitions on either side.
    """
    people = read_table(spark, source, "primary_person").select(
        *PERSON_KEY,
        "prsn_type_id",
        "prsn_gndr_id",
        "prsn_injry_sev_id",
        "prsn_airbag_id",
        "prsn_ethnicity_id",
        "drvr_lic_type_id",
        "drvr_zip",
    )
    vehicles = read_table(spark, source, "units").select(
        *UNIT_KEY,
        "veh_make_id",
        "veh_body_styl_id",
        "veh_hnr_fl",
        casualties().alias("casualties"),
    )
    path = path or storage.create_session_folder(spark, "person-vehicles")
    return replace_table(people.join(vehicles, UNIT_KEY), path)


def crash_summary_table(
    spark: SparkSession, source: TableSource, path: str | None = None
) -> DataFrame:
    """Write and return a table with one row of counts and flags per crash.

    The four tables are unioned and aggregated once, so join fan-out cannot inflate the counts.
    """
    present = lit(True)
    unioned = union_by_name(
        read_table(spark, source, "units").select(
            "crash_id",
            present.alias("unit"),
            "tot_injry_cnt",
            "death_cnt",
            P.is_hit_and_run().alias("hit_and_run"),
            P.involves_alcohol().alias("alcohol"),
        ),
        read_table(spark, source, "primary_person").select(
            "crash_id", present.alias("person")
        ),
        read_table(spark, source, "charges").select(
            "crash_id",
            present.alias("charge"),
            P.is_speeding_charge().alias("speeding"),
        ),
        read_table(spark, source, "damages").select(
            "crash_id", present.alias("damage")
        ),
    )
    row_types = ("unit", "person", "charge", "damage")
    counts = [count(row_type).alias(f"{row_type}_rows") for row_type in row_types]
    flags = [
        any_row(flag).alias(flag) for flag in ("hit_and_run", "alcohol", "speeding")
    ]
    by_crash = unioned.filter(P.has_crash_id()).groupBy("crash_id")
    path = path or storage.create_session_folder(spark, "crash-summary")
    return replace_table(
        by_crash.agg(*counts, *sum_injuries_and_deaths(), *flags), path
    )


def unit_case_files(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each vehicle's distinct charges, endorsements and restrictions as sorted arrays.

    Values are deduplicated before the shuffle, so a vehicle's aggregation state is no larger than
    its result.
    """
    case_files = distinct_keys(
        read_table(spark, source, "units").filter(P.has_unit_key()), UNIT_KEY
    )
    for name, (table, column) in _CASE_LISTS.items():
        sorted_values = sort_array(collect_set(column)).alias(name)
        values_per_unit = (
            read_table(spark, source, table).groupBy(*UNIT_KEY).agg(sorted_values)
        )
        case_files = merge_join(case_files, values_per_unit, UNIT_KEY, "left")
    return case_files.withColumns(
        {name: coalesce(name, array()) for name in _CASE_LISTS}
    )
