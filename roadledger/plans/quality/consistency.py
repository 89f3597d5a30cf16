"""Checks for referential integrity, key uniqueness and cross-table consistency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from roadledger.functions import predicates as P
from roadledger.functions.measures import any_row, row_count, total
from roadledger.operators.aggregates import distinct_keys, group_count, union_by_name
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join
from roadledger.schemas import PERSON_KEY, RECORD_SCHEMAS, RECORD_TABLES, UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

_DEPENDENT_TABLES = [table for table in RECORD_TABLES if table != "units"]


def _match_counts(table: str) -> Column:
    """Sum a table's per-crash counts into null-key, unknown-crash, unknown-unit and matched rows."""
    rows = col(table)
    keyed = col(f"{table}_keyed")
    matched = col(f"{table}_matched")
    if "unit_nbr" not in RECORD_SCHEMAS[table].names:
        keyed = matched = rows
    valid_key_count = total(when(P.has_crash_id(), keyed))
    is_known_crash = P.has_crash_id() & col("known_crash")
    return struct(
        lit(table).alias("table_name"),
        (total(rows) - valid_key_count).alias("null_key_rows"),
        (valid_key_count - total(when(is_known_crash, keyed))).alias(
            "unknown_crash_rows"
        ),
        total(when(is_known_crash, keyed - matched)).alias("unknown_unit_rows"),
        total(when(is_known_crash, matched)).alias("matched_rows"),
    )


def orphan_rows_audit(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the rows of each dependent table that an inner join with `units` would drop, by reason.

    The keys of all tables are unioned and aggregated, first per unit and then per crash. This
    scans `units` once and avoids a join.
    """

    def read_keys(table: str) -> DataFrame:
        key_columns = [name for name in UNIT_KEY if name in RECORD_SCHEMAS[table].names]
        table_index = lit(RECORD_TABLES.index(table)).alias("origin")
        return read_table(spark, source, table).select(*key_columns, table_index)

    def sum_counts_where(condition: Column, suffix: str) -> list[Column]:
        return [
            total(when(condition, col(table))).alias(table + suffix)
            for table in _DEPENDENT_TABLES
        ]

    counts = [
        count_if(col("origin") == table_index).alias(table)
        for table_index, table in enumerate(RECORD_TABLES)
    ]
    is_known_unit = col("units") > 0
    counts_per_crash = (
        union_by_name(*map(read_keys, RECORD_TABLES))
        .groupBy(*UNIT_KEY)
        .agg(*counts)
        .groupBy("crash_id")
        .agg(
            any_row(is_known_unit).alias("known_crash"),
            *sum_counts_where(lit(True), ""),
            *sum_counts_where(P.has_unit_key(), "_keyed"),
            *sum_counts_where(P.has_unit_key() & is_known_unit, "_matched"),
        )
    )
    metrics = array(*map(_match_counts, _DEPENDENT_TABLES)).alias("figures")
    return counts_per_crash.agg(metrics).select(inline("figures"))


def unit_key_conflicts(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return duplicate unit keys and the columns in which their rows conflict."""
    value_columns = sorted(
        set(RECORD_SCHEMAS["units"].names) - {*UNIT_KEY, "received_ts"}
    )

    def name_if_conflicting(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return when(partly_null | (F.min(name) != F.max(name)), name)

    units = read_table(spark, source, "units").filter(P.has_unit_key())
    duplicate_keys = group_count(units, *UNIT_KEY, name="row_count").filter(
        col("row_count") > 1
    )
    return (
        lookup_join(
            units.select(*UNIT_KEY, *value_columns),
            checkpoint(duplicate_keys),
            UNIT_KEY,
            sparse=True,
        )
        .distinct()
        .groupBy(*UNIT_KEY, "row_count")
        .agg(
            row_count("versions"),
            array_compact(array(*map(name_if_conflicting, value_columns))).alias(
                "differing_columns"
            ),
        )
    )


def death_count_reconciliation(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return crashes whose vehicle death counts do not match the people recorded as killed."""
    death_counts = read_table(spark, source, "units").select(*UNIT_KEY, "death_cnt")
    killed = read_table(spark, source, "primary_person").filter(P.is_killed())
    return (
        union_by_name(
            death_counts, distinct_keys(killed, PERSON_KEY).withColumn("killed", lit(1))
        )
        .filter(P.has_unit_key())
        .groupBy(*UNIT_KEY)
        .agg(F.max("death_cnt").alias("death_cnt"), total("killed").alias("killed"))
        .filter((col("death_cnt") != 0) | (col("killed") != 0))
        .groupBy("crash_id")
        .agg(
            total("death_cnt").alias("counted_deaths"),
            total("killed").alias("killed_people"),
        )
        .withColumn("difference", col("counted_deaths") - col("killed_people"))
        .filter(col("difference") != 0)
    )
