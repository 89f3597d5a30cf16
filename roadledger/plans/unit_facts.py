"""Shared helpers for computing boolean flags per unit (vehicle) and counting them by label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit

from roadledger.functions.measures import row_count
from roadledger.operators.aggregates import distinct_keys, flags_by_key
from roadledger.operators.joins import merge_join
from roadledger.schemas import UNIT_KEY


def select_unit_flags(df: DataFrame, **flags: Column) -> DataFrame:
    """Select the unit key and the given conditions as boolean columns."""
    return df.select(*UNIT_KEY, *[flag.alias(name) for name, flag in flags.items()])


def marked(df: DataFrame, flag_name: str) -> DataFrame:
    """Select the unit key of every row, with the column `flag_name` set to true."""
    return select_unit_flags(df, **{flag_name: lit(True)})


def aggregate_flags_per_unit(*dfs: DataFrame) -> DataFrame:
    """Return one row per unit in the first DataFrame; a flag is true if any input row sets it."""
    return flags_by_key(UNIT_KEY, *dfs)


def count_units_by(
    label: str, labelled_df: DataFrame, unit_flags: DataFrame
) -> DataFrame:
    """Count distinct units per label, in total (`unit_count`) and per flag (`<flag>_units`).

    `unit_flags` comes from `aggregate_flags_per_unit`. A unit with several labels is counted
    under each.
    """
    flags = [name for name in unit_flags.columns if name not in UNIT_KEY]
    return (
        merge_join(distinct_keys(labelled_df, [*UNIT_KEY, label]), unit_flags, UNIT_KEY)
        .groupBy(label)
        .agg(
            row_count("unit_count"),
            *[count_if(name).alias(f"{name}_units") for name in flags],
        )
    )
