"""Counts and sums. All use partial aggregation, so a hot key shuffles only one row per task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadledger.functions.measures import any_row, row_count, total


def count_rows(df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return a single row with the row count as `value`. Unlike `DataFrame.count`, this is lazy.

    If `weight_col` is given, each row is weighted by that column.
    """
    return df.agg(
        total(weight_col).alias("value") if weight_col else row_count("value")
    )


def group_count(df: DataFrame, *keys: Column | str, name: str = "count") -> DataFrame:
    """Count rows grouped by `keys`, including groups with null keys."""
    return df.groupBy(*keys).agg(row_count(name))


def group_sum(
    df: DataFrame, *keys: str, of: Column | str, name: str = "count"
) -> DataFrame:
    """Sum `of` grouped by `keys`. Null values are ignored, and an all-null group returns null."""
    return df.groupBy(*keys).agg(F.sum(of).alias(name))


def count_groups_having(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return a single row whose `value` is the number of keys with more than `threshold` rows."""
    return count_rows(group_count(df, key).filter(col("count") > threshold))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `keys`, including those with nulls."""
    return df.select(*keys).distinct()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the union aligns tables by key in a single shuffle, without join fan-out.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def flags_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Return one row per fully non-null key of the first DataFrame, with flags from all inputs.

    Each DataFrame has the key columns and any number of boolean columns. A flag is true if it is
    true in any row with that key, and false otherwise.
    """
    base_df, *other_dfs = dfs
    combined = (
        union_by_name(base_df.withColumn("_listed", lit(True)), *other_dfs)
        if other_dfs
        else base_df
    )
    for key in keys:
        combined = combined.filter(col(key).isNotNull())
    flags = [any_row(name).alias(name) for name in combined.columns if name not in keys]
    aggregated = combined.groupBy(*keys).agg(*flags)
    return aggregated.filter("_listed").drop("_listed") if other_dfs else aggregated
