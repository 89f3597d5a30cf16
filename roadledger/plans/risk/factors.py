"""Rankings and frequent itemsets of crash contributing factors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    sort_array,
    when,
)

from roadledger.functions import predicates as P
from roadledger.functions.measures import any_row, min_count_for_share, row_count
from roadledger.functions.scalars import contributing_factors
from roadledger.operators.aggregates import distinct_keys, group_count
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.itemsets import find_frequent_itemsets
from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import with_rank_and_totals
from roadledger.sources.tables import TableSource, read_table


def _explode_factors(spark: SparkSession, source: TableSource) -> DataFrame:
    """Explode each vehicle's factors into rows, keeping null factors only if it had a death."""
    factor = explode(array(*contributing_factors())).alias("factor")
    return (
        read_table(spark, source, "units")
        .filter(P.has_crash_id())
        .select("crash_id", P.has_deaths().alias("fatal"), factor)
        .filter(col("factor").isNotNull() | col("fatal"))
    )


def contributing_factor_ranking(spark: SparkSession, source: TableSource) -> DataFrame:
    """Rank factors by distinct crash count, with the count and share of fatal crashes."""
    factor_counts = (
        _explode_factors(spark, source)
        .groupBy("crash_id", "factor")
        .agg(any_row("fatal").alias("fatal"))
        # Each window partition has one row per factor, regardless of the crash's vehicle count.
        .withColumn("fatal", bool_or("fatal").over(Window.partitionBy("crash_id")))
        .filter(col("factor").isNotNull())
        .groupBy("factor")
        .agg(row_count("crashes"), count_if("fatal").alias("fatal_crashes"))
        .withColumn("fatal_share", col("fatal_crashes") / col("crashes"))
    )
    return with_rank_and_totals(factor_counts, "crashes").select(
        *factor_counts.columns, "place"
    )


def frequent_factor_sets(
    spark: SparkSession,
    source: TableSource,
    min_share: float = 0.0002,
    min_crashes: int = 5,
) -> DataFrame:
    """Find the factor sets whose support across crashes meets both `min_share` and `min_crashes`.

    A factor below the minimum support cannot be in a frequent itemset. Pruning those first keeps
    the basket small even for the largest crash.
    """
    crashes = distinct_keys(
        read_table(spark, source, "units").filter(P.has_crash_id()), ["crash_id"]
    )
    min_support = max(min_crashes, min_count_for_share(min_share, crashes.count()))
    factor_rows = _explode_factors(spark, source)
    candidate_factors = group_count(factor_rows, "factor").filter(
        col("count") >= min_support
    )
    item = when(col("count").isNotNull(), col("factor"))
    baskets = (
        lookup_join(factor_rows, checkpoint(candidate_factors), ["factor"], "left")
        .groupBy("crash_id")
        .agg(
            sort_array(collect_set(item)).alias("items"),
            any_row("fatal").alias("fatal"),
        )
        .groupBy("items")
        .agg(row_count("crashes"), count_if("fatal").alias("fatal_crashes"))
    )
    itemsets = find_frequent_itemsets(
        baskets, ["crashes", "fatal_crashes"], min_support
    )
    return itemsets.withColumnRenamed("items", "factors")
