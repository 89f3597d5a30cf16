"""Exact frequent itemset mining over weighted baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode, size

from roadledger.operators.aggregates import union_by_name
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join


def find_frequent_itemsets(
    baskets: DataFrame, weight_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return every itemset whose total in the first of `weight_cols` is at least `min_support`.

    `items` must be a sorted array without duplicates. Every weight column is summed per itemset,
    which MLlib's FP-growth does not support. Only frequent itemsets are extended, by one item per
    iteration, so a large basket is never expanded into all of its subsets. Baskets with the same
    prefix and remaining items are merged at each step (prefix projection; Pei et al., ICDE 2001).
    """
    weight_sums = [F.sum(weight_col).alias(weight_col) for weight_col in weight_cols]
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("items"), col("items").alias("rest"), *weight_cols
    )
    levels = []
    while True:
        extended = prefixes.select(
            "*", posexplode("rest").alias("position", "item")
        ).select(
            array_append("items", col("item")).alias("items"),
            F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
            *weight_cols,
        )
        candidates = checkpoint(
            extended.groupBy("items", "rest").agg(*weight_sums)
        ).frame
        supports = candidates.groupBy("items").agg(*weight_sums)
        frequent = checkpoint(supports.filter(col(weight_cols[0]) >= min_support))
        levels.append(frequent.frame)
        # Apriori property: a frequent itemset of size n + 1 needs n + 1 frequent subsets of size n.
        if frequent.rows <= len(levels):
            return union_by_name(*levels)
        prefixes = lookup_join(candidates, frequent, ["items"], "left_semi")
