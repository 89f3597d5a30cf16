"""Ranking operators. Ties are always broken by a key, so results never depend on partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
)

from roadledger.functions.scalars import lenient_int_cast
from roadledger.operators.aggregates import group_count, group_sum
from roadledger.operators.checkpoints import checkpoint


def descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Build the ranking sort order: measure descending, then tiebreakers ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tiebreakers)]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows. Each task keeps only its local top `k`, avoiding a full sort."""
    return df.orderBy(*order).limit(k)


def rank_slice(
    df: DataFrame, order: Sequence[Column], first: int, last: int
) -> DataFrame:
    """Return the rows ranked `first` to `last` (1-based, inclusive), or as many as exist."""
    if not 1 <= first <= last:
        raise ValueError(
            f"places {first} to {last} are not a range that starts at 1 or later"
        )
    return df.orderBy(*order).offset(first - 1).limit(last - first + 1)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the top `n` rows of each group, with the row number as `place`.

    Spark also applies the limit before the shuffle, so a large group sends only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _count_by_keys(
    df: DataFrame, keys: Sequence[str], name: str, weight: str | None
) -> DataFrame:
    if weight:
        return group_sum(df, *keys, of=weight, name=name)
    return group_count(df, *keys, name=name)


def most_frequent(
    df: DataFrame, column: str, k: int, name: str = "count", weight: str | None = None
) -> DataFrame:
    """Return the `k` most frequent values of `column` with their counts.

    `weight` names a column holding the number of rows that each input row represents.
    """
    return top_k(
        _count_by_keys(df, [column], name, weight), descending_order(name, column), k
    )


def _top_k_domain_from_counts(counts: DataFrame, column: str, k: int) -> DataFrame:
    order = descending_order("count", column)
    ranked = top_k(counts, order, k).withColumn(
        "place", F.row_number().over(Window.orderBy(order))
    )
    return ranked.filter(
        col(column).isNotNull() & lenient_int_cast(col(column)).isNull()
    )


def top_k_domain(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the `k` most frequent values with their `count` and rank (`place`).

    Nulls and numeric codes are dropped after ranking and are not replaced, so ranks can have gaps.
    """
    return _top_k_domain_from_counts(group_count(df, column), column, k)


def top_k_domains(
    df: DataFrame, k_by_column: Mapping[str, int], weight: str | None = None
) -> dict[str, DataFrame]:
    """Compute `top_k_domain` for several columns, each with its own `k`.

    All results share one aggregation over the columns, so a query using them scans `df` only once.
    See `most_frequent` for `weight`.
    """
    joint_counts = _count_by_keys(df, list(k_by_column), "count", weight)
    return {
        column: _top_k_domain_from_counts(
            group_sum(joint_counts, column, of=col("count"), name="count"), column, k
        )
        for column, k in k_by_column.items()
    }


def with_rank_and_totals(groups: DataFrame, measure: str) -> DataFrame:
    """Rank by a descending integer measure, adding `place`, `total_ahead` and `grand_total`.

    Ties share a rank. Only the distinct measure values are sorted in a single task. Counts that sum
    to n have at most sqrt(2n) distinct values, so that sort stays small for any number of groups.
    """
    groups = checkpoint(groups).frame
    preceding_window = Window.orderBy(desc(measure)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_total = col(measure) * col("_tied")
    ranks = group_count(groups, measure, name="_tied").select(
        measure,
        (coalesce(F.sum("_tied").over(preceding_window), lit(0)) + 1).alias("place"),
        coalesce(F.sum(rank_total).over(preceding_window), lit(0)).alias("total_ahead"),
        F.sum(rank_total).over(full_window).alias("grand_total"),
    )
    return groups.join(ranks, measure)
