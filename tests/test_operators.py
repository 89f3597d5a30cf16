"""Tests comparing operators and column functions with their plain Spark or Python equivalents."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from roadledger.functions.measures import checked_sum
from roadledger.functions.scalars import floor_divide, lenient_int_cast
from roadledger.operators import joins
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.graphs import connected_components
from roadledger.operators.joins import counted_join, lookup_join, salted_join
from roadledger.operators.ranking import (
    descending_order,
    rank_slice,
    with_rank_and_totals,
)
from roadledger.operators.sequences import global_row_number, number_rows
from roadledger.session import broadcast_limit
from tests.support.brute_force import components
from tests.support.compare import assert_rows, to_tuples
from tests.support.fixtures import LARGE_DATA_SETTINGS


@pytest.fixture(autouse=True)
def as_if_large(settings):
    settings({**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "8"})


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 997)
    return spark.range(0, 20_000, 1, 4).select(key.alias("key"), "id")


def test_lenient_int_cast_parses_only_valid_integers(spark):
    cases = {
        "07": 7,
        " +5\t": 5,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
        "12\n": 12,
    }
    invalid = ["2147483648", "1.5", "1e3", "9X", "NA", "", " ", "-", "٣", "\x011", None]
    cases |= dict.fromkeys(invalid)
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows(df.select("text", lenient_int_cast(col("text"))), cases.items())


def test_floor_division_is_exact(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 2**62 + 5, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in values], "n long")
    assert_rows(
        df.select(floor_divide(col("n"), 10)), [(value // 10,) for value in values]
    )


def test_counted_join_avoids_row_explosion(spark):
    keys_df = spark.range(1_000_000).select(lit(1).alias("key"))
    assert_rows(counted_join(["key"], keys_df, keys_df, keys_df), [(1, 10**18)])


def test_count_overflow_raises_even_without_ansi_mode(spark, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    keys_df = spark.range(2_200_000).select(lit(1).alias("key"))
    counts_df = spark.range(2).select(lit(2**62).alias("matches"))
    for df in (
        counted_join(["key"], keys_df, keys_df, keys_df),
        counts_df.agg(checked_sum("matches")),
    ):
        with pytest.raises(PySparkException, match="overflowed"):
            df.collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_rows = [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, note string")
    joined_df = salted_join(skewed, lookup_df, ["key"], how, rows_per_lane=100)
    assert_rows(joined_df, to_tuples(skewed.join(lookup_df, "key", how)))


@pytest.mark.parametrize("filter_words", [4, joins.MAX_FILTER_WORDS])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_lookup_join_matches_plain_join(
    spark, skewed, monkeypatch, how, filter_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    lookup_rows = [(0, "a"), (None, "b"), *[(key, "c") for key in range(0, 2000, 20)]]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, note string")
    joined_df = lookup_join(skewed, checkpoint(lookup_df), ["key"], how, sparse=True)
    assert_rows(joined_df, to_tuples(skewed.join(lookup_df, "key", how)))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = salted_join(
        skewed, spark.range(997).toDF("key"), ["key"], "left", rows_per_lane=100
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(
    ("threshold", "salted"), [("1MB", False), ("10k", True), ("-1", True)]
)
def test_only_small_lookups_are_broadcast(spark, skewed, settings, threshold, salted):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    lookup = checkpoint(
        spark.range(100).toDF("key").withColumn("text", lit("x" * 1000))
    )
    assert (lookup.rows, lookup.size > broadcast_limit(spark)) == (100, salted)
    plan = (
        lookup_join(skewed, lookup, ["key"])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert ("_lane" in plan) == salted


def test_number_rows_matches_window_row_number_and_lag(skewed):
    df = skewed.withColumn("time", col("id") % 3)
    order = [desc("time"), asc("id")]
    window = Window.partitionBy("key").orderBy(*order)
    assert_rows(
        number_rows(df, ["key"], order).select(
            "id", "place", col("previous.id").alias("last")
        ),
        to_tuples(df.select("id", row_number().over(window), lag("id").over(window))),
    )


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_global_row_numbers_are_consecutive_from_one(spark, size):
    numbered_df = global_row_number(spark.range(size), [desc("id")])
    assert_rows(numbered_df, [(value, size - value) for value in range(size)])


def test_tied_groups_share_rank_and_totals(spark):
    groups_df = spark.createDataFrame(
        [(5, "a"), (5, "b"), (2, "c"), (-1, "d")], "n long, name string"
    )
    assert_rows(
        with_rank_and_totals(groups_df, "n").drop("n"),
        [("a", 1, 0, 11), ("b", 1, 0, 11), ("c", 3, 10, 11), ("d", 4, 12, 11)],
    )


def test_rank_slice_sorts_nulls_last(spark):
    rows = [(1, "a"), (1, None), (0, "b"), (None, "c")]
    df = spark.createDataFrame(rows[::-1], "n int, name string")
    assert_rows(
        rank_slice(df, descending_order("n", "name"), 2, 9), rows[1:], ordered=True
    )
    with pytest.raises(ValueError, match="not a range"):
        rank_slice(df, descending_order("n"), 0, 2)


@pytest.mark.parametrize("chunk_edges", [200, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, chunk_edges
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(3)
    ids = rng.sample(range(-(2**61), 2**61), 6000)
    chain_ids = ids[:2000]
    star_ids = ids[2000:4000]
    random_ids = ids[4000:]
    edges = [
        *zip(chain_ids, chain_ids[1:]),
        *((max(star_ids), leaf) for leaf in star_ids),
    ]
    edges += [(rng.choice(random_ids), rng.choice(random_ids)) for _ in range(1000)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), chunk_edges
    )
    assert_rows(
        components_df, components({node for edge in edges for node in edge}, edges)
    )
