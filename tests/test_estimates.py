"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import coalesce, col, length, when

from roadledger.plans.estimates import sketches
from tests.support.compare import run_sql, to_tuples


def assert_counts_are_close(estimates_df, exact_rows):
    estimated_counts = {tuple(key): count for *key, count in to_tuples(estimates_df)}
    exact_counts = {tuple(key): count for *key, count in exact_rows}
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_distinct_crashes_are_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH keyed AS (FROM units WHERE crash_id IS NOT NULL)
        SELECT 'make', veh_make_id, count(DISTINCT crash_id) FROM keyed GROUP BY 2
        UNION ALL SELECT 'state', veh_lic_state_id, count(DISTINCT crash_id) FROM keyed GROUP BY 2
        UNION ALL SELECT 'all', NULL, count(DISTINCT crash_id) FROM keyed
    """
    estimates_df = sketches.approx_crashes_by_make_and_state(spark, data_dir)
    assert_counts_are_close(estimates_df, to_tuples(run_sql(data_dir, exact_sql)))


def test_approx_yearly_vehicles_uses_compact_stored_sketches(spark, data_dir, tmp_path):
    exact_sql = """
        SELECT year(utc), veh_make_id, count(DISTINCT month(utc)), count(DISTINCT vin)
        FROM (SELECT *, make_timestamp(epoch_us(crash_ts)) AS utc FROM units)
        WHERE utc IS NOT NULL AND length(vin) = 17
        GROUP BY 1, 2
    """
    estimates_df = sketches.approx_yearly_vehicles(spark, data_dir, str(tmp_path))
    assert_counts_are_close(estimates_df, to_tuples(run_sql(data_dir, exact_sql)))
    assert all(str(tmp_path) in path for path in estimates_df.inputFiles())
    assert spark.read.parquet(str(tmp_path)).filter(length("sketch") > 17_000).isEmpty()


def test_approx_delay_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT veh_lic_state_id,
          list_sort(list((epoch_us(received_ts) - epoch_us(crash_ts)) / 3.6e9))
        FROM units WHERE received_ts >= crash_ts GROUP BY 1
    """
    delays_by_state = dict(to_tuples(run_sql(data_dir, exact_sql)))
    for state, row_count, *quantiles in to_tuples(
        sketches.approx_report_delay_quantiles(spark, data_dir)
    ):
        delays = delays_by_state.pop(state)
        assert row_count == len(delays) and quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            assert delay in delays
            assert bisect_right(delays, delay) / row_count >= probability - 0.005
            assert bisect_left(delays, delay) / row_count <= probability + 0.005
    assert not delays_by_state


def assert_frequent_texts(estimates, exact_counts):
    estimates = dict(to_tuples(estimates))
    total = sum(exact_counts.values())
    assert {
        text for text, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for text, count in estimates.items():
        assert (
            exact_counts[text] >= 0.004 * total
            and abs(count - exact_counts[text]) <= 0.001 * total
        )


def test_approx_frequent_charges_are_within_tolerance(spark, data_dir):
    exact_sql = (
        "SELECT charge, count(*) FROM charges WHERE charge IS NOT NULL GROUP BY 1"
    )
    estimates_df = sketches.approx_frequent_charges(spark, data_dir)
    assert_frequent_texts(estimates_df, dict(to_tuples(run_sql(data_dir, exact_sql))))


def test_approx_frequent_charges_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    charge = (
        when(bucket < 50, "AT THE LINE")
        .when(bucket < 89, "UNDER")
        .when(bucket < 3000, "COMMON")
    )
    charges_df = spark.range(0, 400_000, 1, 4).select(
        coalesce(charge, col("id").cast("string")).alias("charge")
    )
    estimates_df = sketches.approx_frequent_charges(spark, {"charges": charges_df})
    assert_frequent_texts(
        estimates_df, dict(to_tuples(charges_df.groupBy("charge").count()))
    )
