"""Physical plan checks for performance problems that small test tables would not expose."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, lpad, sequence

from roadledger.plans.followups import questions
from roadledger.plans.marts import wide_tables
from roadledger.plans.quality.consistency import unit_key_conflicts
from roadledger.plans.standard import analyses
from roadledger.plans.standard.registry import ANALYSES
from roadledger.plans.statements import load_job_sql
from roadledger.schemas import RECORD_SCHEMAS, UNIT_KEY
from roadledger.sources.deliveries import accepted_rows, validate_lines
from roadledger.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.fixtures import LARGE_DATA_SETTINGS
from tests.support.shuffles import shuffled_bytes

# Maps each analysis that joins people to vehicles to the table that is not pre-aggregated.
UNIT_JOINS = {
    analyses.no_airbag_fatal_makes: "units",
    analyses.top_ethnicity_by_body_style: "units",
    analyses.alcohol_zip_codes: "primary_person",
}
SKEW_JOIN_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

parametrize_analyses = pytest.mark.parametrize(
    "analysis", ANALYSES, ids=lambda analysis: analysis.run.__name__
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@parametrize_analyses
def test_building_an_analysis_triggers_no_spark_job(spark, sample_dir, analysis):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(analysis.report, "")
    analysis.run(spark, sample_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not tracker.getJobIdsForGroup(analysis.report)


@parametrize_analyses
def test_scans_read_only_the_declared_columns(spark, sample_dir, settings, analysis):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = physical_plan(analysis.run(spark, sample_dir))
    scans = re.findall(r"/(\w+)\.parquet\].*ReadSchema: struct<(.*)>", plan)
    assert {table for table, _ in scans} == set(analysis.reads)
    for table, schema in scans:
        assert set(re.findall(r"(\w+):", schema)) <= set(analysis.reads[table])


@parametrize_analyses
def test_only_large_side_of_unit_join_is_shuffled_unaggregated(
    spark, sample_dir, settings, analysis
):
    settings(LARGE_DATA_SETTINGS)
    nodes = physical_plan(analysis.run(spark, sample_dir)).splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "- Exchange " in node
    ]
    unaggregated = [
        node
        for node in shuffle_inputs
        if not re.search("HashAggregate|WindowGroupLimit", node)
    ]
    assert len(unaggregated) == (analysis.run in UNIT_JOINS), unaggregated


@pytest.mark.parametrize("job", UNIT_JOINS)
def test_unit_join_shuffles_large_side_once_and_splits_skewed_partition(
    spark, sample_dir, settings, job
):
    settings(
        SKEW_JOIN_SETTINGS | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    )
    tables = {
        name: read_table(spark, sample_dir, name)
        for name in ("primary_person", "units")
    }
    nodes = physical_plan(job(spark, tables)).split("SortMergeJoin")[1].splitlines()
    large_side_nodes = [node for node in nodes if node.lstrip().startswith(":")]
    assert sum("Exchange" in node for node in large_side_nodes) == 1
    assert sum("Exchange" in node for node in nodes) == 3

    large_df = tables[UNIT_JOINS[job]]
    hot_key_df = large_df.withColumns(
        {"crash_id": lit(1).cast("long"), "unit_nbr": lit(1)}
    )
    replicated_df = hot_key_df.withColumn(
        "copy", explode(sequence(lit(1), lit(5)))
    ).drop("copy")
    result_df = job(spark, tables | {UNIT_JOINS[job]: large_df.union(replicated_df)})
    result_df.collect()
    assert "skew=true" in physical_plan(result_df)


def test_bucketed_tables_are_joined_without_a_shuffle(
    spark, messy_dir, settings, tmp_path
):
    settings(LARGE_DATA_SETTINGS)
    tables = {}
    for name in ("units", "primary_person"):
        writer = read_table(spark, messy_dir, name).write.bucketBy(4, *UNIT_KEY)
        writer.saveAsTable(f"bucketed_{name}", path=str(tmp_path / name))
        tables[name] = spark.table(f"bucketed_{name}")
    for job in (
        analyses.top_ethnicity_by_body_style,
        questions.hit_and_run_by_licence_type,
    ):
        assert "hashpartitioning(crash_id" not in physical_plan(job(spark, tables))
        assert_matches_sql(job(spark, tables), messy_dir, load_job_sql(job))


def test_filters_are_pushed_down_to_scans(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = physical_plan(analyses.speeding_makes(spark, sample_dir))
    assert "StringContains(charge,SPEED)" in plan and "In(drvr_lic_type_id" in plan


def test_states_and_colours_are_ranked_in_one_pass(spark, sample_dir, settings):
    settings({**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": "10000"})
    result_df = analyses.speeding_makes(spark, sample_dir)
    result_df.collect()
    final_plan = physical_plan(result_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan.*/units\.parquet", final_plan)) == 2


def test_person_vehicle_join_splits_skewed_partition(
    spark, sample_dir, settings, monkeypatch
):
    settings(SKEW_JOIN_SETTINGS)
    people_df, units_df = (
        read_table(spark, sample_dir, name) for name in ("primary_person", "units")
    )
    hot_key_df = units_df.withColumns(
        {"crash_id": lit(1).cast("long"), "unit_nbr": lit(1)}
    )
    monkeypatch.setattr(wide_tables, "replace_table", lambda df, path: df)
    tables = {
        "primary_person": people_df,
        "units": units_df.union(hot_key_df).union(hot_key_df),
    }
    joined_df = wide_tables.person_vehicle_table(spark, tables, "unused")
    joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)


def test_delivery_table_filter_is_pushed_down_to_scan(spark, sample_dir, settings):
    settings({**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": "10000"})
    validated_df = validate_lines(read_table(spark, sample_dir, "csv_lines"))
    (scan,) = re.findall(
        "FileScan.*line_text:string",
        physical_plan(accepted_rows(validated_df, "damages")),
    )
    assert "EqualTo(table_name,damages)" in scan


def test_conflict_check_shuffles_only_keys_for_non_duplicate_units(spark, settings):
    settings(LARGE_DATA_SETTINGS)
    row_count, vin_length = 5_000, 1_000
    units_df = spark.range(row_count).select(
        (col("id") % (row_count - 20)).alias("crash_id"),
        lit(1).alias("unit_nbr"),
        lpad(col("id").cast("string"), vin_length, "0").alias("vin"),
    )
    conflicts_df = unit_key_conflicts(
        spark, {"units": units_df.to(RECORD_SCHEMAS["units"])}
    )
    assert shuffled_bytes(conflicts_df) < row_count * vin_length / 4
    assert_rows(conflicts_df, [(crash_id, 1, 2, 2, ["vin"]) for crash_id in range(20)])
