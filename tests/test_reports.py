"""End-to-end tests for the report job through the library API and the CLI."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from roadledger.cli import main
from roadledger.jobs import discover_batch_jobs
from roadledger.plans.standard import reports
from roadledger.schemas import RECORD_TABLES
from roadledger.sources.csv_files import write_csv
from roadledger.sources.tables import read_table
from tests.support.brute_force import empty_strings_to_null, expected_report_rows
from tests.support.compare import assert_rows
from tests.support.tables import read_rows, write_tables

HEADERS = {
    "analysis_3.csv": "VEH_MAKE_ID,count",
    "analysis_5.csv": "DRVR_LIC_STATE_ID,count",
    "analysis_6.csv": "VEH_MAKE_ID,TOTAL_INJRY_AND_DEATH_SUM",
    "analysis_7.csv": "VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID,count",
    "analysis_8.csv": "DRVR_ZIP,count",
    "analysis_10.csv": "VEH_MAKE_ID,count",
    "single_value_answers.csv": "Analysis No.,description,value",
}


@pytest.fixture(scope="module")
def inputs(spark, messy_dir, tmp_path_factory):
    manifest = {name: str(tmp_path_factory.mktemp(name)) for name in RECORD_TABLES}
    for name, path in manifest.items():
        write_csv(read_table(spark, messy_dir, name), path)
    return manifest


@pytest.fixture(scope="module")
def expected(messy_dir, tmp_path_factory):
    tables = {
        name: empty_strings_to_null(read_rows(messy_dir, name))
        for name in RECORD_TABLES
    }
    return expected_report_rows(
        write_tables(tmp_path_factory.mktemp("after-csv"), **tables)
    )


def contents(directory):
    return {path.name: path.read_text() for path in Path(directory).iterdir()}


def test_full_run_requires_licence_tables(spark, inputs, tmp_path):
    incomplete_inputs = {
        name: path for name, path in inputs.items() if name != "endorsements"
    }
    for manifest, expected_error in (
        (incomplete_inputs, "no entry for table endorsements"),
        (
            inputs | {"restrictions": f"{tmp_path}/absent"},
            "no input for table restrictions",
        ),
        (inputs | {"restrictions": inputs["endorsements"]}, "drvr_lic_restric_id"),
    ):
        with pytest.raises((ValueError, FileNotFoundError), match=expected_error):
            reports.run_reports(spark, manifest, tmp_path)
    assert contents(tmp_path) == {}


def test_cli_run_persists_quarantine_table(spark, messy_dir, tmp_path):
    main(f"run ingest_deliveries --tables {messy_dir} --output {tmp_path}/out".split())
    assert (
        spark.read.parquet(f"{tmp_path}/out-files/units_quarantine.parquet").count() > 0
    )


def test_empty_tables_produce_zero_counts_and_header_only_files(
    spark, empty_dir, tmp_path
):
    reports.write_reports(spark, empty_dir, tmp_path)
    assert contents(tmp_path)["analysis_7.csv"] == HEADERS["analysis_7.csv"] + "\n"
    expected_rows = [(number, 1, None, None, 0) for number in (1, 2, 4, 9)]
    assert_rows(reports.read_reports(spark, tmp_path), expected_rows)


def test_failed_analysis_publishes_no_reports(spark, messy_dir, tmp_path):
    (tmp_path / "analysis_5.csv").write_text("earlier")
    failing_expr = raise_error("unreadable").cast("string")
    tables = {
        "primary_person": read_table(spark, messy_dir, "primary_person"),
        "units": read_table(spark, messy_dir, "units").withColumn(
            "veh_make_id", failing_expr
        ),
    }
    with pytest.raises(Exception, match="unreadable"):
        reports.write_reports(spark, tables, tmp_path, "1,5,6")
    assert contents(tmp_path) == {"analysis_5.csv": "earlier"}


def test_selection_and_outputs_are_validated_before_reading_inputs(spark, tmp_path):
    with pytest.raises(ValueError, match="no analysis 'x'"):
        reports.run_reports(spark, {}, tmp_path, "4,x")
    with pytest.raises(ValueError, match="no entry for analysis_6"):
        reports.run_reports(
            spark, {}, {reports.SUMMARY: str(tmp_path / "s.csv")}, "4,6"
        )
    assert contents(tmp_path) == {}


def test_cli_loads_and_queries_files(spark, tmp_path, capsys):
    (tmp_path / "new").mkdir()
    (tmp_path / "new" / "a.csv").write_text(
        "damaged_property,crash_id\nFENCE,1\nFENCE,x\n"
    )
    for expected_count in (1, 0):
        main(f"load damages --files {tmp_path}/new --store {tmp_path}/store".split())
        assert capsys.readouterr().out == f"{expected_count} new files loaded\n"
    main(
        f"run damaged_property_terms --store {tmp_path}/store --output {tmp_path}/out".split()
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("FENCE", 1, 1, 0)])


def test_cli_list_describes_every_job(capsys):
    main(["list"])
    assert capsys.readouterr().out.splitlines()[::2] == list(discover_batch_jobs())


@pytest.mark.parametrize(
    "line", ["report --inputs i --outputs o -n 11", "run nothing --tables t"]
)
def test_cli_exits_with_error_message_on_invalid_arguments(line, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert capsys.readouterr().err.startswith("roadledger: no ")
