"""Check each streaming job's output table as new files arrive, across restarts and replays."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from roadledger import labels
from roadledger.schemas import FACTOR_COLUMNS
from roadledger.sources.tables import read_table
from roadledger.streaming import alerts, ingest, sightings, totals
from roadledger.streaming.jobs import read_table_stream
from tests.support.brute_force import classify_lines
from tests.support.compare import assert_rows
from tests.support.fixtures import LARGE_DATA_SETTINGS
from tests.support.tables import read_rows, write_table


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups.items()


def unit_key(row):
    return row["crash_id"], row["unit_nbr"]


def delete_last_commit(job_dir):
    """Simulate a failure between writing a batch to the sink and committing the checkpoint."""
    latest = max(
        Path(job_dir, "progress", "commits").glob("[0-9]*"), key=lambda p: int(p.name)
    )
    latest.unlink()
    latest.with_name(f".{latest.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def check_in_waves(spark, messy_dir, tmp_path):
    """Return a helper that feeds a job randomly ordered rows and checks its output over three runs.

    Each run rebuilds the job, and each restart replays the last micro-batch.
    """

    def run_and_check(build_job, compute_expected, *tables):
        job_dir = f"{tmp_path}/job"
        ingested = {table: [] for table in tables}
        rows_by_table = {table: read_rows(messy_dir, table) for table in tables}
        for rows in rows_by_table.values():
            random.Random(1).shuffle(rows)
        for file_ids in ([0], [1, 2], [3]):
            for table in tables:
                for file_id in file_ids:
                    rows = rows_by_table[table][file_id::4]
                    write_table(tmp_path / table / f"{file_id}.parquet", table, rows)
                    ingested[table] += rows
            streams = [
                read_table_stream(spark, f"{tmp_path}/{table}", table, 1)
                for table in tables
            ]
            df = build_job(*streams, job_dir).catch_up(state_partitions=2)
            assert_rows(df, compute_expected(*ingested.values()))
            delete_last_commit(job_dir)
        assert compute_expected(*ingested.values())

    return run_and_check


def test_make_totals(check_in_waves):
    def compute_expected(units):
        result = []
        for make, rows in group_rows(units, lambda row: row["veh_make_id"]):
            counts = [(row["tot_injry_cnt"], row["death_cnt"]) for row in rows]
            casualties = [sum(pair) for pair in counts if None not in pair]
            if make not in (None, *labels.MAKE_PLACEHOLDERS):
                result.append(
                    (make, len(rows), sum(casualties) if casualties else None)
                )
        return result

    check_in_waves(totals.make_casualty_totals, compute_expected, "units")


def test_daily_totals(check_in_waves):
    def is_late(row):
        return bool(row["received_ts"]) and row["received_ts"] - row[
            "crash_ts"
        ] > timedelta(days=7)

    def compute_expected(units):
        dated_rows = [row for row in units if row["crash_ts"]]
        daily_groups = group_rows(dated_rows, lambda row: row["crash_ts"].date())
        return [
            (
                day,
                len(rows),
                sum(row["tot_injry_cnt"] or 0 for row in rows),
                sum(row["death_cnt"] or 0 for row in rows),
                sum(map(is_late, rows)),
            )
            for day, rows in daily_groups
        ]

    check_in_waves(totals.daily_casualty_totals, compute_expected, "units")


@pytest.mark.parametrize("changed", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_alcohol_zip_counts(spark, messy_dir, check_in_waves, settings, changed):
    settings(changed)
    people_df = read_table(spark, messy_dir, "primary_person")

    def compute_expected(units):
        alcohol_unit_counts = Counter(
            unit_key(row)
            for row in units
            if any(row[name] in labels.ALCOHOL_FACTORS for name in FACTOR_COLUMNS)
        )
        zip_counts = Counter()
        for person in read_rows(messy_dir, "primary_person"):
            if None not in (*unit_key(person), person["drvr_zip"]):
                zip_counts[person["drvr_zip"]] += alcohol_unit_counts[unit_key(person)]
        return (+zip_counts).items()

    check_in_waves(
        lambda df, path: totals.alcohol_zip_counts(df, people_df, path),
        compute_expected,
        "units",
    )


def test_charges_are_deduplicated(check_in_waves):
    def compute_expected(charges):
        key_columns = ("crash_id", "unit_nbr", "prsn_nbr", "charge", "citation_nbr")
        return {tuple(map(row.get, key_columns)) for row in charges}

    check_in_waves(sightings.distinct_charges, compute_expected, "charges")


def test_hit_and_run_matches_regardless_of_arrival_order(check_in_waves):
    def compute_expected(units, people):
        hit_and_run = {unit_key(row) for row in units if row["veh_hnr_fl"] == "Y"}
        licensed = {
            unit_key(r)
            for r in people
            if r["drvr_lic_type_id"] in labels.VALID_LICENCES
        }
        return [key for key in hit_and_run & licensed if None not in key]

    check_in_waves(
        sightings.hit_and_run_matches, compute_expected, "units", "primary_person"
    )


def test_fatality_alerts_are_emitted_and_updated(check_in_waves):
    def compute_expected(people):
        male_fatalities = [
            row
            for row in people
            if (row["prsn_gndr_id"], row["prsn_injry_sev_id"]) == ("MALE", "KILLED")
        ]
        result = []
        for crash_id, rows in group_rows(male_fatalities, lambda row: row["crash_id"]):
            timestamps = sorted(filter(None, (row["received_ts"] for row in rows)))
            if crash_id is not None and len(rows) > 2:
                result.append(
                    (
                        crash_id,
                        len(rows),
                        timestamps[2] if len(timestamps) > 2 else None,
                    )
                )
        return result

    check_in_waves(alerts.male_fatality_alerts, compute_expected, "primary_person")


def test_small_fatality_batch_updates_only_affected_crash(spark, tmp_path):
    fatality = {"prsn_gndr_id": "MALE", "prsn_injry_sev_id": "KILLED"}
    for batch_id, crash_ids in enumerate([[*range(500)] * 3, [7]]):
        rows = [{**fatality, "crash_id": crash_id} for crash_id in crash_ids]
        write_table(tmp_path / "in" / f"{batch_id}.parquet", "primary_person", rows)
        stream = read_table_stream(spark, f"{tmp_path}/in", "primary_person")
        job = alerts.male_fatality_alerts(stream, f"{tmp_path}/job")
        query = job.start(state_partitions=2)
        query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [1]
    assert_rows(job.table.versions.read([1]).drop("since"), [(7, 4, None)])


def test_rows_scanned_for_small_batch_do_not_grow_with_table_size(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})

    def count_scanned_rows(size):
        spark.range(0, size, 1, 1).write.parquet(f"{tmp_path}/{size}")
        keys_df = spark.createDataFrame([(5,), (size - 1,), (None,)], "id long")
        df = totals.filter_by_key_ranges(
            spark.read.parquet(f"{tmp_path}/{size}"), keys_df, "id"
        )
        assert sorted(row.id for row in df.collect()) == [5, size - 1]
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(2_000_000) <= count_scanned_rows(200_000) < 50_000


def test_ingest_validates_files_on_arrival(spark, messy_dir, tmp_path):
    lines = [
        row
        for row in read_rows(messy_dir, "csv_lines")
        if row["table_name"] == "charges"
    ]
    lines.sort(key=lambda row: row["line_nbr"])
    files = list(group_rows(lines, lambda row: row["file_id"]))
    landing_dir, job_dir, ingested = tmp_path / "landing", f"{tmp_path}/job", []
    landing_dir.mkdir()
    for new_files in (files[:2], files[2:]):
        for file_id, rows in new_files:
            missing_line_padding = "\n" * (rows[0]["line_nbr"] - 1)
            text = missing_line_padding + "".join(
                row["line_text"] + "\n" for row in rows
            )
            (landing_dir / str(file_id)).write_text(text, encoding="utf-8", newline="")
            ingested += classify_lines(rows)
        df = ingest.delivery_ingest(
            spark, str(landing_dir), job_dir, files_per_batch=3
        ).catch_up()
        assert_rows(df, [line["row"].values() for line in ingested if line["row"]])
        delete_last_commit(job_dir)

    file_id = substring_index("file_id", "/", -1).cast("long")
    assert_rows(
        ingest.quarantine(spark, job_dir).read().select(file_id, "line_nbr", "reason"),
        [
            (line["file_id"], line["line_nbr"], line["outcome"])
            for line in ingested
            if line["outcome"] not in ("accepted", "blank")
        ],
    )


def test_running_job_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    write_table(tmp_path / "in" / "0.parquet", "charges", [{"charge": "A"}] * 2)
    stream = read_table_stream(spark, f"{tmp_path}/in", "charges")
    job = sightings.distinct_charges(stream, f"{tmp_path}/job")
    query = job.start(every="100 milliseconds", state_partitions=1)
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "next.parquet", "charges", [{"charge": "A"}, {"charge": "B"}]
        )
        (tmp_path / "next.parquet").rename(tmp_path / "in" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.table.read().select("charge"), [("A",), ("B",)])
    assert spark.conf.getAll == original_conf
