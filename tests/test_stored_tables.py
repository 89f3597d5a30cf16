"""Tests for incrementally updated tables and the shared storage folder."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from roadledger.plans.marts.current_units import CurrentUnits
from roadledger.schemas import BIGINT, RECORD_SCHEMAS, TEXT, struct
from roadledger.sources import storage
from roadledger.sources.archive import YearArchive
from roadledger.sources.stored_tables import BatchTable, KeyedTable, SnapshotTable
from roadledger.sources.tables import read_table, replace_table
from tests.support.compare import assert_rows, to_tuples
from tests.support.shuffles import shuffled_bytes
from tests.support.stages import rows_read
from tests.support.tables import parse_utc, read_rows, write_table, write_tables

SCHEMA = struct(key=BIGINT, note=TEXT)


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def make_keyed_table(spark, table_dir):
    return KeyedTable(BatchTable(spark, str(table_dir), SCHEMA), ["key"])


def test_write_once_skips_committed_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    for batch_id, note in ((9, "first"), (10, "second"), (10, "replayed")):
        table.write_once(rows(spark, (batch_id, note)), batch_id)
    assert_rows(table.read(), [(9, "first"), (10, "second")])

    snapshots = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert_rows(snapshots.read(), [(10, "second")])
    assert snapshots.superseded() == [f"{tmp_path}/batch=9"]


def test_small_upserts_are_compacted_without_rewriting_base_batch(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(
        spark.range(50_000).select(col("id").alias("key"), lit("old").alias("note"))
    )
    for i in range(5):
        table.upsert(rows(spark, (1, f"change {i}"), (-i, "new")))
    changed_rows = [(1, "change 4"), *[(-i, "new") for i in range(5)]]
    assert_rows(table.read().filter("note != 'old'"), changed_rows)
    assert table.superseded() == [f"{tmp_path}/batch={i}" for i in (1, 2, 3, 4)]

    table.compact()
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1
    assert table.read().count() == 50_004


def test_merging_one_vehicle_writes_one_row(spark, sample_dir, tmp_path):
    units_df = read_table(spark, sample_dir, "units")
    table = CurrentUnits(spark, str(tmp_path))
    table.merge(units_df, 0)
    existing_files = set(tmp_path.rglob("*.parquet"))
    table.merge(units_df.dropna().limit(1), 1)
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 1


def test_uncommitted_upsert_leaves_previous_version_readable(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(rows(spark, (1, "old")))
    table.upsert(rows(spark, (1, "lost"), (11, "lost")))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_rows(table.read(), [(1, "old")])
    table.upsert(rows(spark, (2, "new")))
    assert_rows(table.read(), [(1, "old"), (2, "new")])
    assert table.superseded() == []


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1, 0)])
def test_merge_keeps_latest_record_regardless_of_batch_order(
    spark, messy_dir, tmp_path, order
):
    records = read_rows(messy_dir, "units")
    random.Random(len(order)).shuffle(records)
    table = CurrentUnits(spark, f"{tmp_path}/table")
    for batch_id in order:
        write_table(tmp_path / f"{batch_id}.parquet", "units", records[batch_id::3])
        table.merge(spark.read.parquet(f"{tmp_path}/{batch_id}.parquet"), batch_id)

    def sort_key(row):
        cols = [
            "received_ts",
            "death_cnt",
            "tot_injry_cnt",
            "veh_make_id",
            "veh_dmag_scl_1_id",
        ]
        return [
            (row[name] is not None, row[name])
            for name in cols + RECORD_SCHEMAS["units"].names
        ]

    latest = {
        (row["crash_id"], row["unit_nbr"]): row for row in sorted(records, key=sort_key)
    }
    assert_rows(
        table.read(), [row.values() for key, row in latest.items() if None not in key]
    )
    null_key_rows = [
        row for row in records if None in (row["crash_id"], row["unit_nbr"])
    ]
    assert_rows(table.quarantine(), [row.values() for row in null_key_rows])


def test_column_pruning_returns_same_rows_with_smaller_shuffle(
    spark, messy_dir, tmp_path
):
    units_df = read_table(spark, messy_dir, "units")
    table = CurrentUnits(spark, str(tmp_path))
    leading_columns = ["crash_id", "unit_nbr", "received_ts", "death_cnt"]
    assert_rows(table.read(*leading_columns), [])
    table.merge(units_df, 0)
    assert_rows(
        table.read(*leading_columns), to_tuples(table.read().select(leading_columns))
    )

    # Later batches tie with the first on timestamp; their rows are identical apart from nulls.
    table.merge(units_df.withColumn("death_cnt", lit(None).cast("int")), 1)
    table.merge(units_df.withColumn("vin", lit(None).cast("string")), 2)
    for columns in (
        leading_columns,
        ["veh_make_id"],
        ["vin", "crash_id"],
        ["unit_nbr"],
    ):
        assert_rows(table.read(*columns), to_tuples(table.read().select(columns)))
    unpruned_bytes = shuffled_bytes(table.read().select(leading_columns))
    assert shuffled_bytes(table.read(*leading_columns)) < unpruned_bytes / 3


def test_interrupted_year_close_archives_nothing_until_retried(spark, tmp_path):
    times = [
        (1, "2022-12-31T23:59:00"),
        (1, "2024-01-01T00:00:00"),
        (2, "2023-01-01T00:00:00"),
    ]
    units = [
        {"crash_id": crash_id, "crash_ts": parse_utc(ts)} for crash_id, ts in times
    ]
    archive = YearArchive(spark, f"{tmp_path}/archive")
    archive.seed(
        write_tables(tmp_path / "given", units=units, damages=[*units, {"crash_id": 3}])
    )
    archive.close(2022)
    (tmp_path / "archive" / "closings" / "batch=1" / "_SUCCESS").unlink()
    assert (archive.live("damages").count(), archive.archived("damages").count()) == (
        4,
        0,
    )
    archive.close(2022)
    assert_rows(archive.archived("damages", 2022), [(1, None)] * 2)
    assert_rows(archive.live("damages"), [(2, None), (3, None)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_later_year_close_does_not_rewrite_open_years(
    spark, tmp_path, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    # Crash 1 has rows in two years and one with a null timestamp. Only crash 2 falls in 1999.
    records = [(crash_id, 2022 + crash_id % 3) for crash_id in range(3, 93)]
    records += [(1, 2023), (1, 2024), (2, 1999), (None, 2022)]
    units = [
        {"crash_id": n, "crash_ts": parse_utc(f"{year}-06-01T00:00:00")}
        for n, year in records
    ]
    units.append({"crash_id": 1})
    archive = YearArchive(spark, f"{tmp_path}/archive")
    archive.seed(write_tables(tmp_path / "given", units=units, damages=units))
    archive.close(2022)
    existing_files = set(tmp_path.rglob("shelf=*/*.parquet"))
    archive.close(2023)
    (tmp_path / "archive" / "closings" / "batch=2" / "_SUCCESS").unlink()
    assert (archive.live("units").count(), archive.archived("units").count()) == (
        64,
        31,
    )
    archive.close(2023)

    ids_by_year = {1999: [2], 2022: range(3, 93, 3), 2023: [1, 1, 1, *range(4, 93, 3)]}
    for table in ("units", "damages"):
        assert_rows(
            archive.live(table).select("crash_id"), zip([None, *range(5, 93, 3)])
        )
        for year, crash_ids in ids_by_year.items():
            assert_rows(
                archive.archived(table, year).select("crash_id"), zip(crash_ids)
            )
    new_files = set(tmp_path.rglob("shelf=*/*.parquet")) - existing_files
    assert sum(pq.read_metadata(f).num_rows for f in new_files) == 2 * (
        len(ids_by_year[2023]) + 1
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_year_close_does_not_rescan_units_per_year(
    spark, tmp_path, settings, monkeypatch, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    # Saturate the Bloom filter so that many false positives also reach the join.
    monkeypatch.setattr("roadledger.operators.joins.MAX_FILTER_WORDS", 1)
    # Ten common years, plus more rare years than a task's open file limit. Every row is duplicated.
    years = {n: 2015 + n % 10 for n in range(1000)} | {n: n for n in range(1900, 1930)}
    records = [*years.items(), (0, 2024), (None, 2015)]
    units = [
        {"crash_id": n, "crash_ts": parse_utc(f"{y}-06-01T00:00:00")}
        for n, y in records
    ]
    units = [*units, {"crash_id": 1}, {"crash_id": -1}, {}] * 2
    archive = YearArchive(spark, f"{tmp_path}/archive")
    archive.seed(write_tables(tmp_path / "given", units=units))

    scan_count = rows_read(spark, lambda: archive.close(2016)) // len(units)
    assert 1 <= scan_count <= 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert spark.conf.get("spark.sql.optimizer.plannedWrite.enabled") == "true"

    def get_crash_ids(target_years):
        return [
            (r.get("crash_id"),)
            for r in units
            if years.get(r.get("crash_id")) in target_years
        ]

    assert_rows(
        archive.live("units").select("crash_id"),
        get_crash_ids([None, *range(2017, 2025)]),
    )
    assert_rows(
        archive.archived("units").select("crash_id"), get_crash_ids(range(1900, 2017))
    )
    for year in (1900, 1929, 2015, 2016):
        assert_rows(
            archive.archived("units", year).select("crash_id"), get_crash_ids([year])
        )


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    df = replace_table(rows(spark, (1, "old")), path)
    with pytest.raises(Exception, match="unreadable"):
        replace_table(
            df.withColumn("note", raise_error("unreadable").cast("string")), path
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]
    assert_rows(replace_table(df.withColumn("key", col("key") + 1), path), [(2, "old")])


def test_scratch_folder_is_created_in_shared_folder_and_removed_on_exit(spark):
    with storage.scratch_folder(spark, "test") as path:
        assert path.startswith(storage.get_shared_folder(spark)) and storage.exists(
            spark, path
        )
    assert not storage.exists(spark, path)
    assert storage.exists(spark, storage.get_shared_folder(spark))


def make_stub_session(master, **conf):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_setting_is_required_outside_local_mode():
    session = make_stub_session(
        "yarn", **{storage.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert storage.get_shared_folder(session) == "hdfs:///shared"
    assert Path(storage.get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(make_stub_session("yarn"))
