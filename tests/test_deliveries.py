"""Tests for validating and ingesting delivered files. Malformed lines are synthetic."""

from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, substring_index, transform

from roadledger.functions.csv_fields import field_value, split_record
from roadledger.schemas import RECORD_TABLES
from roadledger.sources.deliveries import delivery_audit, ingest_deliveries
from roadledger.sources.record_store import RecordStore
from roadledger.sources.stored_tables import BatchTable
from roadledger.sources.tables import read_table
from roadledger.sources.text_files import read_delivered_files
from tests.support.brute_force import accepted_tables, classify_lines, parse_record
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


def expected_quarantine_rows(classified):
    return [
        (
            line["table_name"],
            line["file_id"],
            line["line_nbr"],
            line["outcome"],
            line["line_text"],
        )
        for line in classified
        if line["outcome"] not in ("accepted", "blank")
    ]


def test_split_record_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\n', repeat=length)
    ]
    lines += ['"' + 'long "" text, ' * 50_000 + '",end', '"",' * 20_000]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in df.select(
        "line", transform(split_record(col("line")), field_value)
    ).collect():
        expected = parse_record(line)
        assert fields == (expected and [text or None for text in expected]), line


def test_messy_files_cover_every_outcome_for_every_table(messy_dir):
    classified = classify_lines(read_rows(messy_dir, "csv_lines"))
    assert len(
        {(line["table_name"], line["outcome"]) for line in classified}
    ) == 5 * len(RECORD_TABLES)


def test_delivery_audit_accounts_for_every_line(spark, data_dir):
    line_numbers = defaultdict(list)
    for line in classify_lines(read_rows(data_dir, "csv_lines")):
        line_numbers[line["table_name"], line["file_id"], line["outcome"]].append(
            line["line_nbr"]
        )
    expected = [
        (*key, len(numbers), min(numbers)) for key, numbers in line_numbers.items()
    ]
    assert_rows(delivery_audit(spark, data_dir), expected)


@pytest.mark.parametrize("table", ["units", "charges"])
def test_ingest_stores_valid_rows_and_quarantines_invalid_rows(
    spark, data_dir, tmp_path, table
):
    lines = read_rows(data_dir, "csv_lines")
    classified = [line for line in classify_lines(lines) if line["table_name"] == table]
    accepted = [line for line in classified if line["row"]]
    assert_rows(
        ingest_deliveries(spark, data_dir, table, str(tmp_path)),
        [
            (line["file_id"], line["line_nbr"], *line["row"].values())
            for line in accepted
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/{table}_quarantine.parquet"),
        expected_quarantine_rows(classified),
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "long.csv": [
            f"{n},{'x' * (n % 7)}\r" if n % 50 else "" for n in range(1, 2000)
        ],
        "wide.csv": ["head", "y" * 9000, "a\rb"],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
    lines_df = read_delivered_files(spark, str(tmp_path), "damages")
    assert_rows(
        lines_df.select(substring_index("file_id", "/", -1), "line_nbr", "line_text"),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )


def assert_store_is_complete(store, tables_dir):
    lines = read_rows(tables_dir, "csv_lines")
    expected_summary = []
    for (name, table_df), appended in zip(
        store.tables().items(), accepted_tables(lines).values()
    ):
        rows = read_rows(tables_dir, name) + appended
        records_df = table_df.drop("file_id", "line_nbr")
        assert_rows(records_df, [map(row.get, records_df.columns) for row in rows])
        expected_summary.append(
            (
                name,
                len(rows),
                len(appended),
                len({r["crash_id"] for r in rows} - {None}),
            )
        )
    assert_rows(store.summary(), expected_summary)
    quarantine_df = store.quarantine().withColumn(
        "file_id", col("file_id").cast("long")
    )
    assert_rows(quarantine_df, expected_quarantine_rows(classify_lines(lines)))


def test_seed_and_append_are_idempotent(spark, messy_dir, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    lines_df = read_table(spark, messy_dir, "csv_lines")
    store.seed(messy_dir)
    assert store.append(lines_df.filter("file_id >= 12")) == 30
    store.seed(messy_dir)
    assert store.append(lines_df) == 24
    assert store.append(lines_df) == 0
    assert_store_is_complete(store, messy_dir)


@pytest.mark.parametrize("failing_part", ["charges", "ledger"])
def test_interrupted_load_commits_nothing_and_can_be_resumed(
    spark, messy_dir, tmp_path, monkeypatch, failing_part
):
    store = RecordStore(spark, str(tmp_path))
    lines_df = read_table(spark, messy_dir, "csv_lines")
    store.seed(messy_dir)
    initial_summary = store.summary().collect()
    original_write = BatchTable.write

    def write_or_fail(table, *args):
        if table.path.endswith(failing_part):
            raise InterruptedError
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", write_or_fail)
        store.append(lines_df)
    assert_rows(store.summary(), initial_summary)

    resumed_store = RecordStore(spark, str(tmp_path))
    resumed_store.append(lines_df.filter("table_name = 'damages'"))
    resumed_store.append(lines_df)
    assert_store_is_complete(resumed_store, messy_dir)
