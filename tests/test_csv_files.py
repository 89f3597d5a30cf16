"""Test CSV reading and writing. The edge-case strings are synthetic."""

import csv
from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException

from roadledger.plans.quality.profiles import column_inventory, inferred_layout
from roadledger.schemas import RECORD_SCHEMAS, RECORD_TABLES
from roadledger.sources.catalog import load_catalog
from roadledger.sources.csv_files import read_csv, scan_csv, write_csv
from roadledger.sources.tables import read_table
from tests.support.brute_force import empty_strings_to_null
from tests.support.compare import assert_rows
from tests.support.shuffles import shuffled_bytes
from tests.support.tables import parse_utc, read_rows, write_tables

DAMAGES = {"damages": RECORD_SCHEMAS["damages"].names}


def write_file(path, text):
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_special_character_combinations_round_trip(spark, tmp_path):
    alphabet = 'a ",\\\n\r\t#é\N{BYTE ORDER MARK}\0'
    texts = [
        "".join(chars) for size in (1, 2, 3) for chars in product(alphabet, repeat=size)
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(rows, "first string, number int, last string")
    write_csv(df, str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), df.schema), rows)

    written_texts = []
    for part_file in sorted(tmp_path.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == ["FIRST", "NUMBER", "LAST"]
        written_texts += [record[0] for record in records]
    assert sorted(written_texts) == sorted([*texts, ""])


def test_all_tables_round_trip_with_reversed_columns(spark, data_dir, tmp_path):
    manifest = {name: str(tmp_path / name) for name in RECORD_TABLES}
    for name, path in manifest.items():
        df = read_table(spark, data_dir, name)
        write_csv(df.select(df.columns[::-1]), path)
    for name, df in load_catalog(spark, manifest).items():
        assert df.schema == RECORD_SCHEMAS[name]
        assert_rows(
            df,
            [row.values() for row in empty_strings_to_null(read_rows(data_dir, name))],
        )


def test_export_overwrites_previous_export(spark, tmp_path):
    write_csv(spark.range(0, 100, 1, 4), str(tmp_path))
    write_csv(spark.range(2), str(tmp_path))
    assert_rows(scan_csv(spark, str(tmp_path)), [(0,), (1,)])


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_file(tmp_path / "notes.txt", "keep me")
    for path in (str(tmp_path), notes_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_resolves_columns_by_name_and_ignores_extra_columns(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}Damaged_Property,Office No.,CRASH_ID\r\n"A, B",x,007\r\nNA,,\r\n'
    manifest = {
        "damages_data": write_file(tmp_path / "d.csv", text),
        "java": {"unrelated": 1},
    }
    assert_rows(
        load_catalog(spark, manifest, DAMAGES)["damages"], [(7, "A, B"), (None, "NA")]
    )


def test_resolves_table_name_aliases(spark, tmp_path):
    manifest = {"endorse_data": write_file(tmp_path / "e.csv", "CRASH_ID\n1\n")}
    tables = load_catalog(spark, manifest, {"endorsements": ["crash_id"]})
    assert_rows(tables["endorsements"], [(1,)])


@pytest.fixture
def small_blocks(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.mark.parametrize(
    ("breaks", "ending"), [("", "\r\n"), ("\r", "\n"), ("\n\r", "\n"), ("\n\r", "\r\n")]
)
def test_large_file_is_split_into_multiple_partitions(
    spark, tmp_path, small_blocks, breaks, ending
):
    alphabet = 'é ",\\#\0\N{BYTE ORDER MARK}' + breaks
    texts = ["".join(chars) for chars in product(alphabet, repeat=4)] + [
        alphabet * 4000
    ]
    rows = [*enumerate(texts), (None, None)]
    with open(tmp_path / "d.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [DAMAGES["damages"], *rows, []]
        )
    df = load_catalog(spark, {"damages": tmp_path / "d.csv"}, DAMAGES)["damages"]
    assert df.rdd.getNumPartitions() > 4
    assert_rows(df, rows)


def test_multiline_fields_trigger_no_extra_jobs_on_open(spark, tmp_path, small_blocks):
    def count_jobs_to_open(filename, field):
        path = write_file(
            tmp_path / filename, "CRASH_ID,DAMAGED_PROPERTY\n" + f'7,"{field}"\n' * 10
        )
        spark.sparkContext.setJobGroup(path, "")
        read_csv(spark, path, RECORD_SCHEMAS["damages"])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))

    assert count_jobs_to_open("broken.csv", "GATE\n" * 1000) == count_jobs_to_open(
        "whole.csv", "GATE " * 1000
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_reassembles_multiline_records_without_python_udfs(
    spark, tmp_path, small_blocks, settings, capsys, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [(1, "GATE\n" * 5000), (2, "FENCE"), (3, 'A\n\n"B"\nC'), (4, "D\nE")]
    for filename in ("a.csv", "b.csv"):
        with open(tmp_path / filename, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([DAMAGES["damages"], *rows])
    df = read_csv(spark, str(tmp_path), RECORD_SCHEMAS["damages"])
    assert_rows(df, rows * 2)
    df.explain()
    plan = capsys.readouterr().out
    assert (
        "Physical Plan" in plan and "InArrow" not in plan and "EvalPython" not in plan
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_sparse_multiline_records_do_not_shuffle_entire_file(
    spark, tmp_path, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        (n, "GATE\n\nPOST" if 5_000 <= n < 5_070 else "FENCE " * 20)
        for n in range(20_000)
    ]
    path = tmp_path / "d.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([DAMAGES["damages"], *rows])
    df = read_csv(spark, str(path), RECORD_SCHEMAS["damages"])
    assert shuffled_bytes(df) < path.stat().st_size / 4
    assert_rows(df, rows)


@pytest.mark.parametrize("name_lines", [1, 5000])
def test_header_can_span_lines_and_blocks(spark, tmp_path, small_blocks, name_lines):
    column_name = "NOTE\n" * name_lines
    path = write_file(
        tmp_path / "d.csv", f'CRASH_ID,"{column_name}",DAMAGED_PROPERTY\n7,x,FENCE\n'
    )
    assert_rows(read_csv(spark, path, RECORD_SCHEMAS["damages"]), [(7, "FENCE")])


@pytest.mark.parametrize("block_size", ["128m", "40k", "2k"])
@pytest.mark.parametrize(
    ("lines", "outcome"),
    [
        ('7,"A\r\nB"\r\n8,"C\rD"\r\n\r\n', [(7, "A\r\nB"), (8, "C\rD")]),
        ('7,6" PIPE\r\n', "quote is stray or never closed"),
        ('7,6" PIPE\r\n8,9" PIPE\r\n', "quote is stray or never closed"),
        ('7,"OPEN\r\n', "quote is stray or never closed"),
        ("7,FENCE, GATE\r\n", "does not have 2 fields: 7,FENCE, GATE"),
        ("7\r\n", "does not have 2 fields: 7"),
    ],
)
def test_parse_outcome_is_independent_of_split_size(
    spark, tmp_path, settings, block_size, lines, outcome
):
    settings({"spark.sql.files.maxPartitionBytes": block_size})
    padding = "1,FENCE\r\n" * 2500
    path = write_file(
        tmp_path / "d.csv", f"CRASH_ID,DAMAGED_PROPERTY\r\n{padding}{lines}{padding}"
    )
    if isinstance(outcome, str):
        with pytest.raises((ValueError, PySparkException), match=f"d.csv: .*{outcome}"):
            load_catalog(spark, {"damages": path}, DAMAGES)["damages"].count()
    else:
        df = load_catalog(spark, {"damages": path}, DAMAGES)["damages"]
        assert_rows(df, outcome + [(1, "FENCE")] * 5000)


def test_errors_identify_missing_table_input_or_column(spark, tmp_path):
    with pytest.raises(ValueError, match="no entry for table damages"):
        load_catalog(spark, {}, DAMAGES)
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(FileNotFoundError, match="no input for table damages"):
            load_catalog(spark, {"damages": str(path)}, DAMAGES)
    with pytest.raises(ValueError, match="damaged_property"):
        load_catalog(
            spark, {"damages": write_file(tmp_path / "d.csv", "CRASH_ID\n1\n")}, DAMAGES
        )


def test_invalid_number_raises_even_without_ansi_mode(spark, tmp_path, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    manifest = {
        "damages": write_file(
            tmp_path / "d.csv", "CRASH_ID,DAMAGED_PROPERTY\n1x,FENCE\n"
        )
    }
    with pytest.raises(PySparkException, match="crash_id is bigint but holds 1x"):
        load_catalog(spark, manifest, DAMAGES)["damages"].collect()


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", "CRASH_ID,DAMAGED_PROPERTY\n1,2\n")
    write_file(tmp_path / "b.csv", "DAMAGED_PROPERTY,CRASH_ID\n3,4\n")
    with pytest.raises(PySparkException, match="the header differs"):
        load_catalog(spark, {"damages": str(tmp_path)}, DAMAGES)["damages"].collect()


def test_scan_csv_infers_narrowest_compatible_type(spark, tmp_path):
    columns = {
        "small": ("int", "+7", "-2147483648"),
        "large": ("bigint", "1", "2147483648"),
        "huge": ("string", "1", "9223372036854775808"),
        "share no.": ("double", "1", "2.5e-3"),
        "code": ("string", "1", "1D"),
        "script": ("string", "1", "٣"),
        "padded": ("string", "1", " 2"),
        "placeholder": ("string", "1", "NA"),
        "flag": ("boolean", "true", "FALSE"),
        "day": ("date", "2024-02-29", ""),
        "no_day": ("string", "2024-02-29", "2023-02-29"),
        "time": ("timestamp", "2024-02-29", "2024-02-29T10:00:00Z"),
        "unused": ("string", "", ""),
    }
    expected_types, repeated_row, last_row = zip(*columns.values())
    text = "".join(
        ",".join(row) + "\n" for row in [columns, *[repeated_row] * 2000, last_row]
    )
    df = scan_csv(spark, write_file(tmp_path / "any.csv", text))
    assert df.dtypes == list(zip(columns, expected_types))
    assert df.first().day == date(2024, 2, 29)
    assert_rows(
        inferred_layout(df.select("small", "large", "`share no.`", "day", "unused")),
        [
            (1, "small", "int", 2001),
            (2, "large", "bigint", 2001),
            (3, "share no.", "other", 2001),
            (4, "day", "other", 2000),
            (5, "unused", "other", 0),
        ],
    )


def test_column_inventory_handles_empty_tables_and_dst_overlap(spark, tmp_path):
    # Both instants are 01:30 in the session time zone because of the DST transition.
    timestamps = [
        parse_utc("2023-11-05T06:30:00"),
        parse_utc("2023-11-05T07:30:00"),
        None,
    ]
    folder = write_tables(
        tmp_path, charges=[{"charge": "A", "received_ts": ts} for ts in timestamps]
    )
    tables = {
        "charges": read_table(spark, folder, "charges").select("charge", "received_ts"),
        "damages": read_table(spark, folder, "damages").select("crash_id"),
    }
    assert_rows(
        column_inventory(tables),
        [
            ("charges", "charge", "string", 3, 3, 1),
            ("charges", "received_ts", "timestamp", 3, 2, 2),
            ("damages", "crash_id", "bigint", 0, 0, 0),
        ],
    )
