"""Test gzip-compressed CSV exports. The edge-case strings are synthetic."""

import csv
import gzip

from pyspark.sql.functions import col, when

from roadledger.sources.csv_files import read_csv, write_csv
from tests.support.compare import assert_rows, to_tuples


def test_compressed_export_reduces_size_round_trips_and_caps_rows_per_file(
    spark, tmp_path
):
    note_col = when(col("id") % 1000 == 999, ' é "A",\r\nB ').otherwise(
        "FENCE AND GATE POST"
    )
    df = spark.range(0, 60_000, 1, 1).withColumn("note", note_col)
    write_csv(df, str(tmp_path), compressed=True)
    assert_rows(read_csv(spark, str(tmp_path), df.schema), to_tuples(df))

    row_counts = []
    for part_file in sorted(tmp_path.glob("part-*")):
        text = gzip.decompress(part_file.read_bytes()).decode()
        header, *records = csv.reader(text.splitlines(keepends=True), strict=True)
        assert header == ["ID", "NOTE"] and part_file.stat().st_size < len(text) / 4
        row_counts.append(len(records))
    assert row_counts == [50_000, 10_000]
