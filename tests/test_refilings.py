"""Tests for refiling impact against the standard SQL on tables deduplicated in plain Python."""

from roadledger.plans.quality.refilings import refiling_impact
from tests.support.brute_force import expected_report_rows
from tests.support.compare import assert_rows
from tests.support.tables import write_tables


def latest(rows, key_cols, order_cols):
    rows = sorted(
        rows, key=lambda row: [(row[col] is not None, row[col]) for col in order_cols]
    )
    latest_by_key = {tuple(map(row.get, key_cols)): row for row in rows}
    null_key_rows = {
        tuple(row.items()) for row in rows if None in map(row.get, key_cols)
    }
    return [row for key, row in latest_by_key.items() if None not in key] + list(
        map(dict, null_key_rows)
    )


def deduplicate_rows(rows):
    return map(dict, {tuple({**row, "received_ts": None}.items()) for row in rows})


def figures(tables_dir):
    return {
        (number, *labels): value
        for number, _, *labels, value in expected_report_rows(tables_dir)
    }


def test_rows_with_null_keys_are_not_counted_as_refilings(spark, tmp_path):
    units = [
        {
            "crash_id": crash_id,
            "unit_nbr": unit_nbr,
            "veh_body_styl_id": "MOTORCYCLE",
            "vin": vin,
        }
        for crash_id, unit_nbr, vin in [
            (1, 1, "A"),
            (None, 1, "B"),
            (None, 1, "C"),
            (2, None, "D"),
        ]
    ]
    impact_df = refiling_impact(spark, write_tables(tmp_path, units=units), "2")
    assert_rows(impact_df, [(2, None, None, 4, 4)])
