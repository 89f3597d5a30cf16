"""Compare the graph, frequent itemset and fuzzy matching jobs with brute-force references."""

import pytest

from roadledger.plans.risk.factors import frequent_factor_sets
from roadledger.plans.texts.wordings import charge_spelling_map
from roadledger.plans.vehicles.networks import (
    hit_and_run_link_distance,
    vehicle_crash_networks,
)
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.tables import read_rows, vin, write_tables

# Maps each job to its input table and brute-force reference implementation.
JOBS = {
    vehicle_crash_networks: ("units", brute_force.crash_networks),
    hit_and_run_link_distance: ("units", brute_force.link_distances),
    frequent_factor_sets: ("units", brute_force.factor_sets),
    charge_spelling_map: ("charges", brute_force.spelling_map),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force_reference(result_of, data_dir, job):
    table, reference_fn = JOBS[job]
    assert_rows(result_of(job), reference_fn(read_rows(data_dir, table)))


@pytest.mark.parametrize("max_hops", [0, 1, 5])
def test_link_distance_respects_max_hops_and_breaks_ties_by_lowest_vin(
    spark, tmp_path, max_hops
):
    # Vehicles 0 to 20 form a chain with hit-and-run sources 0 and 10. Vehicle 5 is equidistant.
    units = [
        {
            "crash_id": crash_id,
            "vin": vin(n),
            "veh_hnr_fl": "Y" if n in (0, 10) else "N",
        }
        for crash_id in range(20)
        for n in (crash_id, crash_id + 1)
    ]
    nearest = {n: min((n, 0), (abs(n - 10), 10)) for n in range(21)}
    assert_rows(
        hit_and_run_link_distance(spark, write_tables(tmp_path, units=units), max_hops),
        [
            (vin(n), hops, vin(source))
            for n, (hops, source) in nearest.items()
            if hops <= max_hops
        ],
    )


def test_crash_with_many_factors_avoids_combinatorial_explosion(spark, tmp_path):
    factors = [f"FACTOR {i:02d}" for i in range(60)]
    units = [
        {"crash_id": 0, "contrib_factr_1_id": factor, "death_cnt": 1}
        for factor in factors
    ]
    units += [
        {"crash_id": crash_id, "contrib_factr_2_id": factor}
        for crash_id in range(1, 5)
        for factor in factors[:2]
    ]
    assert_rows(
        frequent_factor_sets(spark, write_tables(tmp_path, units=units)),
        [(factors[:1], 5, 1), (factors[1:2], 5, 1), (factors[:2], 5, 1)],
    )


def test_spelling_map_uses_code_point_distance_and_breaks_ties_by_frequency(
    spark, tmp_path
):
    # Synthetic charge descriptions with deliberate typos.
    texts = ["SIN PÓLIZA"] * 600 + ["BAD LAMP"] * 300 + ["BAD RAMP", "BAD CAMP"] * 400
    texts += ["sin \t poliza ", "SIN P𝒪LIZÁ", "BAD DAMP", "BAD LAMPS!", "BAD LAMPS!!"]
    texts += ["straße", " \n"]
    input_dir = write_tables(tmp_path, charges=[{"charge": text} for text in texts])
    assert_rows(
        charge_spelling_map(spark, input_dir)
        .filter("charge_rows = 1")
        .drop("charge_rows"),
        [
            ("SIN POLIZA", "SIN PÓLIZA", 1),
            ("SIN P𝒪LIZÁ", "SIN PÓLIZA", 2),
            ("BAD DAMP", "BAD CAMP", 1),
            ("BAD LAMPS!", "BAD LAMP", 2),
            ("BAD LAMPS!!", None, None),
            ("STRASSE", None, None),
        ],
    )
