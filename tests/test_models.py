"""Model tests using holdout evaluation, optimality conditions and synthetic cases."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    when,
)

from roadledger import labels
from roadledger.models import fitting
from roadledger.models.anomalies import unusual_crash_records
from roadledger.models.body_styles import body_style_imputation
from roadledger.models.casualty_rates import casualty_rate_model
from roadledger.models.classifiers import alcohol_from_charges_model, injury_risk_model
from roadledger.models.damage_ratings import make_damage_ratings
from roadledger.models.nowcast import reporting_nowcast
from roadledger.models.offence_families import charge_offence_families
from roadledger.models.wordings import canonicalise_wordings
from roadledger.models.zip_segments import zip_risk_segments, zip_risk_shares
from roadledger.schemas import FACTOR_COLUMNS, RECORD_TABLES, UNIT_KEY
from roadledger.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows, run_sql, to_tuples
from tests.support.tables import vin, write_tables

JOBS = [
    injury_risk_model,
    alcohol_from_charges_model,
    charge_offence_families,
    body_style_imputation,
    unusual_crash_records,
    zip_risk_segments,
    zip_risk_shares,
    casualty_rate_model,
    make_damage_ratings,
]

ALCOHOL = f"list_has_any([{', '.join(FACTOR_COLUMNS)}], {list(labels.ALCOHOL_FACTORS)})"
OCCUPIED_UNITS = """
    SELECT crash_id, unit_nbr, crash_id % 5 = 0 AS held_out,
      bool_or(prsn_injry_sev_id IN ('KILLED', 'SERIOUS INJURY')) IS TRUE AS severe,
      coalesce(max(TRY_CAST(regexp_extract(veh_dmag_scl_1_id, '[0-9]') AS INT)), 0) AS rule
    FROM units JOIN primary_person USING (crash_id, unit_nbr) GROUP BY ALL
"""
CHARGED_UNITS = f"""
    SELECT crash_id, unit_nbr, crash_id % 5 = 0 AS held_out, bool_or({ALCOHOL}) AS alcohol,
      bool_or(charge LIKE '%ALCOHOL%')::INT AS rule
    FROM units JOIN charges USING (crash_id, unit_nbr) WHERE charge IS NOT NULL GROUP BY ALL
"""
STYLED_UNITS = f"""
    SELECT crash_id, unit_nbr, crash_id % 5 = 0 AS held_out,
      min(veh_body_styl_id) FILTER (veh_body_styl_id NOT IN {labels.BODY_STYLE_PLACEHOLDERS})
        AS known_style,
      min(veh_make_id) AS rule
    FROM units WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL GROUP BY ALL
"""


def area_under_curve(outcomes: pd.Series, scores: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (
        (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def check_predictions_and_add_baseline(
    result: pa.Table, tables_dir, query
) -> pd.DataFrame:
    """Check all but the last column against SQL, then join the baseline feature `rule`."""
    without_predictions = result.drop_columns(result.column_names[-1])
    assert_matches_sql(
        without_predictions, tables_dir, f"SELECT * EXCLUDE (rule) FROM ({query})"
    )
    return result.to_pandas().merge(
        run_sql(tables_dir, query).to_pandas()[[*UNIT_KEY, "rule"]]
    )


@pytest.mark.parametrize(
    ("model", "statement"),
    [(injury_risk_model, OCCUPIED_UNITS), (alcohol_from_charges_model, CHARGED_UNITS)],
    ids=["injury", "alcohol"],
)
def test_classifiers_score_all_units_and_outperform_baseline(
    result_of, data_dir, sample_dir, model, statement
):
    result = result_of(model)
    label_col, score_col = result.column_names[-2:]
    units = check_predictions_and_add_baseline(result, data_dir, statement)
    assert units[score_col].between(0, 1).all()
    if data_dir == sample_dir:
        holdout = units[units.held_out]
        assert holdout[score_col].mean() == pytest.approx(
            holdout[label_col].mean(), abs=0.02
        )
        model_auc, baseline_auc = (
            area_under_curve(holdout[label_col], holdout[col])
            for col in (score_col, "rule")
        )
        assert model_auc > baseline_auc + 0.05


def test_injury_risk_does_not_leak_holdout_labels_or_casualty_counts(spark, sample_dir):
    tables = {name: read_table(spark, sample_dir, name) for name in RECORD_TABLES}
    severity = when(fitting.is_held_out(), "KILLED").otherwise(
        F.col("prsn_injry_sev_id")
    )
    altered = {
        "primary_person": tables["primary_person"].withColumn(
            "prsn_injry_sev_id", severity
        ),
        "units": tables["units"].drop("tot_injry_cnt", "death_cnt"),
    }
    before, after = (
        injury_risk_model(spark, source).orderBy(*UNIT_KEY).toPandas()
        for source in (tables, altered)
    )
    assert np.allclose(before.risk, after.risk, atol=1e-3)


def test_single_class_training_data_falls_back_to_base_rate(spark, tmp_path):
    keys = [{"crash_id": crash_id, "unit_nbr": 1} for crash_id in range(1, 6)]
    tables_dir = write_tables(
        tmp_path, units=keys, charges=[{**key, "charge": "?"} for key in keys]
    )
    assert_rows(
        alcohol_from_charges_model(spark, tables_dir).select("score"), [(0.1,)] * 5
    )


def accuracy_gain_over_baseline(units: pd.DataFrame) -> float:
    labelled = units.dropna(subset="known_style")
    training = labelled[~labelled.held_out]
    holdout = labelled[labelled.held_out]
    assert set(units.predicted_style) <= set(training.known_style)
    mode_by_make = training.groupby("rule").known_style.agg(
        lambda styles: styles.mode().min()
    )
    baseline = holdout.rule.map(mode_by_make).fillna(training.known_style.mode().min())
    return (holdout.predicted_style == holdout.known_style).mean() - (
        baseline == holdout.known_style
    ).mean()


def test_style_imputation_is_no_worse_than_mode_baseline(result_of, data_dir):
    units = check_predictions_and_add_baseline(
        result_of(body_style_imputation), data_dir, STYLED_UNITS
    )
    assert units.empty or accuracy_gain_over_baseline(units) >= 0


@pytest.mark.parametrize("reliable_vins", [True, False])
def test_vin_history_is_used_only_if_it_improves_accuracy(
    spark, tmp_path, reliable_vins
):
    rng = random.Random(5)
    styles = ["VAN", "VAN", "COUPE", "LORRY"]
    units = [
        {
            "crash_id": crash_id,
            "unit_nbr": 1,
            "vin": vin(crash_id % 301),
            "veh_make_id": "ALPHA",
            "veh_body_styl_id": styles[
                crash_id % 301 % 4 if reliable_vins else rng.randrange(4)
            ],
        }
        for crash_id in range(900)
    ]
    tables_dir = write_tables(tmp_path, units=units)
    gain = accuracy_gain_over_baseline(
        check_predictions_and_add_baseline(
            body_style_imputation(spark, tables_dir).toArrow(), tables_dir, STYLED_UNITS
        )
    )
    assert gain == pytest.approx(0.5 if reliable_vins else 0, abs=0.01)


def test_no_style_is_predicted_without_training_units(spark, tmp_path):
    holdout_unit = {"crash_id": 5, "unit_nbr": 1, "veh_body_styl_id": "VAN"}
    tables_dir = write_tables(tmp_path, units=[holdout_unit])
    assert_rows(body_style_imputation(spark, tables_dir), [(5, 1, True, "VAN", None)])


EFFECTS = ["veh_make_id", "veh_body_styl_id", "alcohol"]


def assert_is_poisson_fit(cells: pd.DataFrame):
    assert_reproduces_margins(cells)
    assert_rates_are_multiplicative(cells)


def assert_reproduces_margins(cells: pd.DataFrame):
    cells = cells.assign(expected=cells.unit_rows * cells.fitted_rate)
    assert (cells.fitted_rate >= 0).all()
    for effect in EFFECTS:
        margins = cells.groupby(effect, dropna=False)[["expected", "casualties"]].sum()
        assert list(margins.expected) == pytest.approx(
            list(margins.casualties), rel=1e-3, abs=0.01
        )


def assert_rates_are_multiplicative(cells: pd.DataFrame):
    positive_cells = cells[cells.fitted_rate > 0]
    if len(positive_cells):
        design = pd.get_dummies(positive_cells[EFFECTS].map(repr)).to_numpy(float)
        log_rates = np.log(positive_cells.fitted_rate)
        assert np.allclose(
            design @ np.linalg.lstsq(design, log_rates)[0], log_rates, atol=1e-6
        )


def test_casualty_rates_are_multiplicative_and_match_marginal_totals(
    result_of, data_dir
):
    cells_sql = f"""
        SELECT veh_make_id, veh_body_styl_id, {ALCOHOL} AS alcohol, count(*) AS unit_rows,
          sum(tot_injry_cnt::BIGINT + death_cnt)::BIGINT AS casualties
        FROM units WHERE tot_injry_cnt >= 0 AND death_cnt >= 0 GROUP BY ALL
    """
    result = result_of(casualty_rate_model)
    assert_matches_sql(result.drop_columns("fitted_rate"), data_dir, cells_sql)
    assert_is_poisson_fit(result.to_pandas())


def units_with_casualties(*cells):
    return [
        {
            "veh_make_id": make,
            "veh_body_styl_id": style,
            "tot_injry_cnt": injuries,
            "death_cnt": 0,
        }
        for make, style, injuries in cells
    ]


def test_casualty_rates_converge_when_optimum_is_at_infinity(spark, tmp_path):
    units = units_with_casualties(
        ("A", "X", 50), ("A", "Y", 0), ("B", "Y", 70), ("C", "Z", 0)
    )
    cells_df = casualty_rate_model(spark, write_tables(tmp_path, units=units))
    assert_is_poisson_fit(cells_df.toPandas())


def test_casualty_rate_model_handles_high_cardinality_feature(spark, sample_dir):
    units_df = read_table(spark, sample_dir, "units")
    unique_make = concat_ws(" ", monotonically_increasing_id(), "copy")
    noisy_df = units_df.withColumn("copy", explode(sequence(lit(1), lit(10))))
    noisy_df = noisy_df.withColumn("veh_make_id", unique_make).drop("copy")
    cells = (
        casualty_rate_model(spark, {"units": units_df.union(noisy_df)})
        .toArrow()
        .to_pandas()
    )
    assert cells.veh_make_id.nunique() > 200_000
    assert_reproduces_margins(cells)
    assert_rates_are_multiplicative(cells[cells.duplicated("veh_make_id", keep=False)])


def test_damage_ratings_scale_to_many_makes(spark, tmp_path):
    rng, num_makes = np.random.default_rng(0), 20_400
    common_pairs = np.sort(rng.integers(0, 5, (30_000, 2)))
    rare_pairs = np.column_stack([np.arange(num_makes), rng.zipf(1.5, num_makes) % 50])
    pairs = np.array(
        [pair for pair in [*common_pairs, *rare_pairs] if pair[0] != pair[1]]
    )
    units = [
        {
            "crash_id": crash_id,
            "veh_make_id": f"{make:05}",
            "veh_dmag_scl_1_id": f"DAMAGED {level}",
        }
        for crash_id, pair in enumerate(pairs)
        for level, make in enumerate(pair, 1)
    ]
    ratings_df = make_damage_ratings(spark, write_tables(tmp_path, units=units))
    strengths = ratings_df.toArrow().sort_by("veh_make_id")["strength"].to_numpy()
    assert len(strengths) == num_makes and strengths.sum() == pytest.approx(1)
    for make in [*range(10), *rng.integers(0, num_makes, 100)]:
        won_against = pairs[pairs[:, 0] == make, 1]
        lost_to = pairs[pairs[:, 1] == make, 0]
        opponent_strengths = strengths[
            np.concatenate([won_against, lost_to, np.arange(num_makes)])
        ]
        expected_wins = (strengths[make] / (strengths[make] + opponent_strengths)).sum()
        assert expected_wins == pytest.approx(
            len(won_against) + num_makes / 2, rel=1e-5
        )


def test_damage_ratings_expected_wins_match_observed_wins(result_of, data_dir):
    comparisons_sql = f"""
        WITH sides AS (
          SELECT crash_id, veh_make_id AS make, veh_dmag_scl_1_id AS damage,
            CASE WHEN damage = 'NO DAMAGE' THEN 0
              ELSE TRY_CAST(regexp_extract(damage, '^DAMAGED ([0-9])', 1) AS INT) END AS level
          FROM units
          QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
            AND make NOT IN {labels.MAKE_PLACEHOLDERS}
        )
        SELECT a.make, b.make FROM sides a JOIN sides b USING (crash_id)
        WHERE a.level < b.level AND a.make <> b.make
    """
    pair_wins = Counter(to_tuples(run_sql(data_dir, comparisons_sql)))
    ratings = to_tuples(result_of(make_damage_ratings))
    strengths = {make: strength for make, _, _, strength in ratings}
    assert set(strengths) == {make for pair in pair_wins for make in pair}
    assert sum(strengths.values()) == pytest.approx(1 if pair_wins else 0)
    for make, num_comparisons, wins, make_strength in ratings:
        pair_counts = {
            other: pair_wins[make, other] + pair_wins[other, make]
            for other in strengths
            if other != make
        }
        assert (num_comparisons, wins) == (
            sum(pair_counts.values()),
            sum(pair_wins[make, other] for other in pair_counts),
        )
        expected_wins = sum(
            (count + 1) * make_strength / (make_strength + strengths[other])
            for other, count in pair_counts.items()
        )
        assert expected_wins == pytest.approx(wins + len(pair_counts) / 2, rel=1e-9)


def test_every_zip_is_assigned_to_nearest_centroid(result_of, data_dir):
    result = result_of(zip_risk_segments)
    assert_rows(result.drop_columns("segment"), to_tuples(result_of(zip_risk_shares)))
    zips = result.to_pandas()
    if len(zips):
        shares = zips.filter(like="_share")
        centroids = shares.groupby(zips.segment).mean()
        assert list(centroids.index) == [0, 1, 2, 3]
        distances = np.linalg.norm(
            shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert list(distances.argmin(axis=1)) == list(zips.segment)


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_zip_profiles_get_separate_segments(spark, tmp_path, kinds):
    rows = [
        {
            "crash_id": zip_code,
            "unit_nbr": unit_nbr,
            "drvr_zip": str(zip_code),
            "veh_hnr_fl": "Y" if unit_nbr < min(zip_code, kinds - 1) else "N",
        }
        for zip_code in range(30)
        for unit_nbr in range(20)
    ]
    zips_df = zip_risk_segments(
        spark, write_tables(tmp_path, units=rows, primary_person=rows)
    )
    segments_df = (
        zips_df.select("hit_and_run_share", "segment")
        .distinct()
        .drop("hit_and_run_share")
    )
    assert_rows(segments_df, [(segment,) for segment in range(kinds)])


def test_nowcast_predicts_late_arriving_reports(spark, sample_dir):
    daily_df = reporting_nowcast(spark, sample_dir, as_of=date(2024, 6, 30))
    recent_df = daily_df.where("crash_date BETWEEN '2024-04-01' AND '2024-06-27'")
    reported, predicted = recent_df.agg(
        F.sum("reported_crashes"), F.sum("expected_crashes")
    ).first()
    final_count_sql = """
        SELECT count(DISTINCT crash_id) FROM units WHERE received_ts >= crash_ts
          AND make_timestamp(epoch_us(crash_ts))::DATE BETWEEN '2024-04-01' AND '2024-06-27'
    """
    ((final_count,),) = to_tuples(run_sql(sample_dir, final_count_sql))
    assert abs(predicted - final_count) < (final_count - reported) / 2


def test_default_nowcast_counts_all_crashes_with_valid_timestamps(spark, sample_dir):
    expected_sql = (
        "SELECT count(DISTINCT crash_id) FROM units WHERE received_ts >= crash_ts"
    )
    total_df = reporting_nowcast(spark, sample_dir).agg(F.sum("reported_crashes"))
    assert_rows(total_df, to_tuples(run_sql(sample_dir, expected_sql)))


def test_every_crash_gets_an_anomaly_score(result_of, data_dir):
    crashes = result_of(unusual_crash_records).to_pandas().sort_values("score")
    ids_sql = " UNION ".join(
        f"SELECT crash_id FROM {table}" for table in RECORD_TABLES[:4]
    )
    expected_ids = run_sql(data_dir, f"FROM ({ids_sql}) WHERE crash_id IS NOT NULL")[
        "crash_id"
    ]
    assert sorted(crashes.crash_id) == sorted(expected_ids.to_pylist())
    assert (crashes.score > 0).all() and crashes.tail_share.between(0, 1, "right").all()
    assert crashes.tail_share.is_monotonic_decreasing


def test_injected_data_entry_errors_rank_as_top_anomalies(spark, sample_dir, tmp_path):
    base_row = {
        "unit_nbr": 1,
        "tot_injry_cnt": 0,
        "death_cnt": 0,
        "veh_dmag_scl_1_id": "DAMAGED 2",
    }
    casualties_no_damage = {
        "veh_dmag_scl_1_id": "NO DAMAGE",
        "tot_injry_cnt": 9,
        "death_cnt": 4,
    }
    injected_dir = write_tables(
        tmp_path,
        units=[
            {**base_row, "crash_id": 1, **casualties_no_damage},
            {**base_row, "crash_id": 2},
            {**base_row, "crash_id": 3},
            {**base_row, "crash_id": 4, "tot_injry_cnt": 4},
            {**base_row, "crash_id": 5, "tot_injry_cnt": 4000},
            {**base_row, "crash_id": 6, "tot_injry_cnt": 1},
            {**base_row, "crash_id": 6, "tot_injry_cnt": -1, "unit_nbr": 2},
        ],
        primary_person=[
            {**base_row, "crash_id": 1, "prsn_nbr": 1},
            *[
                {
                    **base_row,
                    "crash_id": 2,
                    "prsn_nbr": n,
                    "prsn_injry_sev_id": "KILLED",
                }
                for n in (1, 2)
            ],
            *[
                {**base_row, "crash_id": crash_id, "prsn_nbr": 1}
                for crash_id in (3, 4, 5, 6)
            ],
        ],
    )
    tables = {
        name: read_table(spark, sample_dir, name).union(
            read_table(spark, injected_dir, name)
        )
        for name in RECORD_TABLES
    }
    scored_df = (
        unusual_crash_records(spark, tables).where("crash_id <= 6").orderBy("crash_id")
    )
    (
        damage_mismatch,
        death_mismatch,
        normal,
        moderate_count,
        extreme_count,
        negative_count,
    ) = scored_df.collect()
    assert (
        extreme_count.score > moderate_count.score + 20
        and extreme_count.tail_share < 0.005
    )
    assert (
        negative_count.oddest_figure == "negative_counter"
        and negative_count.tail_share < 0.01
    )
    assert max(damage_mismatch.tail_share, death_mismatch.tail_share) < 0.01
    assert death_mismatch.oddest_figure == "killed_people"
    assert normal.tail_share > 0.1


def test_every_charge_text_gets_one_family(result_of, data_dir):
    families = result_of(charge_offence_families)
    counts_sql = "SELECT charge, count(*) AS charge_rows FROM charges WHERE charge NOTNULL GROUP BY 1"
    assert_matches_sql(families.select(["charge", "charge_rows"]), data_dir, counts_sql)
    assert families["family"].null_count == families["speeding"].null_count == 0


def test_offence_families_group_synonyms_typos_and_extra_text(spark, tmp_path):
    # Synthetic offences as (contributing factor, common wordings, rare variants).
    wrong_side = "WRONG SIDE OF DIVIDER"
    # Contains nearly all trigrams of another wording, but not contiguously.
    narrative = "SPEEDING " + " and so on and on ".join(
        ["KING", "WORK", "KNOT WAS", "LAMP NOD"]
    )
    offences = [
        (
            "OVER POSTED SPEED",
            ["SPEEDING", "SPEEDING", "EXCESS VELOCITY"],
            ["excess velocty 80 in 50", "SPEEIDNG", narrative],
        ),
        (
            "HAD BEEN DRINKING",
            ["OPEN BOTTLE", "DROVE WHILE DRUNK"],
            ["OPEN BOTLE, ON ELM RD"],
        ),
        (
            "DRUG IMPAIRMENT",
            ["DROVE WHILE DRUGGED"],
            ["NOTE " * 900 + "DROVE WHILE DRUGGED"],
        ),
        ("NONE", ["NO LICENCE HELD", "LICENCE OUT OF DATE"], [" No  Licence held"]),
        ("NONE", ["LAMP NOT WORKING"] * 200, []),
        (
            "NONE",
            [],
            [*[wrong_side] * 3, "WROGN SIDE OF DIVIDER", f"{wrong_side} ON ELM RD"],
        ),
        ("NONE", [], ["KEPT A GOAT"]),
    ]
    charges = [
        (factor, text)
        for factor, common, rare in offences
        for text in common * 40 + rare
    ]
    rows = [
        {
            "crash_id": crash_id,
            "unit_nbr": 1,
            "contrib_factr_1_id": factor,
            "charge": text,
        }
        for crash_id, (factor, text) in enumerate(charges)
    ]
    families_df = charge_offence_families(
        spark, write_tables(tmp_path, units=rows, charges=rows)
    )
    members = sort_array(collect_set("charge"))
    assert_rows(
        families_df.groupBy("family", "speeding").agg(members).drop("family"),
        [
            ("SPEED" in factor, sorted({*common, *rare}))
            for factor, common, rare in offences
        ],
    )


def test_canonicalises_rare_wordings_with_typos_and_extra_text_at_any_length(spark):
    # Synthetic offences as {canonical wording: (frequency, {variant: frequency})}.
    long_text = (
        "CARRIED A LOAD OF LOOSE GRAVEL WITHOUT ANY COVER OVER THE BRIDGE DURING HOURS WHEN "
        "HEAVY GOODS VEHICLES ARE BARRED FROM CROSSING IT"
    )
    narrative = " AND THEN ".join(
        ["HONKED AT SHEEP", "WAVED", "SANG", "REVVED", "SLEPT"] * 2
    )
    wordings = {
        "SPEEDING": (100_000, {"SPEEIDNG ON VELBY RD": 1}),
        "WRONG SIDE OF DIVIDER": (
            9,
            {
                "WRONG SDIE OF DIVIDER ON VELBY RD": 1,
                "WRONG SIDE OF DIVIDER ON ELM RD": 3,
                "WRONG SIDE OF DIVIDER ON ELM RD AT DUSK": 1,
                "WRONG SIDE OF DIVDIER NEAR SCHOOL": 3,
                "NOTE " * 100 + "WROGN SIDE OF DIVIDER": 1,
            },
        ),
        long_text: (
            3,
            {long_text.replace("GRAVEL", "GRAEVL"): 1, f"{long_text} ON ELM RD": 1},
        ),
        narrative: (1, {narrative.replace("SANG", "SNAG", 1): 1}),
        "PARKED ON FOOTPATH": (5, {}),
        "PARKED ON FOOTBRIDGE": (4, {"PARKED ON FOOTBRIGDE ALL DAY": 1}),
        "KEPT A GOAT": (1, {}),
    }
    rows = [
        (text, count, canonical)
        for canonical, (frequency, variants) in wordings.items()
        for text, count in {canonical: frequency, **variants}.items()
    ]
    texts_df = spark.createDataFrame(rows, "text string, uses long, meant string")
    assert_rows(
        canonicalise_wordings(texts_df.drop("meant")), to_tuples(texts_df.drop("uses"))
    )
