"""Test the ten standard analyses against hand-computed results on a small synthetic dataset."""

import pytest

from roadledger.plans.standard import analyses
from roadledger.plans.standard.registry import (
    ANALYSES,
    get_required_columns,
    resolve_analyses,
)
from roadledger.sources.catalog import load_catalog
from roadledger.sources.tables import read_table
from tests.support.compare import assert_rows

FILES = {
    "primary_person": """\
CRASH_ID,UNIT_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,PRSN_ETHNICITY_ID,\
DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,DRIVER,MALE,KILLED,NOT DEPLOYED,GROUP C,DRIVER LICENSE,Northland,50021
1,2,DRIVER,MALE,KILLED,NOT DEPLOYED,GROUP B,COMMERCIAL DRIVER LIC.,Northland,50021
1,3,DRIVER,MALE,KILLED,NOT DEPLOYED,NA,UNLICENSED,Other,
2,1,DRIVER,MALE,KILLED,DEPLOYED,GROUP A,DRIVER LICENSE,Northland,01234
2,1,PASSENGER,MALE,KILLED,NOT DEPLOYED,GROUP A,DRIVER LICENSE,Southland,01234
2,2,DRIVER,FEMALE,KILLED,NOT DEPLOYED,GROUP C,DRIVER LICENSE,Southland,40010
3,1,DRIVER,,NOT INJURED,NA,GROUP C,UNLICENSED,Northland,40010
4,1,DRIVER,UNKNOWN,NOT INJURED,NA,UNKNOWN,DRIVER LICENSE,Northland,50030
""",
    "units": """\
CRASH_ID,UNIT_NBR,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_HNR_FL,VEH_LIC_STATE_ID,VEH_COLOR_ID,\
TOT_INJRY_CNT,DEATH_CNT,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,CONTRIB_FACTR_P1_ID,\
VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,1,"SEDAN, 4-DOOR",ALPHA,Y,NL,WHI,4,1,HAD BEEN DRINKING,,,DAMAGED 5,,INSURANCE BINDER
1,2,"SEDAN, 4-DOOR",BETA,N,NL,NA,3,1,NA,UNDER INFLUENCE - ALCOHOL,NA,DAMAGED 1,\
DAMAGED 7 HIGHEST,LIABILITY INSURANCE POLICY
1,3,MOTORCYCLE,NA,Y,98,BLK,9,1,HAD BEEN DRINKING,NA,NA,DAMAGED 4,NA,INSURANCE BINDER
2,1,PICKUP,GAMMA,Y,SL,99,1,2,,,HAD BEEN DRINKING,DAMAGED 6,NA,PROOF OF LIABILITY INSURANCE
2,2,OTHER  (EXPLAIN IN NARRATIVE),ALPHA,N,NL,BLK,0,1,NA,NA,NA,NA,NA,NA
3,1,POLICE MOTORCYCLE,DELTA,N,,BLK,2,0,HAD BEEN DRINKING,NA,NA,DAMAGED 6,NA,INSURANCE BINDER
5,1,MOTORCYCLE,OMEGA,N,NL,RED,,7,NA,NA,NA,NA,NA,NA
5,1,MOTORCYCLE,OMEGA,N,NL,RED,,7,NA,NA,NA,NA,NA,NA
""",
    "charges": """\
CRASH_ID,CHARGE
1,SPEEDING
1,FAIL TO CONTROL SPEED
2,UNSAFE SPEED
2,speeding
3,SPEEDING
4,
""",
    "damages": "CRASH_ID,DAMAGED_PROPERTY\n1,NONE\n1,NONE\n2,FENCE\n",
}
EXPECTED_RESULTS = {
    1: [(1,)],
    2: [(4,)],
    3: [("ALPHA", 2), ("BETA", 1)],
    4: [(2,)],
    5: [("Northland", 4)],
    6: [("GAMMA", 3), ("DELTA", 2), ("OMEGA", None)],
    7: [
        ("PICKUP", "GROUP A", 2),
        ("POLICE MOTORCYCLE", "GROUP C", 1),
        ("SEDAN, 4-DOOR", "GROUP B", 1),
    ],
    8: [("01234", 2), ("50021", 2), ("40010", 1)],
    9: [(4,)],
    10: [("ALPHA", 7), ("BETA", 4)],
}
parametrize_analyses = pytest.mark.parametrize(
    "analysis", ANALYSES, ids=lambda analysis: analysis.run.__name__
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by-hand")
    for name, text in FILES.items():
        (folder / name).write_text(text)
    return load_catalog(
        spark, {name: folder / name for name in FILES}, get_required_columns(ANALYSES)
    )


def with_duplicated_rows(tables, name):
    return {**tables, name: tables[name].union(tables[name])}


@parametrize_analyses
def test_analysis_matches_expected_results(spark, tables, analysis):
    assert_rows(
        analysis.run(spark, tables),
        EXPECTED_RESULTS[analysis.number],
        ordered=analysis.ranked,
    )


def test_duplicated_charges_double_speeding_counts(spark, tables):
    result_df = analyses.speeding_makes(spark, with_duplicated_rows(tables, "charges"))
    assert_rows(result_df, [("ALPHA", 14), ("BETA", 8)])


def test_duplicated_person_rows_do_not_affect_hit_and_run_count(spark, tables):
    assert_rows(
        analyses.licensed_hit_and_run(
            spark, with_duplicated_rows(tables, "primary_person")
        ),
        [(2,)],
    )


def test_thresholds_are_configurable(spark, tables):
    assert_rows(analyses.male_fatality_crashes(spark, tables, more_than=1), [(2,)])
    assert_rows(
        analyses.casualty_make_ranks(spark, tables, 1, 2), [("ALPHA", 6), ("BETA", 4)]
    )
    assert_rows(analyses.speeding_makes(spark, tables, colours=1), [("ALPHA", 3)])


@pytest.mark.parametrize(
    ("asked", "numbers"),
    [
        ("all", range(1, 11)),
        (" ALL ", range(1, 11)),
        ("10, 4,04", [10, 4]),
        ([9, "1"], [9, 1]),
    ],
)
def test_resolve_analyses_preserves_order_and_deduplicates(asked, numbers):
    assert [analysis.number for analysis in resolve_analyses(asked)] == list(numbers)


@pytest.mark.parametrize(
    "asked", ["", "0", "11", "4,six", "4,,6", "all,4", "-1", "1.0"]
)
def test_rejects_unknown_analyses(asked):
    with pytest.raises(ValueError, match="no analysis"):
        resolve_analyses(asked)
