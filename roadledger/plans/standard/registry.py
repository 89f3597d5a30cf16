"""Registry of the standard analyses: input columns, report names, sort orders and headers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc

from roadledger.operators.ranking import descending_order
from roadledger.plans.standard import analyses
from roadledger.schemas import DAMAGE_COLUMNS, FACTOR_COLUMNS, UNIT_KEY
from roadledger.sources.tables import TableSource

# "all", a comma-separated string of analysis numbers, or an iterable of analysis numbers.
Request = str | Iterable[int | str]


@dataclass(frozen=True)
class Analysis:
    """Definition of an analysis. Without `labels`, it writes a scalar to the summary report."""

    number: int
    description: str
    run: Callable[[SparkSession, TableSource], DataFrame]
    reads: Mapping[str, Sequence[str]]
    labels: Sequence[str] = ()
    measure: str = "count"
    ranked: bool = True

    @property
    def report(self) -> str:
        return f"analysis_{self.number}"

    @property
    def header(self) -> list[str]:
        return [
            name if name == "count" else name.upper()
            for name in (*self.labels, self.measure)
        ]

    @property
    def label_columns(self) -> list[str]:
        """Names of the label columns in a table that combines several analyses."""
        return ["label", "ethnicity"][: len(self.labels)]

    @property
    def order(self) -> list[Column]:
        if self.ranked:
            return descending_order(self.measure, *self.labels)
        return [asc(label) for label in self.labels]


ANALYSES = (
    Analysis(
        1,
        "Crashes with more than two killed males on file.",
        analyses.male_fatality_crashes,
        {"primary_person": ["crash_id", "prsn_gndr_id", "prsn_injry_sev_id"]},
    ),
    Analysis(
        2,
        "Vehicle records with a motorcycle body style.",
        analyses.two_wheelers,
        {"units": ["veh_body_styl_id"]},
    ),
    Analysis(
        3,
        "The five makes with the most killed drivers whose airbag did not deploy.",
        analyses.no_airbag_fatal_makes,
        {
            "primary_person": [
                *UNIT_KEY,
                "prsn_type_id",
                "prsn_injry_sev_id",
                "prsn_airbag_id",
            ],
            "units": [*UNIT_KEY, "veh_make_id"],
        },
        labels=["veh_make_id"],
    ),
    Analysis(
        4,
        "Distinct hit-and-run vehicles that carried a licensed person.",
        analyses.licensed_hit_and_run,
        {
            "primary_person": [*UNIT_KEY, "drvr_lic_type_id"],
            "units": [*UNIT_KEY, "veh_hnr_fl"],
        },
    ),
    Analysis(
        5,
        "The licence state with the most people not recorded as female.",
        analyses.top_non_female_state,
        {"primary_person": ["prsn_gndr_id", "drvr_lic_state_id"]},
        labels=["drvr_lic_state_id"],
    ),
    Analysis(
        6,
        "The makes placed third to fifth by injuries plus deaths.",
        analyses.casualty_make_ranks,
        {"units": ["veh_make_id", "tot_injry_cnt", "death_cnt"]},
        labels=["veh_make_id"],
        measure="total_injry_and_death_sum",
    ),
    Analysis(
        7,
        "The most frequent ethnic group in each body style.",
        analyses.top_ethnicity_by_body_style,
        {
            "primary_person": [*UNIT_KEY, "prsn_ethnicity_id"],
            "units": [*UNIT_KEY, "veh_body_styl_id"],
        },
        labels=["veh_body_styl_id", "prsn_ethnicity_id"],
        ranked=False,
    ),
    Analysis(
        8,
        "The five home ZIPs most often found in vehicles with alcohol as a factor.",
        analyses.alcohol_zip_codes,
        {
            "primary_person": [*UNIT_KEY, "drvr_zip"],
            "units": [*UNIT_KEY, *FACTOR_COLUMNS],
        },
        labels=["drvr_zip"],
    ),
    Analysis(
        9,
        "Pairs of an insured, badly damaged vehicle and a no-damage property entry of its crash.",
        analyses.insured_severe_damage,
        {
            "damages": ["crash_id", "damaged_property"],
            "units": ["crash_id", "fin_resp_type_id", *DAMAGE_COLUMNS],
        },
    ),
    Analysis(
        10,
        "The five makes most often in crashes with speeding charges and licensed people.",
        analyses.speeding_makes,
        {
            "charges": ["crash_id", "charge"],
            "primary_person": ["crash_id", "drvr_lic_type_id"],
            "units": [*UNIT_KEY, "veh_make_id", "veh_lic_state_id", "veh_color_id"],
        },
        labels=["veh_make_id"],
    ),
)


def resolve_analyses(request: Request) -> list[Analysis]:
    """Return the requested analyses, deduplicated and in request order."""
    if isinstance(request, str):
        if request.strip().lower() == "all":
            return list(ANALYSES)
        request = request.split(",")
    by_number = {str(analysis.number): analysis for analysis in ANALYSES}
    selected = {}
    for item in request:
        number = str(item).strip().lstrip("0")
        if number not in by_number:
            raise ValueError(
                f"no analysis {item!r}: ask for 'all' or numbers 1 to {len(by_number)}"
            )
        selected[number] = by_number[number]
    return list(selected.values())


def get_required_columns(selected: Iterable[Analysis]) -> dict[str, set[str]]:
    """Return the columns that the selected analyses read, keyed by table name."""
    columns: dict[str, set[str]] = {}
    for analysis in selected:
        for table, names in analysis.reads.items():
            columns.setdefault(table, set()).update(names)
    return columns
