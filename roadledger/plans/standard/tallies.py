"""Pre-aggregates of the two large tables, each built in one scan and shared by three analyses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, monotonically_increasing_id, when

from roadledger.functions import predicates as P
from roadledger.functions.measures import row_count
from roadledger.functions.scalars import casualties
from roadledger.operators.aggregates import group_count
from roadledger.operators.checkpoints import checkpoint
from roadledger.schemas import UNIT_KEY
from roadledger.session import map_concurrently
from roadledger.sources.tables import TableSource, read_table

# The number of source rows that a pre-aggregated row represents.
_WEIGHT_COLUMN = "filings"


def _preaggregate_units(units: DataFrame) -> DataFrame:
    """Aggregate row and casualty counts over two grouping sets.

    One is make and motorcycle body style; the other, flagged by `by_looks`, is state and colour.
    """
    make_style = ["veh_make_id", "veh_body_styl_id"]
    state_color = ["veh_lic_state_id", "veh_color_id"]
    motorcycle_style = when(P.is_motorcycle(), col("veh_body_styl_id"))
    casualty_sums = [
        F.sum(when(casualties().isNotNull(), col(name))).alias(name)
        for name in ("tot_injry_cnt", "death_cnt")
    ]
    return (
        units.withColumn("veh_body_styl_id", motorcycle_style)
        .groupingSets([make_style, state_color], *make_style, *state_color)
        .agg(
            row_count(_WEIGHT_COLUMN),
            *casualty_sums,
            (grouping("veh_color_id") == 0).alias("by_looks"),
        )
    )


def _preaggregate_people(people: DataFrame) -> DataFrame:
    """Count people by gender and state. Fatalities stay separate rows, so they need no weight."""
    detail_names = [
        *UNIT_KEY,
        "prsn_type_id",
        "prsn_injry_sev_id",
        "prsn_airbag_id",
        "row_id",
    ]
    people_with_id = people.withColumn("row_id", monotonically_increasing_id())
    fatality_columns = [
        when(P.is_killed(), col(name)).alias(name) for name in detail_names
    ]
    counts = group_count(
        people_with_id,
        "prsn_gndr_id",
        "drvr_lic_state_id",
        *fatality_columns,
        name=_WEIGHT_COLUMN,
    )
    return counts.drop("row_id")


_PREAGGREGATORS = {"units": _preaggregate_units, "primary_person": _preaggregate_people}


def with_preaggregates(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> TableSource:
    """Return `tables` together with their checkpointed pre-aggregates.

    The inputs must be plain scans, so that row IDs are deterministic across task retries.
    """
    checkpoints = map_concurrently(
        spark,
        lambda name: checkpoint(_PREAGGREGATORS[name](tables[name])),
        _PREAGGREGATORS,
    )
    return {
        **tables,
        "units by kind": checkpoints["units"].frame.filter(~col("by_looks")),
        "units by looks": checkpoints["units"].frame.filter("by_looks"),
        "primary_person by fate": checkpoints["primary_person"].frame,
    }


def read_preaggregate_or_table(
    spark: SparkSession, source: TableSource, name: str, by: str
) -> tuple[DataFrame, str | None]:
    """Return a table's pre-aggregate and weight column, falling back to the table and None."""
    if isinstance(source, Mapping) and f"{name} by {by}" in source:
        return source[f"{name} by {by}"], _WEIGHT_COLUMN
    return read_table(spark, source, name), None
