"""Charge rate disparities between driver demographic groups, adjusted for crash circumstances."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    sort_array,
    try_divide,
)

from roadledger import labels
from roadledger.functions import predicates as P
from roadledger.functions.measures import any_row, row_count
from roadledger.functions.scalars import contributing_factors
from roadledger.operators.aggregates import union_by_name
from roadledger.operators.joins import merge_join
from roadledger.schemas import PERSON_KEY, UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

_DEMOGRAPHIC_COLUMNS = ["prsn_ethnicity_id", "prsn_gndr_id"]
_STRATA_COLUMNS = ["factors", "fled"]


def _count_drivers_per_unit(people: DataFrame, charges: DataFrame) -> DataFrame:
    drivers = people.filter(col("prsn_type_id").startswith(labels.DRIVER))
    unioned = union_by_name(
        drivers.select(
            *PERSON_KEY, *_DEMOGRAPHIC_COLUMNS, lit(False).alias("is_charge")
        ),
        charges.select(*PERSON_KEY, lit(True).alias("is_charge")),
    )
    person_flags = (
        unioned.dropna(subset=PERSON_KEY)
        .groupBy(*PERSON_KEY)
        .agg(
            *[F.min(name).alias(name) for name in _DEMOGRAPHIC_COLUMNS],
            any_row(~col("is_charge")).alias("drove"),
            any_row("is_charge").alias("charged"),
        )
    )
    counts = [row_count("drivers"), count_if("charged").alias("charged_drivers")]
    return (
        person_flags.filter("drove")
        .groupBy(*UNIT_KEY, *_DEMOGRAPHIC_COLUMNS)
        .agg(*counts)
    )


def charge_rate_disparity(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compare observed and expected counts of charged drivers by ethnicity and gender.

    Each distinct driver's expected charge rate is the rate among all drivers whose vehicle has the
    same set of contributing factors and hit-and-run flag. This is indirect standardisation, so
    a `charge_ratio` above 1 is an excess that the recorded circumstances do not explain.
    """
    unit_strata = (
        read_table(spark, source, "units")
        .withColumn("factor", explode(array_distinct(array(*contributing_factors()))))
        .groupBy(*UNIT_KEY)
        .agg(sort_array(collect_set("factor")), any_row(P.is_hit_and_run()))
        .toDF(*UNIT_KEY, *_STRATA_COLUMNS)
    )
    people, charges = (
        read_table(spark, source, name) for name in ("primary_person", "charges")
    )
    joined = merge_join(_count_drivers_per_unit(people, charges), unit_strata, UNIT_KEY)

    sums = [F.sum(name).alias(name) for name in ("drivers", "charged_drivers")]
    window = Window.partitionBy(*_STRATA_COLUMNS)
    stratum_rate = F.sum("charged_drivers").over(window) / F.sum("drivers").over(window)
    return (
        joined.groupBy(*_STRATA_COLUMNS, *_DEMOGRAPHIC_COLUMNS)
        .agg(*sums)
        .withColumn("expected", col("drivers") * stratum_rate)
        .groupBy(*_DEMOGRAPHIC_COLUMNS)
        .agg(*sums, F.sum("expected").alias("expected_charged"))
        .withColumn("charge_ratio", try_divide("charged_drivers", "expected_charged"))
    )
