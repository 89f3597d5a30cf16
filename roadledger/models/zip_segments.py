"""Cluster drivers' home ZIP codes by risk profile to target enforcement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadledger.functions import predicates as P
from roadledger.operators.aggregates import group_count
from roadledger.operators.checkpoints import checkpoint
from roadledger.plans.unit_facts import (
    count_units_by,
    select_unit_flags,
    marked,
    aggregate_flags_per_unit,
)
from roadledger.sources.tables import TableSource, read_table

_BEHAVIOURS = ["alcohol", "speeding", "hit_and_run"]
_SHARES = [f"{behaviour}_share" for behaviour in _BEHAVIOURS]
_NUM_RESTARTS = 20


def zip_risk_shares(
    spark: SparkSession, source: TableSource, min_units: int = 20
) -> DataFrame:
    """Return alcohol, speeding and hit-and-run shares for ZIPs with at least `min_units` units."""
    people = read_table(spark, source, "primary_person").filter(
        col("drvr_zip").isNotNull()
    )
    units = read_table(spark, source, "units")
    unit_flags = aggregate_flags_per_unit(
        select_unit_flags(
            units, alcohol=P.involves_alcohol(), hit_and_run=P.is_hit_and_run()
        ),
        marked(
            read_table(spark, source, "charges").filter(P.is_speeding_charge()),
            "speeding",
        ),
    )
    shares = [
        (col(f"{behaviour}_units") / col("unit_count")).alias(share_col)
        for behaviour, share_col in zip(_BEHAVIOURS, _SHARES)
    ]
    zip_counts = count_units_by("drvr_zip", people, unit_flags).filter(
        col("unit_count") >= min_units
    )
    return zip_counts.select("drvr_zip", "unit_count", *shares)


def zip_risk_segments(
    spark: SparkSession, source: TableSource, segments: int = 4, min_units: int = 20
) -> DataFrame:
    """Return `zip_risk_shares` with a `segment` from k-means on the three unscaled shares."""
    zip_shares = checkpoint(zip_risk_shares(spark, source, min_units)).frame
    points = checkpoint(group_count(zip_shares, *_SHARES))
    k = min(segments, points.rows)
    if k < 2:
        return zip_shares.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=_SHARES, outputCol="features")
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="segment", maxIter=300, tol=1e-7
    )
    # Retry with a new seed, since a poor initialisation can leave a cluster empty.
    for seed in range(_NUM_RESTARTS):
        model = kmeans.setSeed(seed).fit(assembler.transform(points.frame))
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(assembler.transform(zip_shares)).drop("features")
    raise ArithmeticError(f"none of {_NUM_RESTARTS} starts filled all {k} segments")
