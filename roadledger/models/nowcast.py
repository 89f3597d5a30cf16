"""Nowcast daily crash counts by adjusting for reporting delays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    lit,
    product,
    try_divide,
)

from roadledger.functions import predicates as P
from roadledger.functions.measures import total
from roadledger.functions.scalars import utc_date
from roadledger.operators.aggregates import group_count, union_by_name
from roadledger.operators.checkpoints import checkpoint
from roadledger.sources.tables import TableSource, read_table


def reporting_nowcast(
    spark: SparkSession, source: TableSource, as_of: date | None = None
) -> DataFrame:
    """Return the crashes reported by `as_of` and the expected final count for each UTC date.

    Recent dates are undercounted because of late-arriving reports. `completeness` is the
    probability that a crash is first reported within the elapsed days. Delays are right-truncated,
    so each delay is estimated only from dates old enough for it to be observed (Lawless, Canadian
    Journal of Statistics, 1994). `as_of` defaults to the latest first-report date, which includes
    all recorded crashes. Pass an earlier date to backtest.
    """
    # Aggregate per crash so that one with many rows arriving over months cannot skew the delays.
    crashes = (
        read_table(spark, source, "units")
        .filter(P.has_crash_id() & (col("received_ts") >= col("crash_ts")))
        .groupBy("crash_id")
        .agg(F.min("crash_ts").alias("crashed"), F.min("received_ts").alias("received"))
    )
    date_counts = group_count(
        crashes, *[utc_date(name).alias(name) for name in ("crashed", "received")]
    )
    date_counts = checkpoint(date_counts, latest=F.max("received").cast("string"))
    as_of_date = lit(as_of or date_counts.metrics["latest"]).cast("date")
    observed = date_counts.frame.filter(col("received") <= as_of_date)

    # One row per day offset, so the date range bounds the size of the unpartitioned windows.
    counts_by_lag = (
        union_by_name(
            observed.select(datediff("received", "crashed"), "count").toDF(
                "days", "delayed"
            ),
            observed.select(datediff(as_of_date, "crashed"), "count").toDF(
                "days", "reported_crashes"
            ),
        )
        .groupBy("days")
        .agg(
            total("delayed").alias("delayed"),
            total("reported_crashes").alias("reported_crashes"),
        )
    )
    delayed = col("delayed")
    reported = col("reported_crashes")
    # Crashes with a delay of at most `days` and an age of at least `days`.
    risk_set_size = F.sum(delayed - reported).over(Window.orderBy("days")) + reported
    longer_lags_window = Window.orderBy(desc("days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        counts_by_lag.withColumn("sooner", 1 - delayed / risk_set_size)
        .withColumn(
            "completeness",
            coalesce(product("sooner").over(longer_lags_window), lit(1.0)),
        )
        .filter(reported > 0)
        .select(
            date_sub(as_of_date, "days").alias("crash_date"),
            "reported_crashes",
            "completeness",
            try_divide(reported, "completeness").alias("expected_crashes"),
        )
    )
