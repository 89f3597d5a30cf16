"""The impact of duplicate and amended records on reported metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, greatest, isnull, lit

from roadledger.functions.measures import row_count
from roadledger.functions.scalars import MICROS_PER_DAY, micros_between
from roadledger.operators.aggregates import union_by_name
from roadledger.operators.ranking import top_per_group
from roadledger.plans.marts.current_units import UNIT_PRECEDENCE
from roadledger.plans.standard.registry import (
    Request,
    get_required_columns,
    resolve_analyses,
)
from roadledger.schemas import (
    INT,
    PERSON_KEY,
    TEXT,
    UNIT_KEY,
    get_required_fields,
    struct,
    text_columns,
)
from roadledger.session import map_concurrently
from roadledger.sources import storage
from roadledger.sources.tables import (
    TableSource,
    empty_table,
    read_table,
    replace_table,
)


def without_refilings(df: DataFrame, table: str) -> DataFrame:
    """Deduplicate to the latest record per vehicle or person, or to distinct rows in other tables.

    Rows with a null key column cannot be matched to other versions, so only their exact duplicates
    are dropped.
    """
    if table == "units":
        keys, precedence = UNIT_KEY, UNIT_PRECEDENCE
    elif table == "primary_person":
        keys, precedence = PERSON_KEY, ["received_ts", *text_columns(table)]
    else:
        return df.select(
            [field.name for field in get_required_fields(table)]
        ).distinct()
    order = [desc_nulls_last(name) for name in precedence]
    latest = top_per_group(df.dropna(subset=keys), keys, order).drop("place")
    return latest.unionByName(df.filter(greatest(*map(isnull, keys))).distinct())


def refiling_impact(
    spark: SparkSession, source: TableSource, request: Request = "all"
) -> DataFrame:
    """Compare the standard reports on raw (`as_filed`) and deduplicated (`without_refilings`) data.

    Shows how much duplicates inflate each metric. A label that is ranked in only one version has
    null for the other.
    """
    analyses = resolve_analyses(request)
    columns = get_required_columns(analyses)
    folder = storage.create_session_folder(spark, "without-refilings")

    def deduplicate(table: str) -> DataFrame:
        deduplicated = without_refilings(read_table(spark, source, table), table)
        return replace_table(
            deduplicated.select(sorted(columns[table])), f"{folder}/{table}"
        )

    versions = {
        "as_filed": source,
        "without_refilings": map_concurrently(spark, deduplicate, columns),
    }
    results = [
        analysis.run(spark, tables)
        .toDF(*analysis.label_columns, version)
        .withColumn("analysis_no", lit(analysis.number))
        for version, tables in versions.items()
        for analysis in analyses
    ]
    keys = empty_table(spark, struct(analysis_no=INT, label=TEXT, ethnicity=TEXT))
    return (
        union_by_name(keys, *results)
        .groupBy(keys.columns)
        .agg(*[F.sum(v).alias(v) for v in versions])
    )


def injury_revisions(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count people whose first and last records differ in injury severity, with the lag in days.

    This captures deaths in hospital, which show how long a period's death count keeps rising.
    """
    record = F.struct("received_ts", col("prsn_injry_sev_id").alias("severity"))
    lag_days = micros_between("first.received_ts", "last.received_ts") / MICROS_PER_DAY
    first_severity = col("first.severity")
    last_severity = col("last.severity")
    return (
        read_table(spark, source, "primary_person")
        .dropna(subset=[*PERSON_KEY, "received_ts", "prsn_injry_sev_id"])
        .groupBy(*PERSON_KEY)
        .agg(F.min(record).alias("first"), F.max(record).alias("last"))
        .filter((first_severity != last_severity) & (lag_days > 0))
        .groupBy(
            first_severity.alias("first_severity"), last_severity.alias("last_severity")
        )
        .agg(
            row_count("people"),
            avg(lag_days).alias("mean_days"),
            F.max(lag_days).alias("max_days"),
        )
    )
