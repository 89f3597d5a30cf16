"""Person-level injury records, k-anonymized for public release."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, substring, when

from roadledger.functions.scalars import age_band
from roadledger.operators.aggregates import group_count, group_sum
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join
from roadledger.plans.quality.refilings import without_refilings
from roadledger.schemas import PERSON_KEY
from roadledger.sources import storage
from roadledger.sources.tables import TableSource, read_table, replace_table

_QUASI_IDENTIFIERS = ["zip_area", "age_band", "prsn_gndr_id", "prsn_ethnicity_id"]
# Suppression level n (`blur_level`) sets the first n of these columns to null.
_SUPPRESSION_ORDER = ["zip_area", "prsn_ethnicity_id", "age_band"]
_PASSTHROUGH_COLUMNS = [
    "prsn_type_id",
    "prsn_injry_sev_id",
    "prsn_airbag_id",
    "prsn_rest_id",
]


def _with_suppression_levels(groups: DataFrame, min_group_size: int) -> DataFrame:
    """Assign each quasi-identifier group the lowest suppression level that meets `min_group_size`.

    At each level, only people not assigned to a lower level count towards the group size.
    """
    groups = groups.withColumn("blur_level", lit(None).cast("int"))
    for level in range(len(_SUPPRESSION_ORDER) + 1):
        retained_cols = [
            f"traits.{name}"
            for name in _QUASI_IDENTIFIERS
            if name not in _SUPPRESSION_ORDER[:level]
        ]
        unassigned_count = when(isnull("blur_level"), col("count"))
        new_level = when(
            F.sum(unassigned_count).over(Window.partitionBy(retained_cols))
            >= min_group_size,
            level,
        )
        groups = groups.withColumn("blur_level", coalesce("blur_level", new_level))
    return groups


def _apply_suppression(trait: str) -> Column:
    max_visible_level = [*_SUPPRESSION_ORDER, trait].index(trait)
    return when(col("blur_level") <= max_visible_level, col("traits")[trait]).alias(
        trait
    )


def public_person_release(
    spark: SparkSession,
    source: TableSource,
    folder: str | None = None,
    min_group_size: int = 5,
) -> DataFrame:
    """Publish each person's latest record, de-identified and k-anonymized (k = `min_group_size`).

    ZIP area, then ethnicity, then age are suppressed as needed, and people whose group is still too
    small are withheld. Writes `release.parquet` and a separate `blur_levels.parquet` (where the
    null level counts withheld people) to `folder`, which defaults to a session-scoped folder.
    """
    folder = folder or storage.create_session_folder(spark, "release")
    records = read_table(spark, source, "primary_person").dropna(subset=PERSON_KEY)
    zip_area = when(col("drvr_zip").rlike("^[0-9]{5}"), substring("drvr_zip", 1, 3))
    people = checkpoint(
        without_refilings(records, "primary_person")
        .withColumns({"zip_area": zip_area, "age_band": age_band()})
        .select(struct(*_QUASI_IDENTIFIERS).alias("traits"), *_PASSTHROUGH_COLUMNS)
    ).frame
    groups = checkpoint(
        _with_suppression_levels(group_count(people, "traits"), min_group_size)
    )
    publishable = lookup_join(people, groups, ["traits"]).dropna(subset="blur_level")
    release = publishable.select(
        *map(_apply_suppression, _QUASI_IDENTIFIERS),
        "blur_level",
        *_PASSTHROUGH_COLUMNS,
    )

    if (
        not group_count(release, *_QUASI_IDENTIFIERS)
        .filter(col("count") < min_group_size)
        .isEmpty()
    ):
        raise ValueError(
            f"fewer than {min_group_size} people would look alike; nothing is published"
        )
    level_counts = group_sum(groups.frame, "blur_level", of="count", name="people")
    replace_table(level_counts, f"{folder}/blur_levels.parquet")
    return replace_table(release, f"{folder}/release.parquet")
