"""Predict per-vehicle probabilities of severe injury and unrecorded alcohol involvement."""

from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    pmod,
    size,
    sort_array,
)

from roadledger import labels
from roadledger.functions import predicates as P
from roadledger.functions.measures import any_row
from roadledger.functions.scalars import age_band, damage_level
from roadledger.functions.text import extract_words
from roadledger.models.fitting import with_predicted_probability
from roadledger.operators.aggregates import union_by_name
from roadledger.plans.unit_facts import select_unit_flags
from roadledger.schemas import DAMAGE_COLUMNS, UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

# Number of hash buckets for body styles and words, which fixes the model size.
_NUM_STYLE_FEATURES = 2**10
_NUM_WORD_FEATURES = 2**15


def _vehicle_predictors() -> dict[str, Column]:
    main_damage, other_damage = map(damage_level, DAMAGE_COLUMNS)
    return {
        "damage": coalesce(main_damage, other_damage),
        "main_damage_rated": main_damage.isNotNull(),
        "any_damage_rated": coalesce(main_damage, other_damage).isNotNull(),
        "alcohol": P.involves_alcohol(),
        "style": pmod(F.hash("veh_body_styl_id"), lit(_NUM_STYLE_FEATURES)),
    }


def _occupant_predictors() -> dict[str, Column]:
    role, airbag, restraint = map(
        col, ["prsn_type_id", "prsn_airbag_id", "prsn_rest_id"]
    )
    return {
        "unrestrained": restraint == labels.NONE,
        "helmeted": restraint == labels.HELMET,
        "airbag_deployed": airbag.startswith(labels.AIRBAG_DEPLOYED),
        "airbag_not_deployed": P.airbag_not_deployed(),
        "airbag_not_fitted": airbag == labels.AIRBAG_NOT_FITTED,
        "rider": role.contains(labels.MOTORCYCLE),
        "pedestrian": role == labels.PEDESTRIAN,
        "passenger": role == labels.PASSENGER,
        "crowded": col("prsn_nbr") > 2,
        "age_known": age_band().isNotNull(),
        "decades": age_band() / 10,
    }


def injury_risk_model(spark: SparkSession, source: TableSource) -> DataFrame:
    """Predict each occupied vehicle's `risk` of an occupant being killed or seriously injured.

    Fits a logistic regression on damage, body style, alcohol, airbags, restraints and occupant
    roles and ages. Each predictor is the maximum over the vehicle's rows, so a person record
    resubmitted with a worse injury cannot leak the label. The casualty counts are never read.
    """
    vehicle_features = _vehicle_predictors()
    occupant_features = _occupant_predictors()
    feature_cols = [*vehicle_features, *occupant_features]
    is_severe = col("prsn_injry_sev_id").isin(labels.KILLED, labels.SERIOUS_INJURY)
    present = lit(True)
    people = read_table(spark, source, "primary_person")
    units = (
        union_by_name(
            select_unit_flags(
                read_table(spark, source, "units"), listed=present, **vehicle_features
            ),
            select_unit_flags(
                people, occupied=present, severe=is_severe, **occupant_features
            ),
        )
        .filter(P.has_unit_key())
        .groupBy(*UNIT_KEY)
        .agg(
            *[any_row(flag).alias(flag) for flag in ("listed", "occupied", "severe")],
            *[
                coalesce(F.max(name).cast("int"), lit(0)).alias(name)
                for name in feature_cols
            ],
        )
        .filter(col("listed") & col("occupied"))
    )
    encoder = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=["style"],
        outputCol="features",
        numFeatures=2**12,
    )
    scored = with_predicted_probability(units, "severe", feature_cols, encoder, "risk")
    return scored.select(*UNIT_KEY, "held_out", "severe", "risk")


def alcohol_from_charges_model(spark: SparkSession, source: TableSource) -> DataFrame:
    """Predict an alcohol involvement `score` for each charged vehicle from its charge text alone.

    Analysis 8 probably misses vehicles with a high score but no recorded alcohol factor.
    """
    charges = read_table(spark, source, "charges").filter(col("charge").isNotNull())
    charge_words = charges.select(
        *UNIT_KEY, explode_outer(extract_words("charge", 2)).alias("word")
    )
    vehicles = read_table(spark, source, "units")
    units = (
        union_by_name(
            select_unit_flags(vehicles, listed=lit(True), alcohol=P.involves_alcohol()),
            select_unit_flags(
                charge_words, slot=pmod(F.hash("word"), lit(_NUM_WORD_FEATURES))
            ),
        )
        .filter(P.has_unit_key())
        .groupBy(*UNIT_KEY)
        .agg(
            any_row("listed").alias("listed"),
            any_row("alcohol").alias("alcohol"),
            sort_array(collect_set("slot")).alias("slots"),
        )
        .filter(col("listed") & (size("slots") > 0))
    )
    encoder = HashingTF(
        inputCol="slots", outputCol="features", numFeatures=_NUM_WORD_FEATURES
    )
    scored = with_predicted_probability(units, "alcohol", ["slots"], encoder, "score")
    return scored.select(*UNIT_KEY, "held_out", "alcohol", "score")
