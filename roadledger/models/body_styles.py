"""Impute missing vehicle body styles."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from roadledger.functions import predicates as P
from roadledger.functions.measures import total
from roadledger.models.fitting import is_held_out
from roadledger.operators.aggregates import group_count
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import descending_order, most_frequent, top_per_group
from roadledger.schemas import UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

_VEHICLE_KEYS = ["vin", "make"]


def _filter_training_units(units: DataFrame) -> DataFrame:
    return units.filter(~col("held_out") & col("known_style").isNotNull())


def _with_modal_style(units: DataFrame) -> DataFrame:
    """Add the modal training style for each unit's make, falling back to the global mode."""
    counts = group_count(
        _filter_training_units(units), "make", col("known_style").alias("usual_style")
    )
    mode_by_make = top_per_group(
        counts, ["make"], descending_order("count", "usual_style")
    )
    global_mode = most_frequent(_filter_training_units(units), "known_style", 1).first()
    fallback = lit(global_mode.known_style if global_mode else None)
    enriched = lookup_join(
        units, checkpoint(mode_by_make.select("make", "usual_style")), ["make"], "left"
    )
    return enriched.withColumn("usual_style", coalesce("usual_style", fallback))


def _modal_style_per_vehicle(units: DataFrame) -> Checkpoint:
    """Compute the modal training style of each vehicle that appears more than once.

    Vehicle history is compared with the per-make baseline on `trials`, the training units that
    share a vehicle with another training unit. `gain` is the number of extra correct predictions.
    """
    observations = units.dropna(subset=_VEHICLE_KEYS).withColumn(
        "style", when(~col("held_out"), col("known_style"))
    )
    style_count = when(col("style").isNotNull(), col("count")).otherwise(0)
    num_labelled = F.sum(style_count)
    history_hits = F.sum(style_count * (style_count - 1.0)) / (num_labelled - 1)
    baseline_hits = total(when(col("style") == col("usual_style"), style_count))
    vehicles = (
        group_count(observations, *_VEHICLE_KEYS, "usual_style", "style")
        .groupBy(*_VEHICLE_KEYS)
        .agg(
            F.sum("count").alias("sightings"),
            F.min(struct(-style_count, "style"))["style"].alias("own_style"),
            when(num_labelled > 1, num_labelled).alias("trials"),
            when(num_labelled > 1, history_hits - baseline_hits).alias("gain"),
        )
        .filter(col("sightings") > 1)
    )
    return checkpoint(vehicles, trials=total("trials"), gain=total("gain"))


def body_style_imputation(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each vehicle's `known_style`, if any, and a `predicted_style` from other columns.

    The prediction is the vehicle's modal style in the training crashes, falling back to the mode
    for its make. Vehicle history is used only if it significantly outperforms that baseline on the
    training data, which is not the case when VINs are recorded unreliably.
    """
    units = checkpoint(
        read_table(spark, source, "units")
        .filter(P.has_unit_key())
        .groupBy(*UNIT_KEY)
        .agg(
            F.min(when(P.has_known_body_style(), col("veh_body_styl_id"))).alias(
                "known_style"
            ),
            F.min("veh_make_id").alias("make"),
            F.min(when(P.has_full_vin(), col("vin"))).alias("vin"),
        )
        .withColumn("held_out", is_held_out())
    )
    enriched = _with_modal_style(units.frame)
    prediction = col("usual_style")
    history = _modal_style_per_vehicle(enriched)
    if history.metrics["gain"] > 2 * math.sqrt(history.metrics["trials"]):
        enriched = lookup_join(enriched, history, _VEHICLE_KEYS, "left")
        prediction = coalesce("own_style", prediction)
    return enriched.select(
        *UNIT_KEY, "held_out", "known_style", prediction.alias("predicted_style")
    )
