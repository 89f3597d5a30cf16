"""Detect anomalous crashes with unlikely combinations of feature values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log2,
    struct,
)

from roadledger.functions import predicates as P
from roadledger.functions.measures import any_row, total
from roadledger.functions.scalars import damage_level
from roadledger.operators.aggregates import distinct_keys, group_count, union_by_name
from roadledger.operators.checkpoints import checkpoint
from roadledger.plans.unit_facts import select_unit_flags, marked
from roadledger.schemas import DAMAGE_COLUMNS, PERSON_KEY, UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

# For each crash feature: its bin lower bounds and its parents in the Bayesian network.
# Values below the first bound get a separate bin, which catches negative and missing values.
_FEATURE_SPECS = {
    "vehicles": ((1, 2, 3, 5, 10), ()),
    "people": ((1, 2, 3, 5, 10), ("vehicles",)),
    "worst_damage": ((0, 1, 3, 5, 7), ("vehicles",)),
    "injuries": ((0, 1, 2, 4), ("people", "worst_damage")),
    "deaths": ((0, 1, 2), ("people", "worst_damage")),
    "killed_people": ((1, 2), ("deaths",)),
    "charges": ((1, 2, 4), ("vehicles",)),
    "damaged_properties": ((1,), ("vehicles", "worst_damage")),
}
# The top bin is unbounded and has a power-law tail: each doubling adds this many bits.
TAIL_BITS = 3
# Penalty for a negative injury or death count in any version of a record.
IMPOSSIBLE_BITS = 30


def crash_figures(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute per-crash features, deduplicating vehicles, people, charges and properties."""
    vehicles = select_unit_flags(
        read_table(spark, source, "units"),
        listed=lit(True),
        worst_damage=greatest(*map(damage_level, DAMAGE_COLUMNS)),
        injuries=col("tot_injry_cnt"),
        deaths=col("death_cnt"),
        negative_counter=least("tot_injry_cnt", "death_cnt") < 0,
    )
    people = read_table(spark, source, "primary_person").groupBy(*PERSON_KEY)
    charges = distinct_keys(
        read_table(spark, source, "charges"), [*PERSON_KEY, "charge"]
    )
    damages = read_table(spark, source, "damages").filter(~P.reports_no_property())
    properties = distinct_keys(damages, ["crash_id", "damaged_property"])
    combined = union_by_name(
        vehicles,
        people.agg(any_row(P.is_killed()).alias("killed")),
        marked(charges, "charged"),
        properties.select("crash_id", lit(True).alias("property")),
    )
    units = (
        combined.filter(P.has_crash_id())
        .groupBy(*UNIT_KEY)
        .agg(
            any_row("listed").cast("int").alias("vehicles"),
            count("killed").alias("people"),
            *[
                F.max(name).alias(name)
                for name in ("worst_damage", "injuries", "deaths")
            ],
            count_if("killed").alias("killed_people"),
            count("charged").alias("charges"),
            count("property").alias("damaged_properties"),
            any_row("negative_counter").alias("negative_counter"),
        )
    )
    return units.groupBy("crash_id").agg(
        *[
            (F.max if name == "worst_damage" else total)(name).alias(name)
            for name in _FEATURE_SPECS
        ],
        any_row("negative_counter").alias("negative_counter"),
    )


def _band(feature: str) -> Column:
    bin_edges, _ = _FEATURE_SPECS[feature]
    return coalesce(
        sum((col(feature) >= edge).cast("int") for edge in bin_edges), lit(0)
    )


def _surprisal(feature: str) -> Column:
    """Return the surprisal, in bits, of the feature's bin given the bins of its parents."""
    bin_edges, parents = _FEATURE_SPECS[feature]
    parent_cols = [f"{parent}_band" for parent in parents]
    parent_count = F.sum("count").over(Window.partitionBy(*parent_cols))
    joint_count = F.sum("count").over(
        Window.partitionBy(*parent_cols, f"{feature}_band")
    )
    return -log2((joint_count + 0.5) / (parent_count + 0.5 * (len(bin_edges) + 1)))


def _tail_surprisal(feature: str) -> Column:
    """Return the extra surprisal, in bits, for exceeding the lower bound of the top bin."""
    bin_edges, _ = _FEATURE_SPECS[feature]
    return TAIL_BITS * log2(greatest(col(feature) / bin_edges[-1], lit(1)))


def unusual_crash_records(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return every crash with its features and an anomaly `score`.

    The score is the crash's surprisal in bits under a small Bayesian network fitted to all
    crashes: deaths without damage score high, as do people marked killed with no death count.
    Extreme values and negative counts add to it, and `oddest_figure` names the largest contributor.
    `tail_share` is the fraction of crashes that score at least as high, so filtering on it gives a
    review queue of the desired size.
    """
    bins = {f"{feature}_band": _band(feature) for feature in _FEATURE_SPECS}
    crashes = checkpoint(crash_figures(spark, source).withColumns(bins)).frame

    # One row per combination of bins: at most 103,680, which bounds the windows and the broadcast.
    surprisals = [_surprisal(name).alias(f"{name}_bits") for name in _FEATURE_SPECS]
    bin_scores = checkpoint(
        group_count(crashes, *bins).select(*bins, *surprisals)
    ).frame
    contributions = {
        name: col(f"{name}_bits") + _tail_surprisal(name) for name in _FEATURE_SPECS
    }
    contributions["negative_counter"] = (
        col("negative_counter").cast("double") * IMPOSSIBLE_BITS
    )
    top_contributor = greatest(
        *[struct(bits.alias("bits"), lit(name)) for name, bits in contributions.items()]
    )
    scored = crashes.join(broadcast(bin_scores), list(bins)).select(
        "crash_id",
        *contributions,
        F.round(sum(contributions.values()), 2).alias("score"),
        top_contributor["col2"].alias("oddest_figure"),
    )

    # Scores of bigint features stay below 2,100 bits, so there are at most 210,000 distinct scores.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("score")))
    tail_share = (cumulative_count / F.sum("count").over(Window.partitionBy())).alias(
        "tail_share"
    )
    tail_shares = group_count(scored, "score").select("score", tail_share)
    return scored.join(broadcast(tail_shares), "score").select(
        *scored.columns, "tail_share"
    )
