"""Fit Bradley-Terry ratings for vehicle makes from relative damage in two-vehicle crashes."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, log, stack, struct, when

from roadledger.functions import predicates as P
from roadledger.functions.measures import total
from roadledger.functions.scalars import damage_level, floor_divide
from roadledger.operators.aggregates import group_count
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import descending_order
from roadledger.operators.sequences import global_row_number
from roadledger.sources.tables import TableSource, read_table

# Maximum number of makes fitted in one task, with the strengths of all other makes held fixed.
MAKES_PER_BLOCK = 400
MAX_STEPS = 100_000
# Opponents outside a block are binned by log strength and represented by the bin mean.
# This bounds task memory and changes an expected win by less than 1e-6.
_BIN_WIDTH = 0.005
_CONVERGENCE_TOLERANCE = 1e-6
# After this many sweeps, halve the step size to damp any oscillation between blocks.
_FULL_SWEEPS = 8


def count_pairwise_outcomes(units: DataFrame) -> DataFrame:
    """Count crashes of exactly two unit rows by `winner` (the less damaged make) and `loser`."""
    level = damage_level("veh_dmag_scl_1_id")
    vehicle_damage = when(
        P.has_known_make() & level.isNotNull(),
        struct(level.alias("level"), col("veh_make_id").alias("make")),
    )
    comparisons = (
        units.filter(P.has_crash_id())
        .select("crash_id", vehicle_damage.alias("side"))
        .groupBy("crash_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("side").alias("low"),
            F.max("side").alias("high"),
        )
        .filter(
            (col("rows") == 2)
            & (col("low.level") < col("high.level"))
            & (col("low.make") != col("high.make"))
        )
    )
    outcomes = comparisons.select("low.make", "high.make").toDF("winner", "loser")
    return group_count(outcomes, "winner", "loser")


def _bin_opponents(opponents: DataFrame, *keys: str) -> DataFrame:
    """Bin opponents by log strength; return each bin's geometric mean `strength` and `count`."""
    log_strength = log("strength")
    count = col("count")
    mean_strength = exp(F.sum(count * log_strength) / F.sum(count)).alias("strength")
    bins = opponents.groupBy(*keys, floor(log_strength / _BIN_WIDTH).alias("bin"))
    return bins.agg(mean_strength, F.sum(count).alias("count")).drop("bin")


def _fit_block_strengths(
    makes: pa.Table, opponents: pa.Table, global_bins: pa.Table
) -> np.ndarray:
    """Fit one block's strengths with the minorise-maximise algorithm (Hunter, Ann. Statist., 2004).

    `opponents` holds each make's observed opponents: by name (`fellow`) within the block, and by
    strength outside it. `global_bins` holds the binned strengths of all makes, used to add one
    pseudo-draw against each.
    """

    def get_make_indices(make_ids: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(make_ids, makes["veh_make_id"].combine_chunks()).to_numpy()

    initial = makes["strength"].to_numpy()
    num_makes = global_bins["count"].to_numpy().sum()
    smoothed_wins = makes["wins"].to_numpy() + (num_makes - 1) / 2
    internal = opponents.drop_null()
    external = opponents.filter(opponents["fellow"].is_null())
    pair_counts = 1 - np.eye(len(initial))
    pair_counts[
        get_make_indices(internal["veh_make_id"]), get_make_indices(internal["fellow"])
    ] += internal["count"]
    make_idx = get_make_indices(external["veh_make_id"])
    external_strengths = external["strength"].to_numpy()
    external_counts = external["count"].to_numpy()
    draw_strengths = np.append(global_bins["strength"], initial)
    draw_counts = np.append(global_bins["count"], -np.ones(len(initial)))

    def compute_external_wins(current: np.ndarray) -> tuple[np.ndarray, float]:
        """Return expected wins outside the block and their sum's derivative in log strength."""
        p_observed = current[make_idx] / (current[make_idx] + external_strengths)
        p_pseudo = current[:, None] / np.add.outer(current, draw_strengths)
        slope = (external_counts * p_observed * (1 - p_observed)).sum() + (
            draw_counts * p_pseudo * (1 - p_pseudo)
        ).sum()
        return (
            np.bincount(make_idx, external_counts * p_observed, len(current))
            + (draw_counts * p_pseudo).sum(axis=1),
            slope,
        )

    strengths, external_wins = initial, 0
    for _ in range(MAX_STEPS):
        if len(initial) < num_makes:
            # Rescale the whole block, which otherwise converges slowly if most pairs are internal.
            external_wins, slope = compute_external_wins(strengths)
            residual = smoothed_wins.sum() - pair_counts.sum() / 2 - external_wins.sum()
            strengths = strengths * np.exp(np.clip(residual / slope, -1, 1))
            external_wins, _ = compute_external_wins(strengths)
        internal_wins = strengths * (
            pair_counts / np.add.outer(strengths, strengths)
        ).sum(axis=1)
        update_ratio = smoothed_wins / (internal_wins + external_wins)
        strengths = strengths * update_ratio
        if np.allclose(
            update_ratio,
            1,
            rtol=1e-12 if len(initial) == num_makes else _CONVERGENCE_TOLERANCE / 100,
            atol=0,
        ):
            # Blocks update in parallel, so each removes its own contribution to the global shift.
            return strengths / np.exp(np.log(strengths / initial).sum() / num_makes)
    raise ArithmeticError(f"the ratings did not settle in {MAX_STEPS} steps")


def _run_sweep(makes: Checkpoint, pair_counts: DataFrame, stride: float) -> Checkpoint:
    """Refit every block once. `pair_counts` holds the `count` per `block`, make and `opponent`."""
    global_bins = _bin_opponents(makes.frame.withColumn("count", lit(1))).toArrow()
    opponent_lookup = makes.frame.select("veh_make_id", "block", "strength")
    opponent_lookup = replace(
        makes, frame=opponent_lookup.toDF("opponent", "their_block", "strength")
    )
    pairs = lookup_join(
        pair_counts, opponent_lookup, ["opponent"], spread_by=["veh_make_id"]
    )
    internal_opponent = when(col("their_block") == col("block"), col("opponent"))
    pairs = _bin_opponents(
        pairs.withColumn("fellow", internal_opponent), "block", "veh_make_id", "fellow"
    )

    def update_block(block: pa.Table, opponents: pa.Table) -> pa.Table:
        initial = block["strength"].to_numpy()
        log_change = np.log(
            _fit_block_strengths(block, opponents, global_bins) / initial
        )
        results = {
            "strength": initial * np.exp(stride * log_change),
            "change": log_change,
        }
        return pa.table(dict(zip(block.column_names, block.columns)) | results)

    blocks = makes.frame.groupBy("block").cogroup(
        checkpoint(pairs).frame.groupBy("block")
    )
    return checkpoint(
        blocks.applyInArrow(update_block, makes.frame.schema),
        unsettled=F.max("change") - F.min("change"),
        strength=F.sum("strength"),
    )


def make_damage_ratings(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each make's `contests`, `wins` and opponent-adjusted Bradley-Terry `strength`.

    Make i beats j with probability s_i / (s_i + s_j). Every pair of makes gets a pseudo-count of
    half a win each, which keeps ratings finite for makes with no wins or no losses. Strengths are
    normalised to sum to 1.
    """
    outcomes = count_pairwise_outcomes(read_table(spark, source, "units")).select(
        stack(
            lit(2), "winner", "loser", "count", "loser", "winner", lit(0).cast("long")
        ),
        "count",
    )
    outcomes = checkpoint(
        outcomes.toDF("veh_make_id", "opponent", "wins", "count")
    ).frame
    initial_columns = {
        "block": lit(0).cast("long"),
        "strength": lit(1.0),
        "change": lit(0.0),
    }
    makes = outcomes.groupBy("veh_make_id").agg(
        total("count").alias("contests"), total("wins")
    )
    makes = checkpoint(
        makes.toDF("veh_make_id", "contests", "wins").withColumns(initial_columns)
    )
    num_blocks = math.ceil(makes.rows / MAKES_PER_BLOCK)
    if num_blocks > 1:
        # Makes with the most comparisons are the most strongly coupled, so they share a block.
        ranked = global_row_number(
            makes.frame, descending_order("contests", "veh_make_id")
        )
        block_id = floor_divide((col("place") - 1) * num_blocks, makes.rows)
        makes = checkpoint(ranked.withColumn("block", block_id).drop("place"))
    block_lookup = replace(makes, frame=makes.frame.select("veh_make_id", "block"))
    pair_counts = checkpoint(
        lookup_join(outcomes.drop("wins"), block_lookup, ["veh_make_id"])
    ).frame

    for sweep in range(MAX_STEPS):
        makes = _run_sweep(
            makes, pair_counts, stride=1 if sweep < _FULL_SWEEPS else 0.5
        )
        if num_blocks <= 1 or makes.metrics["unsettled"] < _CONVERGENCE_TOLERANCE:
            normalised = col("strength") / lit(makes.metrics["strength"])
            return makes.frame.select(
                "veh_make_id", "contests", "wins", normalised.alias("strength")
            )
    raise ArithmeticError(f"the ratings did not settle in {MAX_STEPS} sweeps")
