"""A Poisson model that separates the effects of make, body style and alcohol on casualties."""

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    row_number,
    struct,
    to_json,
    try_divide,
)

from roadledger.functions import predicates as P
from roadledger.functions.measures import row_count
from roadledger.functions.scalars import casualties
from roadledger.operators.aggregates import group_count, group_sum
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import descending_order, top_k
from roadledger.sources.tables import TableSource, read_table

_EFFECTS = ["veh_make_id", "veh_body_styl_id", "alcohol"]
_LEVELS = [f"{effect}_level" for effect in _EFFECTS]
_POOLS = [f"{effect}_pool" for effect in _EFFECTS]
# The most frequent levels of each effect get their own pool, and the rest share pool 0. This bounds
# the size of the in-memory fit. It affects the convergence rate, not the solution.
MAX_UNPOOLED_LEVELS = 300
MAX_ITERATIONS = 50_000
# Convergence tolerances. Sparse tables can have their optimum at infinity and converge slowly.
_TIGHT, _LOOSE, _TIGHT_SWEEPS = 1e-9, 5e-4, 200


def _level(effect: str) -> Column:
    """Encode the effect's value as a non-null join key."""
    return to_json(struct(effect), {"ignoreNullFields": "false"})


def _with_pools(cells: DataFrame) -> DataFrame:
    pooled = cells
    for level, pool in zip(_LEVELS, _POOLS):
        order = descending_order("count", level)
        top_levels = top_k(
            group_sum(cells, level, of="unit_rows"), order, MAX_UNPOOLED_LEVELS
        )
        pool_ids = top_levels.select(
            level, row_number().over(Window.orderBy(*order)).alias(pool)
        )
        pooled = pooled.join(broadcast(pool_ids), level, "left")
    return pooled.fillna(0, _POOLS)


def _compute_marginals(cells: DataFrame, *keys: str) -> DataFrame:
    expected = F.sum(col("unit_rows") * col("fitted_rate")).alias("expected")
    return cells.groupBy(*keys).agg(F.sum("casualties").alias("observed"), expected)


def _proportional_fit(
    pools: list, observed: np.ndarray, expected: np.ndarray
) -> list[np.ndarray]:
    """Estimate a factor for each pool of each effect by iterative proportional fitting."""
    targets = [np.bincount(pool, observed, 1) for pool in pools]
    factors = [np.ones(len(target)) for target in targets]
    for iteration in range(MAX_ITERATIONS):
        tolerance = _TIGHT if iteration < _TIGHT_SWEEPS else _LOOSE
        converged = True
        for pool, target, factor in zip(pools, targets, factors):
            marginal = np.bincount(pool, expected, 1)
            if (np.abs(marginal - target) > tolerance * np.maximum(target, 10)).any():
                scale = np.divide(
                    target, marginal, out=np.ones(len(target)), where=marginal > 0
                )
                factor *= scale
                expected = expected * scale[pool]
                converged = False
        if converged:
            return factors
    raise ArithmeticError(
        f"the casualty rates did not settle in {MAX_ITERATIONS} sweeps"
    )


def _fit_pools(cells: DataFrame) -> DataFrame:
    """Rescale the rates to match the observed casualties of every pool."""
    *pools, observed, expected = map(
        np.asarray, _compute_marginals(cells, *_POOLS).toArrow().columns
    )
    factors = _proportional_fit(pools, observed, expected)
    factor_cols = [
        lit(factor.tolist())[col(pool)] for pool, factor in zip(_POOLS, factors)
    ]
    return cells.withColumn(
        "fitted_rate", math.prod(factor_cols, start=col("fitted_rate"))
    )


def _fit_labels(cells: DataFrame, level: str) -> DataFrame:
    """Rescale rates to match each level's casualties; return `cells` itself if within tolerance."""
    observed = col("observed")
    expected = col("expected")
    exceeds_tolerance = F.abs(expected - observed) > _LOOSE * greatest(
        observed, lit(10)
    )
    marginals = checkpoint(
        _compute_marginals(cells, level), off=count_if(exceeds_tolerance)
    )
    if not marginals.metrics["off"]:
        return cells
    rate = col("fitted_rate") * coalesce(try_divide(observed, expected), lit(1))
    joined = lookup_join(cells, marginals, [level], spread_by=_LEVELS)
    return checkpoint(
        joined.withColumn("fitted_rate", rate).select(cells.columns)
    ).frame


def _flag_singleton_cells(cells: DataFrame, level: str) -> DataFrame:
    """Flag a level's only cell as `alone`; it is fitted exactly regardless of the other factors."""
    with_counts = lookup_join(
        cells, checkpoint(group_count(cells, level)), [level], spread_by=_LEVELS
    )
    is_singleton = col("alone") | (col("count") == 1)
    return checkpoint(with_counts.withColumn("alone", is_singleton).drop("count")).frame


def _fit(cells: DataFrame, high_cardinality_cols: list[str]) -> DataFrame:
    """Fit frequent levels jointly in memory and rescale the rest via joins until convergence."""
    for _ in range(MAX_ITERATIONS):
        fitted = _fit_pools(cells)
        cells = reduce(_fit_labels, high_cardinality_cols, fitted)
        if cells is fitted:
            return fitted
    raise ArithmeticError(
        f"the casualty rates did not settle in {MAX_ITERATIONS} sweeps"
    )


def casualty_rate_model(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return observed casualties and the fitted per-vehicle rate by make, body style and alcohol.

    `fitted_rate` is the product of one factor per effect. The maximum-likelihood factors reproduce
    the marginal casualty totals of every make, style and alcohol value, so one pass over the
    vehicles gives the sufficient statistics. Rows with a null or negative count are excluded.
    """
    cells = checkpoint(
        read_table(spark, source, "units")
        .filter((col("tot_injry_cnt") >= 0) & (col("death_cnt") >= 0))
        .withColumn("alcohol", coalesce(P.involves_alcohol(), lit(False)))
        .groupBy(*_EFFECTS)
        .agg(row_count("unit_rows"), F.sum(casualties()).alias("casualties"))
        .withColumns(
            {"fitted_rate": lit(1.0), **dict(zip(_LEVELS, map(_level, _EFFECTS)))}
        )
    )
    shared_pool_counts = {
        level: count_if(col(pool) == 0) for level, pool in zip(_LEVELS, _POOLS)
    }
    pooled = checkpoint(_with_pools(cells.frame), **shared_pool_counts)
    high_cardinality_cols = [level for level in _LEVELS if pooled.metrics[level]]
    flagged = reduce(
        _flag_singleton_cells,
        high_cardinality_cols,
        pooled.frame.withColumn("alone", lit(False)),
    )
    observed_rate = col("casualties") / col("unit_rows")
    singletons = flagged.filter("alone").withColumn("fitted_rate", observed_rate)
    fitted = _fit(flagged.filter(~col("alone")), high_cardinality_cols).unionByName(
        singletons
    )
    return fitted.select(*_EFFECTS, "unit_rows", "casualties", "fitted_rate")
