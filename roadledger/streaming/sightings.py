"""Streaming deduplication: append each key once, in the micro-batch where it first qualifies."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from roadledger.functions import predicates as P
from roadledger.operators.aggregates import union_by_name
from roadledger.plans.unit_facts import marked
from roadledger.schemas import PERSON_KEY, UNIT_KEY
from roadledger.sources.stored_tables import BatchTable
from roadledger.streaming.jobs import StreamJob


def emit_first_matches(
    stream: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    """Emit each key once, as soon as every condition has been met by at least one of its rows.

    Requires update output mode. `dropDuplicates` and stream-stream joins shuffle every duplicate
    of a key to one task. An aggregation combines duplicates before the shuffle and keeps one small
    state row per key: the min and max batch timestamp at which each condition was met. If both
    equal the current batch timestamp, which is stable across replays, the condition is newly met.
    """
    batch_ts = current_timestamp()
    agg_exprs, met, newly_met = [], [], []
    for index, condition in enumerate(conditions or [lit(True)]):
        met_ts = when(condition, col("_now"))
        min_col = f"_min{index}"
        max_col = f"_max{index}"
        agg_exprs += [F.min(met_ts).alias(min_col), F.max(met_ts).alias(max_col)]
        met.append(col(min_col).isNotNull())
        newly_met.append((col(min_col) == batch_ts) & (col(max_col) == batch_ts))
    state_df = stream.withColumn("_now", batch_ts).groupBy(*keys).agg(*agg_exprs)
    return state_df.filter(reduce(and_, met) & reduce(or_, newly_met)).select(*keys)


def _append_job(stream: DataFrame, folder: str, table_name: str) -> StreamJob:
    table = BatchTable(stream.sparkSession, f"{folder}/{table_name}", stream.schema)
    return StreamJob(
        folder, stream, "update", table.write_once, table, large_state=True
    )


def distinct_charges(charges: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates charges, no matter how often or how late they are resent."""
    new_charges = emit_first_matches(charges, [*PERSON_KEY, "charge", "citation_nbr"])
    return _append_job(new_charges, folder, "charges")


def hit_and_run_matches(units: DataFrame, people: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each hit-and-run vehicle with a licensed person once both arrive."""
    flagged_reports = union_by_name(
        marked(units.filter(P.is_hit_and_run()), "fled"),
        marked(people.filter(P.is_licensed()), "licensed"),
    ).filter(P.has_unit_key())
    new_matches = emit_first_matches(
        flagged_reports, UNIT_KEY, col("fled"), col("licensed")
    )
    return _append_job(new_matches, folder, "matches")
