"""Alerts for crashes with multiple fatalities, computed from a stream of `primary_person` rows."""

from collections.abc import Iterator
from heapq import nsmallest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nullif, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadledger.functions import predicates as P
from roadledger.sources.stored_tables import BatchTable, KeyedTable
from roadledger.streaming.jobs import StreamJob

# Sentinel for a null timestamp. It sorts last and keeps the column an exact integer in pandas.
_NEVER = 2**63 - 1


def male_fatality_alerts(
    people: DataFrame, folder: str, more_than: int = 2
) -> StreamJob:
    """Alert as soon as a crash's male fatality count exceeds `more_than`, and keep it updated.

    `reached_ts` is the received time of the row that exceeded the threshold, and moves earlier if
    older rows arrive late. The state for each crash holds its fatality count and earliest
    timestamps, and never expires. A batch only accesses state for the crashes it contains.
    """

    def update_state(key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState):
        count, earliest = state.get if state.exists else (0, [])
        for pdf in pdf_iter:
            count += len(pdf)
            earliest = nsmallest(more_than + 1, [*earliest, *pdf["micros"].tolist()])
        state.update((count, earliest))
        if count > more_than:
            yield pd.DataFrame(
                {"crash_id": key, "killed_male_rows": count, "micros": earliest[-1]}
            )

    fatality_counts = (
        people.where(P.has_crash_id() & P.is_male() & P.is_killed())
        .select(
            "crash_id",
            coalesce(unix_micros("received_ts"), lit(_NEVER)).alias("micros"),
        )
        .groupBy("crash_id")
        .applyInPandasWithState(
            update_state,
            outputStructType="crash_id long, killed_male_rows long, micros long",
            stateStructType="toll long, earliest array<long>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    reached_ts = timestamp_micros(nullif("micros", lit(_NEVER)))
    alerts = fatality_counts.withColumn("reached_ts", reached_ts).drop("micros")
    versions = BatchTable(people.sparkSession, f"{folder}/alerts", alerts.schema)
    table = KeyedTable(versions, keys=["crash_id"])
    return StreamJob(folder, alerts, "update", table.upsert, table, large_state=True)
