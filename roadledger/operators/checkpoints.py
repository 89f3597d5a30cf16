"""Reliable checkpoints that record row counts, size estimates and custom metrics."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadledger.functions.measures import row_count, total
from roadledger.session import broadcast_limit
from roadledger.sources import storage

_WORD_BYTES = 8


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + _WORD_BYTES
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return coalesce(element_bytes, lit(0)) + 2 * _WORD_BYTES
    if isinstance(data_type, StructType | MapType):
        return _estimate_bytes(to_json(value), StringType())
    return lit(_WORD_BYTES)


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame saved to shared storage, with its row count, estimated bytes and metrics."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= broadcast_limit(self.frame.sparkSession)


def checkpoint(frame: DataFrame, **metrics: Column) -> Checkpoint:
    """Materialise `frame` and truncate its lineage with a checkpoint that survives executor loss.

    Size, row count and the given aggregates are observed during the write, without an extra pass.
    """
    storage.get_shared_folder(frame.sparkSession)
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in frame.schema
    )
    observation_name = uuid.uuid4().hex
    observed = frame.observe(
        observation_name,
        row_count("_rows"),
        total(row_bytes).alias("_size"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    checkpointed = observed.checkpoint()
    # Avoid `Observation`: in Spark 4.1 it leaves the session unserializable,
    # which breaks subsequent MLlib model scoring.
    metric_values = json.loads(
        observed._jdf.queryExecution().observedMetrics().apply(observation_name).json()
    )
    return Checkpoint(
        checkpointed,
        metric_values.pop("_rows"),
        metric_values.pop("_size"),
        metric_values,
    )
