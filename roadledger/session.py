"""Spark session configuration, size limits, and helpers for running actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run of the reports overflows the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile larger methods, so have Spark split such a stage's code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each application has a single user, so isolation would only slow down codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UNSORTED_WRITE_SETTINGS = {
    # Defer the sort decision until the write starts, so these can safely change after planning.
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "24",
}


def session_builder(app_name: str = "roadledger") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The deployment sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    They otherwise remain until garbage collection. Intended for queries whose results are saved.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # When contexts overlap, only the one that enabled the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Use concurrent file writers instead of sorting for partitioned writes in the block.

    A task keeps one file open per output partition. After 24, it sorts its remaining rows.
    """
    previous_conf = {key: spark.conf.get(key) for key in _UNSORTED_WRITE_SETTINGS}
    changed_keys = [
        key
        for key, value in _UNSORTED_WRITE_SETTINGS.items()
        if previous_conf[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, _UNSORTED_WRITE_SETTINGS[key])
    try:
        yield
    finally:
        for key in reversed(changed_keys):
            spark.conf.set(key, previous_conf[key])


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def estimated_size(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. It uses file sizes and ignores filters."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on all items concurrently, so straggler tasks do not leave the cluster idle.

    Waits for every action before raising the first failure. Job groups and tags are inherited.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        # Each call is wrapped separately because a wrapper owns one mutable set of job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run zero-argument actions concurrently using `map_concurrently`."""
    map_concurrently(spark, lambda action: action(), actions)
