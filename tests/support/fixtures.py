"""Pytest fixtures for the Spark session and the test data directories."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from roadledger.session import session_builder
from tests.support.tables import messy_tables, write_tables

# The optimizing JIT compiler is not worth its overhead for hundreds of tiny queries.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("roadledger-tests")
        .master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        # Use a non-UTC zone to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


# Disable automatic broadcast joins and partition coalescing to mimic plans for large tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, settings):
    """Parametrize a test over the data directories. The messy one uses `LARGE_DATA_SETTINGS`."""
    if request.param == "messy":
        settings(LARGE_DATA_SETTINGS)
    return request.getfixturevalue(f"{request.param}_dir")


def _run(spark, folder, job):
    result_df = job(spark, folder)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), plan
    return result_df.toArrow()


@cache
def _run_jobs_concurrently(spark, folder, jobs):
    with ThreadPoolExecutor(7) as pool:
        return {job: pool.submit(_run, spark, folder, job) for job in jobs}


@pytest.fixture
def result_of(request, spark, data_dir):
    """Return a function mapping a job in the test module's `JOBS` to its Arrow result on `data_dir`.

    A job uses only one core on small tables, so a module's jobs run concurrently and are cached.
    """
    futures = _run_jobs_concurrently(spark, data_dir, tuple(request.module.JOBS))
    return lambda job: futures[job].result()
