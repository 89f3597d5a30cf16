"""Batch job discovery. A job is a public function that requires only `spark` and `source`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.tables import TableSource

Job = Callable[[SparkSession, TableSource], DataFrame]

JOB_PACKAGES = ["roadledger.models", "roadledger.plans", "roadledger.sources"]


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "source"] and not func.__name__.startswith("_")


def discover_batch_jobs() -> dict[str, Job]:
    """Return all crash-record batch jobs keyed by name, in module order."""
    modules = [
        info.name
        for package in JOB_PACKAGES
        for info in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        )
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and _is_job(member)
    }
