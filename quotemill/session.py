"""Helpers for configuring a Spark session and running code in threads and Python workers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance settings only; results do not depend on them.
_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spark's default INT96 timestamps have no statistics, so time filters cannot skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling generated code for every stream and repeated job.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder tuned for these jobs. Master and resources are left to the cluster."""
    return SparkSession.builder.appName("quotemill").config(map=_SPARK_CONFIG)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent ``steps`` in a thread pool so that their Spark jobs share the cluster.

    Steps inherit the caller's job group. All of them finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item using ``run_concurrently`` and return results keyed by item."""
    steps = {item: partial(func, item) for item in items}
    return dict(zip(steps, run_concurrently(spark, *steps.values())))


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
