"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Keep the last value of a duplicate JSON key. By default, Spark rejects the object.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Results don't depend on any of these; the jobs run in a session with Spark's defaults too.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are aggregated per city or skill; by default, Spark falls back to sort-based
    # aggregation beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Batches and iterations repeat their plans, so a larger cache lets them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # These two features only add setup overhead, per JVM and per column expression respectively.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("hiremill")
    if master:
        builder = builder.master(master)
    return apply_required_settings(
        builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to the session. Called when opening a warehouse or an input."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so stragglers don't leave executors idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
