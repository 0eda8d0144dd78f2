"""Helpers for creating, configuring and sharing a SparkSession tuned for these jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The library also applies these settings to caller-provided sessions.
REQUIRED_SETTINGS = {
    # JSON allows duplicate keys, which Spark's variant parser rejects by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark 4.1 would skip the shuffle after a union of co-partitioned inputs, and a downstream join
    # fails if their partitioning no longer matches at runtime.
    "spark.sql.unionOutputPartitioning": "false",
}
RECOMMENDED_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A job has more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
MAX_CONCURRENT_STEPS = 8

_settings_override_lock = Lock()


def build_session(
    app_name: str = "reelhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Omit `master` when running with spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same cluster whose `settings` don't affect the caller's session."""
    isolated_session = spark.newSession()
    initial_settings = isolated_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_settings.get(key) != value:
            isolated_session.conf.set(key, value)
    return isolated_session


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings, e.g. to start a streaming query, which copies them."""
    with _settings_override_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each action. Intended for actions that write tables."""
    return overridden(spark, SHUFFLE_CLEANUP_SETTINGS)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
