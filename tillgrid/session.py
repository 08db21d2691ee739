"""Helpers for creating and configuring Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger("tillgrid")

T = TypeVar("T")
R = TypeVar("R")

# Each grid task covers only a few months, so one open writer per month avoids a sort before the write.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **UNSORTED_WRITE_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tillgrid").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Return a new session with the config of ``spark`` plus SQL overrides. Jobs on ``spark`` are not affected."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        is_hadoop_option = not name.startswith("spark.")
        if inherited_conf.get(name) != value and (
            is_hadoop_option or new_session.conf.isModifiable(name)
        ):
            new_session.conf.set(name, str(value))
    return new_session


def apply_default_settings(spark: SparkSession, settings: Mapping[str, object]) -> None:
    """Apply the SQL settings that are not already set. They stay in effect for results the caller evaluates later."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(value))


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings. They are session-wide, so they must be safe for other threads too."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[T], R],
    inputs: Iterable[T],
    max_workers: int = 5,
) -> list[R]:
    """Run ``job`` on each input in a thread pool, so that short Spark jobs share the cluster instead of queueing."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        return [future.result() for future in futures]
