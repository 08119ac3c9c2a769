"""Spark session creation, configuration and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints of per-key tables are deleted once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A fit runs more distinct stages than the default codegen cache (100 classes) can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task can sort or group this many narrow rows in a few hundred megabytes of memory.
TASK_ROWS = 2_000_000
_MIN_TASK_ROWS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which never affect results."""
    builder = SparkSession.builder.appName("halfstar")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use, at least one per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), total_cores(spark))


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that caps tasks at ``TASK_ROWS`` rows and uses all cores if worthwhile."""
    useful_cores = min(total_cores(spark), n_rows // _MIN_TASK_ROWS)
    return max(math.ceil(n_rows / TASK_ROWS), useful_cores, 1)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Apply ``settings`` within a ``with`` block, skipping any already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    return temporary_settings(spark, {name: settings[name] for name in unset_names})


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
