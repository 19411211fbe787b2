"""Spark session configuration and helpers for running concurrent jobs."""

import os
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merges and micro-batches reuse the same few dozen plans; cache them to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Keeping one file open per output partition lets a task skip the sort before writing.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_PACKAGE_ROOT = str(Path(__file__).resolve().parents[1])
_SETTINGS_LOCK = threading.Lock()
_SETTINGS_REF_COUNTS = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("caseload").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not set on the session.

    Defaults are reference-counted across threads and unset when the last context using them exits.
    """
    session_id = spark._jsparkSession.hashCode()
    with _SETTINGS_LOCK:
        missing = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing:
            spark.conf.set(key, defaults[key])
        acquired = [
            key
            for key in defaults
            if key in missing or _SETTINGS_REF_COUNTS[session_id, key]
        ]
        _SETTINGS_REF_COUNTS.update((session_id, key) for key in acquired)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in acquired:
                _SETTINGS_REF_COUNTS[session_id, key] -= 1
                if not _SETTINGS_REF_COUNTS[session_id, key]:
                    del _SETTINGS_REF_COUNTS[session_id, key]
                    spark.conf.unset(key)


def add_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH so it is importable from any directory."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_ROOT])


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on a few independent items, one thread each, so their Spark jobs overlap.

    Waits for all actions to finish before raising the first exception, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
