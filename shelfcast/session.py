"""Spark session defaults, library configuration, and concurrent job submission."""

from __future__ import annotations

import gc
import math
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Condition
from typing import TypeVar

from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_BROADCAST_BYTES = "spark.shelfcast.maxBroadcastBytes"
MAX_QUANTILE_VALUES = "spark.shelfcast.maxQuantileValues"
MAX_ROWWISE_FIT_ROWS = "spark.shelfcast.maxRowwiseFitRows"

_DEFAULT_LIMITS = {
    MAX_BROADCAST_BYTES: 64 * 1024 * 1024,
    MAX_QUANTILE_VALUES: 500_000,
    MAX_ROWWISE_FIT_ROWS: 100_000,
}

_MIN_TASK_ROWS, _MAX_TASK_ROWS = 40_000, 1_000_000

_REUSED_BYTES = 24 * 1024 * 1024

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_DEFAULT_OPEN_FILES = "8"

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[1])

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The cluster configures the master, memory and checkpoint directory."""
    builder = SparkSession.builder.appName("shelfcast")
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library root to ``PYTHONPATH`` so local Python workers can import it."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])


@cache
def expect_short_tasks() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Workers run GC after every task, and scanning loaded modules takes longer than a short task.
    This also makes the worker retain the memory of one block's arrays for reuse by the next.
    """
    if TaskContext.get() is not None:
        gc.freeze()
        # glibc retains up to twice the largest buffer freed so far. Anything more is returned to
        # the OS and causes page faults when it is allocated again.
        bytes(_REUSED_BYTES)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    Without them, Spark first sorts each task's rows by output partition, in memory until it spills.
    """
    if spark.conf.get(_OPEN_FILES, None) is None:
        spark.conf.set(_OPEN_FILES, _DEFAULT_OPEN_FILES)


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the threshold above which an operator switches to its fully partitioned plan."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the default parallelism, clamped so that tasks are neither too small nor too large."""
    min_tasks, max_tasks = (
        math.ceil(n_rows / size) for size in (_MAX_TASK_ROWS, _MIN_TASK_ROWS)
    )
    return max(1, min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism))


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Actions inherit the caller's job group and tags. If several fail, the exception from the first
    one in ``actions`` is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}


class ReadWriteLock:
    """A lock that allows multiple readers or a single writer. Waiting writers take priority."""

    def __init__(self) -> None:
        self._changed = Condition()
        self._n_together = self._n_alone = 0

    @contextmanager
    def together(self) -> Iterator[None]:
        """Acquire the lock in shared (read) mode."""
        with self._changed:
            self._changed.wait_for(lambda: not self._n_alone)
            self._n_together += 1
        try:
            yield
        finally:
            with self._changed:
                self._n_together -= 1
                self._changed.notify_all()

    @contextmanager
    def alone(self) -> Iterator[None]:
        """Acquire the lock in exclusive (write) mode, blocking until all holders release it."""
        with self._changed:
            self._n_alone += 1
            try:
                self._changed.wait_for(lambda: not self._n_together)
                yield
            finally:
                self._n_alone -= 1
                self._changed.notify_all()
