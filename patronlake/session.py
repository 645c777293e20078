"""Spark session setup and concurrent submission of independent jobs."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results. Master, memory, the shuffle partition count and
# spark.checkpoint.dir are left to the cluster configuration.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Refreshes and streams reuse the same few hundred generated classes, so keep them all cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A feed row takes about 7 bytes on disk, 20 in a shuffle and 200 or more in an aggregation. With Spark's defaults
# (128 MB per input partition, 64 MB per shuffle partition), each task would need gigabytes of memory.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_ROWS_PER_PARTITION = 1_000_000

# For each session inside `shuffles_for`: its original partition count and the count requested by each active context.
_REQUESTED_PARTITIONS: dict[SparkSession, list[int]] = {}
_RESIZE_LOCK = threading.Lock()


def build_session(
    name: str = "patronlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the library defaults overridden by `settings`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with the given config overrides, without affecting jobs in the original session."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def apply_partition_size_defaults(spark: SparkSession) -> None:
    """Apply any `PARTITION_SIZE_SETTINGS` not already set, so that the task count scales with input size."""
    for key, size in PARTITION_SIZE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase the session's shuffle partition count if it is too low for `rows` feed rows.

    Spark coalesces small aggregation partitions but never splits large ones, so with a fixed partition count,
    per-task memory grows with the input. Contexts may overlap, including across threads.
    """
    required_partitions = math.ceil(rows / _ROWS_PER_PARTITION)
    with _RESIZE_LOCK:
        partition_counts = _REQUESTED_PARTITIONS.setdefault(
            spark, [get_shuffle_partitions(spark)]
        )
        partition_counts.append(required_partitions)
        _set_shuffle_partitions(spark, max(partition_counts))
    try:
        yield
    finally:
        with _RESIZE_LOCK:
            partition_counts.remove(required_partitions)
            if len(partition_counts) == 1:
                del _REQUESTED_PARTITIONS[spark]
            _set_shuffle_partitions(spark, max(partition_counts))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that small jobs use the task slots that large ones leave idle.

    Results are returned in the order of `jobs`. An exception is raised only after all jobs have finished.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _set_shuffle_partitions(spark: SparkSession, num_partitions: int) -> None:
    if num_partitions != get_shuffle_partitions(spark):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
