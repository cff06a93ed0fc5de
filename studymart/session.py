"""Helpers for creating a Spark session or sharing one without overriding its configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM doesn't JIT-compile larger methods, and request validation would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "studymart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with recommended settings, leaving master and sizing to ``spark-submit``."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def unless_configured(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that aren't already set on the session."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def storage_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune I/O for tables with many date partitions, without affecting results."""
    return unless_configured(
        spark,
        {
            # Parquet keeps min/max statistics for this type, so time filters skip row groups.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # IDs and pseudonyms are hex strings, which the default codec can't compress.
            "spark.sql.parquet.compression.codec": "zstd",
            # A task may sort its entire input, and rows are about 7x larger in memory.
            "spark.sql.files.maxPartitionBytes": "32m",
            # A row group is read by one task, so it must be smaller than maxPartitionBytes.
            "parquet.block.size": str(16 * 2**20),
            # A small load across many dates is limited by file-open overhead, not data volume.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            # Use one listing task per core instead of one per partition directory.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        },
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently so straggler tasks don't leave the cluster idle.

    All jobs finish before the first failure is raised. They must write to different tables.
    """
    with storage_defaults(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
