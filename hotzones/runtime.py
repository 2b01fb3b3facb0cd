"""Helpers for jobs that run more than one Spark action."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Default Spark configuration for jobs. Values already set on the session take precedence.
SPARK_DEFAULTS = {
    # Spark's default, INT96, has no Parquet statistics, so time filters could not skip any data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cached data is read only a few times, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Otherwise a cached aggregate keeps every shuffle partition, regardless of its row count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# For inputs with skewed file sizes. Spark's default file open cost of 4 MB packs all large files
# into a few tasks, while the tasks reading small files finish early and leave cores idle.
BALANCED_SCAN_CONF = {"spark.sql.files.openCostInBytes": "64k"}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count that uses all cores; at least 200 on a cluster, which may scale up."""
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    return cores if sc.master.startswith("local") else max(cores, 200)


@contextmanager
def job_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply `SPARK_DEFAULTS` and `more` without overriding existing session settings.

    Contexts may overlap across threads. Settings are reference-counted and unset only when the
    last context using them exits.
    """
    parallelism = str(get_parallelism(spark))
    settings = {
        **SPARK_DEFAULTS,
        SHUFFLE_PARTITIONS: parallelism,
        # By default, Spark starts one listing task per directory, up to 10,000.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        **(more or {}),
    }
    with _SETTINGS_LOCK:
        ref_counts = _SETTING_REF_COUNTS.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not ref_counts[key]:
                spark.conf.set(key, settings[key])
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost partitions are recomputed.

    Set `eager` to materialize the cache before `run_concurrently`; otherwise each action that
    finds the cache empty would populate it.
    """
    rows.persist()
    try:
        if eager:
            rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Actions inherit the caller's job group, so stopping a stream or cancelling a job cancels them.
    Exceptions are raised only after all actions have finished.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
