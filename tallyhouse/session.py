"""Spark session settings that the jobs rely on."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# The default Parquet timestamp encoding, INT96, has no statistics, which prevents data skipping on time filters.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Treat JSON objects with duplicate keys as valid and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

LAUNCH_CONF = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default cache size of 100, forcing recompilation on each batch or pass.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CONF_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**LAUNCH_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session, plus tuning defaults for unset keys."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in get_tuning_defaults(
        spark.sparkContext.defaultParallelism, is_local_mode(spark)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_tuning_defaults(num_cores: int, local_mode: bool) -> dict[str, str]:
    """Return performance defaults tuned for these jobs. None of them affects results."""
    common_conf = {
        **TIMESTAMP_PUSHDOWN_CONF,
        # Optimize skewed joins even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Discover date partitions with one task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(8, num_cores)
        ),
        # Cap the Arrow batch size: an executor and its Python worker each hold several copies of a batch.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    }
    if local_mode:
        return common_conf | {
            "spark.sql.shuffle.partitions": str(2 * num_cores),
            # Writing one small file per date is slow enough to be worth parallelizing across cores.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        }
    # Adaptive query execution coalesces small shuffle partitions, but can't split an aggregation's partitions.
    return common_conf | {"spark.sql.shuffle.partitions": str(max(200, 8 * num_cores))}


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block. A lock serializes blocks so each restores the right values."""
    with _CONF_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently so that one job's stragglers don't leave the cluster idle.

    All tasks run to completion. Each failure is logged by task name, then the first one is re-raised.
    """
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    for name, future in futures.items():
        if future.exception():
            log.error("task %s failed: %s", name, future.exception())
    return {name: future.result() for name, future in futures.items()}
