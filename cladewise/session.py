"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 << 20
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the web UI disabled. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def supports_utf8_file_names(spark: SparkSession) -> bool:
    """Return whether the JVM was started in a UTF-8 locale.

    In other locales, samples with non-ASCII names either fail or are skipped.
    """
    return spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default settings that the jobs rely on, without overriding user-set values."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Split skewed join partitions even when an aggregation on the same key follows.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Streaming state is not bounded by a watermark, so store it on disk instead of the heap.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # List the per-sample folders with a few tasks per core instead of one task per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a step that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_size_setting(spark: SparkSession, key: str, default: str) -> int:
    """Return the value of a size setting, such as ``64m``, in bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key, default))


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few MB within this context, unless the user has set a size.

    Each batch is held in several off-heap copies, which cannot spill to disk.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_SETTING, str(SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Overlapping one action's final tasks with the start of another improves cluster utilization.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
