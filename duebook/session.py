"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance settings only; none of them affects results.
_TUNING_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so shuffle sizes understate skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Reuse generated code across identical loop iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    # Keep streaming state on executor disks and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings that are fixed at startup, or too invasive to apply to a caller's session.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 partitions Spark reports only average block sizes, which hides a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The graph jobs overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Every sort and aggregation starts by zeroing a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Recording a call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the tuning defaults to a session without overriding explicitly set values."""
    for key, value in _TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a tuned session. `settings` and spark-submit configuration override the defaults."""
    submit_conf = SparkConf()
    defaults = {
        key: value
        for key, value in _SESSION_DEFAULTS.items()
        if not submit_conf.contains(key)
    }
    builder = SparkSession.builder.appName("duebook").config(
        map={**defaults, **(settings or {})}
    )
    return tune_session(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, func: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Call `func` in one thread per table name, so small tables don't leave executors idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {name: pool.submit(inherit_job_group(func), name) for name in names}
        return {name: future.result() for name, future in futures.items()}
