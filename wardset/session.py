"""Helpers for starting a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning for this workload; these settings never affect results.
_RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has no watermark to bound it, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many steps, but one build overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session(builder: SparkSession.Builder) -> SparkSession:
    """Get or create a session, applying any recommended settings that the user has not set."""
    spark = builder.config(map=_STARTUP_SETTINGS).getOrCreate()
    for key, value in _RECOMMENDED_SETTINGS.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` with one thread per item, so that small tables do not leave the cluster idle."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_jobs_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())
