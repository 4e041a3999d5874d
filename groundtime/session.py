"""Spark session configuration and helpers for these jobs. The library also works with any other session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same plans for each run or batch, and the default 100-entry cache evicts their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and parallelism come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName("groundtime")
        .config(map=SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> tuple:
    """Run independent steps concurrently, so small ones do not leave executors idle, and return their results.

    Waits for all steps to finish before returning or re-raising a step's exception.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return tuple(future.result() for future in futures)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_configured(
    spark: SparkSession, setting: str, value: str | int
) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
