"""Spark session configuration and a helper for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of independent Spark jobs that a pipeline job submits concurrently.
CONCURRENT_JOBS = 8

# These settings do not affect results.
SPARK_SETTINGS = {
    # Split skewed join partitions. Above 2,000 partitions Spark averages shuffle block sizes,
    # which hides hot keys unless it is configured to record skewed block sizes accurately.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a hash join to avoid sorting the facts when every dimension partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Daily loads reuse the same few hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "cardloom") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.Builder().appName(app_name).config(map=SPARK_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the independent Spark jobs ``job(item)`` concurrently in the caller's job group."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
