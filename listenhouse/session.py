"""Helpers for creating a SparkSession and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def cluster_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return the session configured by `spark-submit`. The library needs no extra configuration."""
    options = {"spark.ui.enabled": "false", **(conf or {})}
    return SparkSession.builder.appName("listenhouse").config(map=options).getOrCreate()


def local_session(cores: int, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a local-mode session tuned for a single machine."""
    options = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
        # Local jobs are short, so the remaining settings reduce per-job startup overhead.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.ui.explainMode": "simple",
    }
    return cluster_session({**options, **(conf or {})})


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent `steps` concurrently with `parallel_map` and return their results."""
    return parallel_map(spark, lambda step: step(), steps)


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to a few items, one thread each, so that their Spark jobs share the cluster.

    All calls run to completion before the first error, if any, is raised.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
