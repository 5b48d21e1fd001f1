"""Spark session creation and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat their stages for every fold and month, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's call site takes several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "propensa",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame to roughly one partition per core.

    Each task builds a sketch and a single task merges them all, so the partition count should
    scale with cluster size rather than data volume.
    """
    return df.coalesce(shuffle_parallelism(df.sparkSession))


def task_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return the task count for ``n_rows``: one per core, adjusted for the rows-per-task bounds."""
    useful_parallelism = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(1, useful_parallelism, math.ceil(n_rows / max_rows))


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return the results in input order.

    Fitting a tree model runs hundreds of short stages with idle time between them, so concurrent
    fits give much better cluster utilization than sequential ones.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
