"""Context managers for overriding Spark config and running test queries concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from propensa.operators import joins

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def nothing_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins to simulate cluster-scale tables."""
    disable_forced_broadcast = patch.object(joins, "ALWAYS_BROADCAST_BYTES", -1)
    with setting(spark, BROADCAST_THRESHOLD, "-1"), disable_forced_broadcast:
        yield


@contextmanager
def in_background(
    run: Callable, queries: Iterable[Callable]
) -> Iterator[dict[Callable, Future]]:
    """Run queries concurrently, since a single query on small tables leaves most cores idle."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {query: pool.submit(run, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)
