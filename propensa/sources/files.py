"""Parquet I/O and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propensa.sources.conform import conform
from propensa.sources.paths import locate
from propensa.sources.scratch import materialize

# Spark writes this file to an output directory once all its files have been committed.
SUCCESS_MARKER = "_SUCCESS"

# Salt buckets per output partition. Adaptive execution coalesces small ones and splits large ones.
WRITERS_PER_PARTITION = 16

# When enabled (the default), Spark keeps one partition per core regardless of partition size.
PARALLELISM_FIRST = "spark.sql.adaptive.coalescePartitions.parallelismFirst"

KEYED_SHUFFLE = re.compile("Exchange (hash|range)partitioning")

# The original PARALLELISM_FIRST value per session, with one entry per active compacting write.
_previous_setting_values: dict[SparkSession, list[str]] = {}
_setting_lock = threading.Lock()


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, enforcing ``schema`` if provided."""
    df = spark.read.parquet(path)
    return df if schema is None else conform(df, schema, path)


@contextmanager
def full_sized_files(spark: SparkSession) -> Iterator[None]:
    """Let ``rebalance_for_write`` output written in this block reach the advisory partition size.

    Spark only has a session-level setting for this, so it is restored when the last write ends.
    """
    with _setting_lock:
        saved_values = _previous_setting_values.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(PARALLELISM_FIRST)
        )
        spark.conf.set(PARALLELISM_FIRST, "false")
    try:
        yield
    finally:
        with _setting_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _previous_setting_values[spark]
                spark.conf.set(PARALLELISM_FIRST, original_value)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Coalesce small partitions and split large ones to produce evenly sized files.

    Rows are clustered by ``partition_by`` and salted to avoid skew. Joins and aggregations are
    materialized eagerly, so call this before entering ``full_sized_files``.
    """
    df = _materialize_shuffles(df)
    if not partition_by:
        return df.hint("rebalance")
    salted_df = df.withColumn(
        "_writer", F.pmod(F.xxhash64(*df.columns), WRITERS_PER_PARTITION)
    )
    return salted_df.hint("rebalance", *partition_by, "_writer").drop("_writer")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write compacted Parquet files and read them back. By default, fail if the path exists."""
    rebalanced_df = rebalance_for_write(df)
    with full_sized_files(df.sparkSession):
        rebalanced_df.write.mode(mode).parquet(path)
    mark_complete(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files in a directory."""
    file_system, hadoop_path = locate(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains a success marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the success marker if it does not already exist."""
    if not is_complete(spark, directory):
        write_text(spark, f"{directory}/{SUCCESS_MARKER}", "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def entries(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def partition_values(spark: SparkSession, directory: str, column: str) -> list[str]:
    """Return the partition values from subdirectories named ``column=value``."""
    prefix = f"{column}="
    return [
        name[len(prefix) :]
        for name in entries(spark, directory)
        if name.startswith(prefix)
    ]


def complete_partitions(spark: SparkSession, directory: str, column: str) -> list[str]:
    """Return the values of partitions that have a success marker."""
    values = partition_values(spark, directory, column)
    return [
        value for value in values if is_complete(spark, f"{directory}/{column}={value}")
    ]


def _materialize_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame's joins and aggregations before ``full_sized_files`` applies.

    That setting affects every shuffle in a query and would limit them to one task per output file.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    return materialize(df) if KEYED_SHUFFLE.search(plan) else df
