"""DataFrame helpers shared by the corpus operators.

The operators follow one pattern: project the documents to a key and a text, process those narrow
rows, and join the sparse results back to the documents. The caller's other columns therefore never
collide with an operator's intermediate columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.sources.scratch import scratch_folder

MIB = 1024 * 1024
BROADCAST_BYTES = 32 * MIB

# Approximate size of a key and a few numeric fields in a broadcast hash table.
ROW_OVERHEAD_BYTES = 96

Materializer = Callable[[DataFrame], DataFrame]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col("`{}`".format(name.replace("`", "``")))


def clean_text_col(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def row_key(id_col: str, *content: Column) -> Column:
    """Build a join key that also distinguishes rows with null or duplicate ids.

    Rows share a key, and therefore a result, only if both their id and content hash match.
    """
    return F.struct(
        quoted_col(id_col).alias("id"), F.xxhash64(*content).alias("content")
    )


def place(key: Column, *position_cols: Column) -> Column:
    """Build a sort key for a position in the corpus, ordered by id with nulls last."""
    return F.struct(
        key["id"].isNull().alias("unnamed"), key.alias("key"), *position_cols
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared scratch folder and reading it back.

    The data survives executor loss. Joins against it also start from two plain shuffles, which is
    the plan shape that adaptive query execution needs to split a skewed key across tasks.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "corpus"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    temp_dir = scratch_folder(spark, "workspace")
    try:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def fits_broadcast(df: DataFrame, extra_bytes: Column | int = 0) -> bool:
    """Return whether a materialized DataFrame can be broadcast.

    ``extra_bytes`` is the size of the variable-length part of each row.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    estimated_bytes = df.agg(
        F.sum(F.lit(ROW_OVERHEAD_BYTES).cast("long") + extra_bytes)
    ).first()[0]
    return (estimated_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Broadcast a materialized DataFrame if it fits; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, extra_bytes) else df


def annotate_docs(
    docs: DataFrame,
    key: Column,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace columns of ``docs``, given at most one row of ``annotations_df`` per ``key``.

    ``build_columns`` receives the matching row as a struct, which is null for unmatched documents.
    """
    key_col = _unique_temp_name()
    annotation_col = _unique_temp_name()
    packed = annotations_df.select(
        F.col("key").alias(key_col), F.struct("*").alias(annotation_col)
    )
    joined = docs.withColumn(key_col, key).join(packed, key_col, "left")
    return joined.withColumns(build_columns(F.col(annotation_col))).drop(
        key_col, annotation_col
    )


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in the materialized ``excluded_keys``."""
    key_col = _unique_temp_name()
    keys = broadcast_if_small(excluded_keys.select(F.col("key").alias(key_col)))
    return docs.withColumn(key_col, key).join(keys, key_col, "left_anti").drop(key_col)


def select_one_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one document for each ``key`` in ``selected_keys``.

    Duplicates are reduced map-side before the single shuffle.
    """
    key_col = _unique_temp_name()
    deduplicated = docs.withColumn(key_col, key).dropDuplicates([key_col])
    keys = selected_keys.select(F.col("key").alias(key_col))
    return deduplicated.join(keys, key_col, "left_semi").drop(key_col)


def remove_at_positions(array: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based positions, in linear time."""

    def filter_elements(bound_array: Column) -> Column:
        all_positions = F.transform(bound_array, lambda _, position: position)
        return F.transform(
            F.array_except(all_positions, positions), lambda i: F.get(bound_array, i)
        )

    # Expressions inside a lambda are re-evaluated per element, so bind the array once outside it.
    return F.transform(F.array(array), filter_elements)[0]


def _unique_temp_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Rows can be entire documents, so have the writer check page sizes from the first row.
    options = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
