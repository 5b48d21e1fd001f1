"""Join helpers that handle data skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from propensa.functions.numbers import sum_or_zero
from propensa.session import coalesce_for_sketching, shuffle_parallelism
from propensa.sources.scratch import materialize

# A key is hot if it has at least this fraction of the rows, so there are at most 1,000 hot keys.
HOT_SHARE = 0.001

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8
MAX_SALTS = 4096

# Tables measured at or below this size are broadcast even if auto-broadcast is disabled.
ALWAYS_BROADCAST_BYTES = 1024 * 1024
FIELD_BYTES = 8
SIZE_UNITS = "bkmgtp"


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with a known upper bound on its size."""

    entries: DataFrame
    size_bytes: int

    @classmethod
    def measure(cls, entries: DataFrame) -> LookupTable:
        """Materialize the table and estimate its size in bytes."""
        materialized = materialize(entries)
        return cls(
            materialized,
            materialized.agg(sum_or_zero(row_bytes(materialized))).first()[0],
        )

    @classmethod
    def of_at_most(cls, entries: DataFrame, n_rows: int) -> LookupTable:
        """Wrap a numeric table, estimating its size from a known row limit without scanning it."""
        return cls(entries, n_rows * FIELD_BYTES * len(entries.columns))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes, using the actual length of strings and arrays."""
    return sum(
        (
            _estimate_field_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(0),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match, as they do in ``groupBy``."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | LookupTable,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join a lookup table with unique keys to ``rows``, whose join keys may be skewed.

    The lookup is measured first. If it fits the session's broadcast threshold, it is broadcast and
    ``rows`` is not shuffled. Otherwise, hot keys are salted and only their lookup entries are
    replicated. Detecting hot keys scans ``rows``, or ``like`` if a cheaper DataFrame has the same
    keys. Set ``costly`` to materialize ``rows`` before that scan if it is expensive to recompute.
    The join is null-safe. For streams, call this once per micro-batch.
    """
    if isinstance(lookup, DataFrame):
        lookup = LookupTable.measure(lookup)
    if lookup.size_bytes <= get_broadcast_threshold(rows.sparkSession):
        return null_safe_join(rows, F.broadcast(lookup.entries), on, how)
    rows = materialize(rows) if costly else rows
    return _salted_join(rows, lookup.entries, on, how, rows if like is None else like)


def join_feature_sets(
    base: DataFrame, feature_sets: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join feature tables with unique keys to ``base``, filling missing features with 0."""
    joined = base
    for features in feature_sets:
        joined = joined.join(features, list(keys), "left")
    return fill_nulls_with_zero(
        joined, [name for name in joined.columns if name not in base.columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns, preserving their types."""
    return df.fillna(0, list(columns))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, at least ``ALWAYS_BROADCAST_BYTES``."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number = setting.rstrip(SIZE_UNITS)
    unit = setting[len(number) :][:1] or "b"
    return max(int(number) * 1024 ** SIZE_UNITS.index(unit), ALWAYS_BROADCAST_BYTES)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, like: DataFrame
) -> DataFrame:
    keys_sql = ", ".join(
        f"CAST(`{name}` AS {dtype})" for name, dtype in rows.select(*on).dtypes
    )
    key_hashes = coalesce_for_sketching(like.selectExpr(f"xxhash64({keys_sql}) AS key"))
    hot_hashes = key_hashes.freqItems(["key"], HOT_SHARE).first()[0]
    is_hot = F.expr(
        f"xxhash64({keys_sql}) IN ({', '.join(map(str, hot_hashes))})"
        if hot_hashes
        else "false"
    )
    n_salts = min(SALTS_PER_TASK * shuffle_parallelism(rows.sparkSession), MAX_SALTS)
    salts_per_key = F.when(is_hot, n_salts).otherwise(1).cast("long")
    # Row values vary the salt within an input partition, and the partition ID varies it for
    # identical rows across partitions. Both are stable on task retry. Maps cannot be hashed.
    hash_cols = (f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), salts_per_key)
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return null_safe_join(salted, replicated.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _estimate_field_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_field_bytes(element, kind.elementType)
        )
        data_bytes = F.aggregate(sizes, F.lit(0), lambda acc, size: acc + size)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(0),
        )
    else:
        return F.lit(FIELD_BYTES)
    return F.coalesce(data_bytes, F.lit(0)) + FIELD_BYTES
