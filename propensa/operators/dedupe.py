"""Deterministic deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.operators.joins import null_safe_join


class DuplicateKeyError(ValueError):
    """Raised when a table that should have one row per key contains duplicates."""


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, ranked from 1 in ``rank_col``.

    Spark applies the limit before and after the shuffle, so each input partition shuffles at most
    ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep the highest row per key, ordered by ``prefer`` and then by the remaining columns.

    Nulls sort lowest. All columns act as tiebreakers, so the result is independent of row order.
    Partial aggregation means each input partition shuffles at most one row per key.
    """
    order_by = [*prefer, *(name for name in df.columns if name not in (*keys, *prefer))]
    if not order_by:
        return df.distinct()
    deduplicated = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("_row"))
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the latest row for each key. The input is scanned twice.

    Comparing whole rows makes Spark sort each task's input, so a hash aggregation first finds the
    latest dates and only those rows are compared. Joining on the date also reduces hot-key skew.
    """
    latest_dates = df.groupBy(*keys).agg(F.max(date_col).alias(date_col))
    latest = null_safe_join(df, latest_dates.hint("shuffle_hash"), [*keys, date_col])
    return deduplicate_by_key(latest, keys, prefer=[date_col])


def require_unique(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of distinct keys, or raise ``DuplicateKeyError`` if any is duplicated."""
    counts = df.groupBy(*keys).count()
    n_keys, n_duplicated = counts.agg(
        F.count("*"), F.count_if(F.col("count") > 1)
    ).first()
    if n_duplicated:
        raise DuplicateKeyError(
            f"{n_duplicated} values of ({', '.join(keys)}) have several rows."
        )
    return n_keys
