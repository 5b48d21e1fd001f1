"""Exact ranking without sorting a whole table or group in a single task.

A window over a group moves all its rows to one partition, and an exact percentile keeps every
value in memory. These operators first bucket the values into many *ranges*. Row counts per range
give each range's rank offset, and the remaining work is local to a range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.functions.numbers import double_array
from propensa.operators.joins import LookupTable, join_lookup
from propensa.session import coalesce_for_sketching, shuffle_parallelism
from propensa.sources.scratch import materialize

RANGE_COL = "_range"
RANGES_PER_TASK = 8
MIN_RANGES = 1_024
MAX_RANGES = 32_768

# Fraction of rows sampled for the quantile sketch that sets the range boundaries.
SKETCH_SAMPLE_FRACTION = 0.05


def get_num_ranges(spark: SparkSession) -> int:
    """Return a range count high enough to balance tasks and leave most ranges without a centile."""
    return min(
        max(RANGES_PER_TASK * shuffle_parallelism(spark), MIN_RANGES), MAX_RANGES
    )


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value_col: str,
    boundaries: Column,
    max_boundaries: int,
) -> DataFrame:
    """Add ``output_col`` with the number of ascending ``boundaries`` at or below ``value_col``.

    Uses an unrolled binary search, which supports code generation and is therefore many times
    faster than a higher-order function over the array.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_index = F.col(output_col) + (1 << bit)
        is_at_or_above = F.get(boundaries, candidate_index - 1) <= F.col(value_col)
        df = df.withColumn(
            output_col,
            F.when(is_at_or_above, candidate_index).otherwise(F.col(output_col)),
        )
    # Block predicate pushdown with a no-op explode: Spark cannot push down a filter on generator
    # output. Otherwise, a filter on the result would triple in size at each search step.
    return df.withColumn(output_col, F.explode(F.array(output_col)))


def with_value_ranges(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``RANGE_COL``, a range index that is non-decreasing in the numeric ``value_col``.

    Boundaries come from a quantile sketch and are literals in the plan. They only balance the load
    and do not affect results. A range may have many rows, but then it has few distinct values.
    """
    n_ranges = get_num_ranges(df.sparkSession)
    probabilities = double_array(i / n_ranges for i in range(1, n_ranges))
    quantiles = F.percentile_approx(
        F.col(value_col).cast("double"), probabilities, 2 * n_ranges
    )
    sample_df = coalesce_for_sketching(df.sample(SKETCH_SAMPLE_FRACTION, seed=0))
    boundaries = sorted(set(sample_df.agg(quantiles).first()[0] or []))
    return with_bucket_index(
        df, RANGE_COL, value_col, double_array(boundaries), len(boundaries)
    )


def values_at_ranks(
    ranged_df: DataFrame,
    order_cols: Sequence[str],
    ranks_fn: Callable[[Column], Column],
    by: Sequence[str] = (),
    n_groups: int | None = None,
) -> DataFrame:
    """Return the values at the requested ascending ranks within each ``by`` group.

    ``ranged_df`` must have a ``RANGE_COL`` consistent with ``order_cols``. ``ranks_fn`` maps a
    group's size to an array of 1-based ranks. The result has ``by``, the group size ``n``, ``rank``
    and ``order_cols``. Only ranges containing a requested rank are shuffled, and equal values are
    pre-aggregated. Pass ``n_groups``, the maximum group count, to skip measuring those ranges.
    """
    group_window = Window.partitionBy(*by)
    running_count = F.sum("count").over(group_window.orderBy(RANGE_COL))
    range_counts_df = (
        ranged_df.groupBy(*by, RANGE_COL)
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(group_window),
                "_before": running_count - F.col("count"),
            }
        )
    )

    def contains_rank(rank: Column) -> Column:
        return (rank > F.col("_before")) & (rank <= F.col("_before") + F.col("count"))

    target_ranks = F.array_distinct(F.filter(ranks_fn(F.col("n")), contains_rank))
    target_ranges = (
        range_counts_df.withColumn("_ranks", target_ranks)
        .where(F.size("_ranks") > 0)
        .drop("count")
    )
    if n_groups or not by:
        target_ranges = LookupTable.of_at_most(
            target_ranges, (n_groups or 1) * get_num_ranges(ranged_df.sparkSession)
        )
    running_count = F.sum("count").over(
        Window.partitionBy(*by, RANGE_COL).orderBy(*order_cols)
    )
    return (
        join_lookup(
            ranged_df.select(*by, RANGE_COL, *order_cols),
            target_ranges,
            [*by, RANGE_COL],
            "inner",
        )
        .groupBy(*by, RANGE_COL, "n", "_before", "_ranks", *order_cols)
        .count()
        .withColumn("_before", F.col("_before") + running_count - F.col("count"))
        .withColumn("rank", F.explode("_ranks"))
        .where(contains_rank(F.col("rank")))
        .select(*by, "n", "rank", *order_cols)
    )


def exact_medians(
    df: DataFrame, value_col: str, by: Sequence[str] = (), n_groups: int | None = None
) -> DataFrame:
    """Return the interpolated ``median`` per ``by`` group with a value, ignoring null and NaN."""
    values_df = df.select(*by, F.col(value_col).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    middle_values_df = values_at_ranks(
        with_value_ranges(values_df, "_value"),
        ["_value"],
        lambda n: F.array(F.floor((n + 1) / 2), F.floor(n / 2) + 1),
        by,
        n_groups,
    )
    return middle_values_df.groupBy(*by).agg(
        (F.min("_value") / 2 + F.max("_value") / 2).alias("median")
    )


def mid_ranks(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the 1-based ``rank`` of each distinct number in its group, averaging tied ranks."""
    counts_df = materialize(df.groupBy(*by, value_col).count())
    ranged_df = with_value_ranges(counts_df, value_col)
    count = F.col("count")
    range_counts_df = ranged_df.groupBy(*by, RANGE_COL).agg(F.sum(count).alias("count"))
    preceding_count = (
        F.sum(count).over(Window.partitionBy(*by).orderBy(RANGE_COL)) - count
    )
    joined_df = join_lookup(
        ranged_df,
        range_counts_df.select(*by, RANGE_COL, preceding_count.alias("_before")),
        [*by, RANGE_COL],
    )
    max_rank = F.col("_before") + F.sum(count).over(
        Window.partitionBy(*by, RANGE_COL).orderBy(value_col)
    )
    return joined_df.select(*by, value_col, (max_rank - (count - 1) / 2).alias("rank"))


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the 0-based row number in each ``by`` group, for any sort order.

    Ranges come from Spark's range partitioning, which resamples its boundaries on every run, so
    the sorted rows are materialized before they are counted.
    """
    sorted_df = df.repartitionByRange(*by, *order_cols).sortWithinPartitions(
        *by, *order_cols
    )
    ranged_df = materialize(
        sorted_df.withColumns(
            {
                RANGE_COL: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    range_stats_df = ranged_df.groupBy(*by, RANGE_COL).agg(
        F.count("*").alias("size"), F.min(output_col).alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*by).orderBy(RANGE_COL)
    ) - F.col("size")
    offsets = range_stats_df.select(
        *by, RANGE_COL, (preceding_count - F.col("first")).alias("_shift")
    )
    if not by:
        offsets = LookupTable.of_at_most(offsets, shuffle_parallelism(df.sparkSession))
    joined_df = join_lookup(ranged_df, offsets, [*by, RANGE_COL], "inner")
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        RANGE_COL, "_shift"
    )
