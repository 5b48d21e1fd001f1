"""Oversampling, train/test splits and cross-validation folds.

Results depend only on the row keys and a seed, never on input order or partitioning.
The keys must uniquely identify a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.classes import binary_label
from propensa.functions.draws import deterministic_uniform
from propensa.functions.numbers import double_array
from propensa.operators.ranking import (
    RANGE_COL,
    get_num_ranges,
    values_at_ranks,
    with_bucket_index,
)
from propensa.session import shuffle_parallelism

COPIES = "copies"

# Maximum number of copies of a row generated by one task.
MAX_RUN = 10_000

# Truncate the Poisson distribution this many standard deviations out; the tails are negligible.
POISSON_REACH = 12


class ClassCounts(NamedTuple):
    """Row counts per class."""

    negatives: int
    positives: int


def count_classes(df: DataFrame, label: str) -> ClassCounts:
    """Count both classes in one pass; a label other than 1 is negative."""
    n_rows, n_positives = df.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    return ClassCounts(n_rows - n_positives, n_positives)


def with_oversampling_counts(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    seed: int = 42,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Add ``copies``, the number of times each row must appear to roughly balance the classes.

    Negatives appear once. Positives are sampled with replacement at the rate negatives/positives,
    so their counts are Poisson-distributed and may be 0. Estimators that support sample weights
    can use the column directly, without replicating rows.
    """
    counts = counts or count_classes(df, label)
    if not counts.positives:
        raise ValueError(f"There is nothing to oversample: no row has {label} = 1.")
    weighted_df = _with_poisson_counts(
        df, keys, counts.negatives / counts.positives, seed
    )
    return weighted_df.withColumn(
        COPIES, F.when(F.col(label) == 1, F.col(COPIES)).otherwise(1)
    )


def sample_with_replacement(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 42
) -> DataFrame:
    """Sample about ``fraction`` of the rows with replacement; ``fraction`` may exceed 1."""
    return repeat_rows(_with_poisson_counts(df, keys, fraction, seed), keys).drop(
        "copy_no"
    )


def repeat_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a 0-based ``copy_no``."""
    copies = F.col(COPIES)
    batch_start = F.col("copy_no")
    batch_offsets = F.when(
        copies > 0, F.sequence(F.lit(0), copies - 1, F.lit(MAX_RUN).cast("long"))
    )
    batches_df = df.withColumn("copy_no", F.explode(batch_offsets))
    if (df.agg(F.max(copies)).first()[0] or 0) > MAX_RUN:
        batches_df = batches_df.repartition(
            shuffle_parallelism(df.sparkSession), *keys, "copy_no"
        )
    copy_numbers = F.sequence(batch_start, F.least(batch_start + MAX_RUN, copies) - 1)
    return batches_df.withColumn("copy_no", F.explode(copy_numbers)).drop(COPIES)


def oversample(
    df: DataFrame, keys: Sequence[str], label: str, seed: int = 42
) -> DataFrame:
    """Resample positives to roughly balance the classes, keeping all input columns."""
    return repeat_rows(with_oversampling_counts(df, keys, label, seed), keys).drop(
        "copy_no"
    )


def stratified_sample(
    df: DataFrame, keys: Sequence[str], label: str, max_rows: int | None, seed: int
) -> tuple[DataFrame, int]:
    """Return a class-stratified random sample of at most ``max_rows`` rows, and its exact size.

    Keeps all rows if ``max_rows`` is None. Each input class keeps at least one row, however rare.
    """
    if max_rows is not None and max_rows < 2:
        raise ValueError(
            f"A sample of both classes needs two rows or more, not {max_rows}."
        )
    counts = count_classes(df, label)
    if max_rows is None or sum(counts) <= max_rows:
        return df, sum(counts)
    expected_positives = round(max_rows * counts.positives / sum(counts))
    n_positives = min(
        max(expected_positives, min(counts.positives, 1)),
        max_rows - min(counts.negatives, 1),
    )

    def get_sample_size(_: Column) -> Column:
        return F.array(
            F.when(F.col("_stratum") == 1, n_positives).otherwise(
                max_rows - n_positives
            )
        )

    split_df = _assign_stratified_splits(
        df,
        "_pile",
        keys,
        deterministic_uniform(keys, seed, "sample"),
        binary_label(label),
        get_sample_size,
    )
    return split_df.where(F.col("_pile") == 0).drop("_pile"), max_rows


def with_split(
    df: DataFrame, keys: Sequence[str], test_percent: int = 30, seed: int = 0
) -> DataFrame:
    """Add ``split``: 'test' for a random ``test_percent`` of the rows, rounded up, else 'train'."""
    if not 0 < test_percent < 100:
        raise ValueError(
            f"The test share must lie between 0 and 100 percent, not {test_percent}."
        )

    def get_test_size(n: Column) -> Column:
        return F.array(F.ceil(n * test_percent / 100))

    split_df = _assign_stratified_splits(
        df,
        "split",
        keys,
        deterministic_uniform(keys, seed, "split"),
        F.lit(0),
        get_test_size,
    )
    return split_df.withColumn(
        "split", F.when(F.col("split") == 0, "test").otherwise("train")
    )


def with_folds(
    df: DataFrame,
    keys: Sequence[str],
    label: str | None = None,
    k: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Add a random ``fold`` from 0 to ``k - 1``.

    Fold sizes differ by at most 1: within each class if a ``label`` is given, otherwise overall.
    """
    if k < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {k}.")

    def get_fold_end_ranks(n: Column) -> Column:
        return F.array(*(F.ceil(n * fold / k) for fold in range(1, k)))

    stratum = binary_label(label) if label else F.lit(0)
    return _assign_stratified_splits(
        df,
        "fold",
        keys,
        deterministic_uniform(keys, seed, "fold"),
        stratum,
        get_fold_end_ranks,
    )


def _assign_stratified_splits(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    random_value: Column,
    stratum: Column,
    end_ranks_fn: Callable[[Column], Column],
) -> DataFrame:
    """Rank each stratum (0 or 1) by ``random_value`` and assign splits ending at the given ranks.

    Only the boundary row of each split is collected. Rows are assigned by comparison with those
    boundaries, which avoids sorting or shuffling the full DataFrame.
    """
    order_cols = ["_draw", *keys]
    randomized_df = df.withColumns({"_draw": random_value, "_stratum": stratum})
    ranged_df = randomized_df.withColumn(
        RANGE_COL, F.floor(F.col("_draw") * get_num_ranges(df.sparkSession))
    )
    split_index = F.lit(0)
    for row in values_at_ranks(
        ranged_df, order_cols, end_ranks_fn, ["_stratum"], n_groups=2
    ).collect():
        boundary = F.struct(
            *(
                F.lit(row[c]).cast(randomized_df.schema[c].dataType).alias(c)
                for c in order_cols
            )
        )
        split_index += (
            (F.col("_stratum") == row["_stratum"]) & (F.struct(*order_cols) > boundary)
        ).cast("int")
    return randomized_df.withColumn(name, split_index).drop("_draw", "_stratum")


def _with_poisson_counts(
    df: DataFrame, keys: Sequence[str], mean: float, seed: int
) -> DataFrame:
    min_count, cdf = _poisson_cdf_table(mean)
    randomized_df = df.withColumn(
        "_draw", deterministic_uniform(keys, seed, "oversample")
    )
    randomized_df = with_bucket_index(
        randomized_df, COPIES, "_draw", double_array(cdf), len(cdf)
    )
    return randomized_df.withColumn(
        COPIES, F.col(COPIES).cast("long") + min_count
    ).drop("_draw")


def _poisson_cdf_table(mean: float) -> tuple[int, list[float]]:
    """Return the truncated Poisson distribution's minimum count and its CDF from that count."""
    if mean == 0:
        return 0, []
    half_width = math.ceil(POISSON_REACH * (math.sqrt(mean) + 1))
    counts = range(max(0, int(mean) - half_width), int(mean) + half_width)
    pmf = [math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in counts]
    total_mass = math.fsum(pmf)
    return counts.start, [
        cumulative_mass / total_mass for cumulative_mass in accumulate(pmf)
    ]
