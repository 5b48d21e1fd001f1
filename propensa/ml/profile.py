"""Profiling of model inputs before training or scoring: missing values, distributions and drift."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.numbers import (
    double_array,
    nan_to_null,
    percentage,
    sum_or_zero,
)
from propensa.ml.preparation import bin_index, column_maxima
from propensa.ml.spec import FeatureSpec
from propensa.operators.categories import (
    FEATURE_CATEGORY,
    unpivot_categories,
    index_by_frequency,
)
from propensa.session import coalesce_for_sketching

QUANTILE_RANK_ERROR = 0.00001


def profile_columns(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return each column's role and its exact counts of missing and distinct values.

    Multiple distinct counts in one aggregation would duplicate the whole row for each count.
    Instead, rows are unpivoted with one value field per data type and pre-aggregated in each task.
    """
    roles = FeatureSpec.infer(df.schema, keys, label).roles()
    dtypes = sorted({dtype for _, dtype in df.dtypes})

    def pack_value(name: str, dtype: str) -> Column:
        value = (
            nan_to_null(F.col(name)) if dtype in ("float", "double") else F.col(name)
        )
        slots = (
            value if slot_type == dtype else F.lit(None).cast(slot_type)
            for slot_type in dtypes
        )
        return F.struct(
            F.lit(name).alias("name"),
            value.isNull().alias("missing"),
            *(slot.alias(f"slot_{i}") for i, slot in enumerate(slots)),
        )

    def summarize_column(name: str) -> Column:
        matches_name = F.col("name") == name
        is_missing = F.col("missing")
        count = F.col("count")
        return F.struct(
            F.lit(name.lower()).alias("column_name"),
            F.lit(roles[name.lower()]).alias("role"),
            sum_or_zero(F.when(matches_name, count)).alias("n_rows"),
            sum_or_zero(F.when(matches_name & is_missing, count)).alias("n_missing"),
            F.count_if(matches_name & ~is_missing).alias("n_distinct"),
        )

    long_df = df.select(
        F.inline(F.array(*(pack_value(name, dtype) for name, dtype in df.dtypes)))
    )
    stats = F.array(*map(summarize_column, df.columns))
    return (
        long_df.groupBy(*long_df.columns)
        .count()
        .agg(stats.alias("lines"))
        .select(F.inline("lines"))
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99, 100),
    rank_error: float = QUANTILE_RANK_ERROR,
) -> DataFrame:
    """Compute approximate quantiles for multiple columns in one pass, ignoring null and NaN.

    Each quantile is an observed value, and the 100th percentile is the exact maximum.
    """
    fractions = double_array(pct / 100 for pct in percentiles)

    def summarize_column(name: str) -> Column:
        value = nan_to_null(F.col(name).cast("double"))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("n_values"),
            F.percentile_approx(value, fractions, math.ceil(2 / rank_error)).alias(
                "found"
            ),
        )

    return (
        coalesce_for_sketching(df)
        .agg(F.array(*map(summarize_column, columns)).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .select(
            "feature",
            "pct",
            "n_values",
            F.get("found", "position").alias("quantile_value"),
        )
    )


def category_coverage(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each category's index and its row counts in the training and scoring data.

    Nulls and values unseen in training share the index after the last fitted one.
    """
    counts = _count_training_and_scoring_rows(
        train_df, scoring_df, lambda df: unpivot_categories(df, columns)
    )
    is_seen = F.isnotnull("category") & (F.col("n_train") > 0)
    counts = counts.withColumn("count", F.when(is_seen, F.col("n_train")))
    indexed = index_by_frequency(counts)
    n_seen = dict(indexed.groupBy("feature").agg(F.count("count")).collect())
    unseen_index = F.coalesce(
        *(F.when(F.col("feature") == c, n_seen.get(c, 0)) for c in columns)
    )
    index = F.least("category_index", unseen_index).cast("int").alias("category_index")
    return indexed.select(*FEATURE_CATEGORY, index, "n_train", "n_scoring")


def compare_feature_distributions(
    train_df: DataFrame, scoring_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return training and scoring row counts and percentages per feature and ``bin``.

    Binned features use the model's bins. Numeric features use three: 0 for missing (imputed)
    values, 1 for values up to the training maximum, and 2 for values above it.
    """
    bins = {name: bin_index(F.col(name), edges) for name, edges in spec.binned.items()}
    for name, maximum in column_maxima(train_df, spec.numeric).items():
        value = nan_to_null(F.col(name))
        bins[name] = F.when(value.isNull(), 0).when(value > maximum, 2).otherwise(1)

    counts = _count_training_and_scoring_rows(
        train_df,
        scoring_df,
        lambda df: unpivot_categories(df.withColumns(bins), list(bins)),
    )
    pct_cols = {
        f"{prefix}_pct": percentage(
            count, F.sum(count).over(Window.partitionBy("feature"))
        )
        for prefix, count in (
            ("train", F.col("n_train")),
            ("scoring", F.col("n_scoring")),
        )
    }
    return counts.withColumnRenamed("category", "bin").withColumns(pct_cols)


def _count_training_and_scoring_rows(
    train_df: DataFrame,
    scoring_df: DataFrame,
    unpivot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    is_training = F.col("is_training")
    return (
        unpivot(train_df)
        .withColumn("is_training", F.lit(True))
        .unionByName(unpivot(scoring_df).withColumn("is_training", F.lit(False)))
        .groupBy(*FEATURE_CATEGORY)
        .agg(
            F.count_if(is_training).alias("n_train"),
            F.count_if(~is_training).alias("n_scoring"),
        )
    )
