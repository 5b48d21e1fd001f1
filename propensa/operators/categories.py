"""Per-category statistics, computed for multiple columns in one pass.

Results are DataFrames keyed by ``feature`` and ``category`` rather than dictionaries, because a
column's cardinality can approach the row count. Strings are compared exactly and never truncated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.numbers import sum_or_zero
from propensa.operators.joins import LookupTable, join_lookup, row_bytes
from propensa.operators.ranking import with_row_number
from propensa.sources.scratch import materialize

FEATURE_CATEGORY = ("feature", "category")


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``feature`` and ``category``, retaining ``id_cols``."""
    return df.unpivot(list(id_cols), list(columns), *FEATURE_CATEGORY)


def category_indexes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values with their ``count`` and ``category_index``."""
    unpivoted = unpivot_categories(df, columns).dropna()
    return index_by_frequency(unpivoted.groupBy(*FEATURE_CATEGORY).count())


def index_by_frequency(counts: DataFrame) -> DataFrame:
    """Add a 0-based ``category_index`` per feature, by descending ``count`` and then code point."""
    return with_row_number(
        counts, "category_index", [F.desc("count"), "category"], by=["feature"]
    )


def category_rates(
    df: DataFrame, columns: Sequence[str], label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and the unsmoothed positive ``rate`` per category."""
    return (
        unpivot_categories(df, columns, [label, *group_cols])
        .groupBy(*FEATURE_CATEGORY, *group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(label) == 1).alias("n_positive"),
        )
        .withColumn("rate", F.col("n_positive") / F.col("n_rows"))
    )


def feature_sizes(codes: DataFrame) -> dict[str, int]:
    """Estimate each feature's size in bytes in a materialized code table."""
    return dict(
        codes.groupBy("feature")
        .agg(sum_or_zero(row_bytes(codes.drop("feature"))))
        .collect()
    )


def join_codes(
    df: DataFrame, columns: Sequence[str], codes: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Join each column to a materialized code table. Access the result with ``category_code``."""
    joined = df
    for column in columns:
        feature_codes = codes.where(F.col("feature") == column)
        lookup = feature_codes.select("category", "code").toDF(
            column, f"_{column}_code"
        )
        joined = join_lookup(
            joined, LookupTable(lookup, sizes.get(column, 0)), [column], like=df
        )
    return joined


def category_code(column: str) -> Column:
    """Return the code column added by ``join_codes``, which is null for unmatched values."""
    return F.col(f"_{column}_code")


def out_of_fold_rates(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    n_folds: int,
    fold_col: str = "fold",
) -> DataFrame:
    """Target-encode each category with its out-of-fold positive rate. Folds are numbered from 0.

    Excluding a row's own fold prevents target leakage. A category missing from the other folds
    falls back to their global rate, which is null if they are empty.
    """

    def rate_excluding_fold(held_out: int) -> Column:
        def sum_other_folds(count_col: str) -> Column:
            return F.sum(F.when(F.col(fold_col) != held_out, F.col(count_col)))

        return F.try_divide(sum_other_folds("n_positive"), sum_other_folds("n_rows"))

    rates = F.array(*map(rate_excluding_fold, range(n_folds))).alias("code")
    counts = materialize(category_rates(df, columns, label, [fold_col]))
    global_rates = counts.where(F.col("feature") == columns[0]).agg(rates).first()[0]
    fallback = F.lit(global_rates).cast("array<double>")[F.col(fold_col)]
    codes = materialize(counts.groupBy(*FEATURE_CATEGORY).agg(rates))
    encoded = {
        name: F.coalesce(category_code(name)[F.col(fold_col)], fallback)
        for name in columns
    }
    joined = join_codes(df, columns, codes, feature_sizes(codes))
    return joined.withColumns(encoded).select(*df.columns)
