"""Feature relevance: pairwise correlations before training and feature importance after it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.draws import deterministic_uniform
from propensa.ml.bundle import PROBABILITY, score, get_feature_spec
from propensa.operators import categories, metrics
from propensa.operators.ranking import mid_ranks, with_row_number
from propensa.sources.conform import lower_case_names
from propensa.sources.scratch import materialize


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise ``pearson`` and exact ``spearman`` correlations of imputed numeric columns.

    Both are null if a column is constant. ``pearson`` is also null if a column contains infinity.
    """
    values = df.select(*(F.col(name).cast("double").alias(name) for name in columns))
    ranks = mid_ranks(
        categories.unpivot_categories(values, columns), "category", ["feature"]
    )
    ranks = materialize(ranks.withColumnRenamed("rank", "code"))
    bounds = (
        ranks.groupBy("feature").agg(F.min("category"), F.max("category")).collect()
    )
    scales = {name: max(-low, high) for name, low, high in bounds if low < high}
    null_double = F.lit(None).cast("double")

    def correlate_pair(a: str, b: str) -> Column:
        pearson = spearman = null_double
        if a in scales and b in scales:
            spearman = F.corr(categories.category_code(a), categories.category_code(b))
            if math.isfinite(scales[a]) and math.isfinite(scales[b]):
                # Scaling preserves the correlation and keeps the squares from overflowing a double.
                pearson = F.corr(F.col(a) / scales[a], F.col(b) / scales[b])
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.count("*").alias("n_rows"),
            pearson.alias("pearson"),
            spearman.alias("spearman"),
        )

    ranked = categories.join_codes(
        values, columns, ranks, categories.feature_sizes(ranks)
    )
    correlations = F.array(
        *(correlate_pair(a, b) for a, b in combinations(sorted(columns), 2))
    )
    return ranked.agg(correlations.alias("lines")).select(F.inline("lines"))


def feature_importance(
    model: PipelineModel, test_df: DataFrame, seed: int = 1
) -> DataFrame:
    """Compute a boosted model's gain (``gain_share``) and permutation (``auc_drop``) importances.

    Columns are permuted one at a time across all test rows, nulls included. The AUCs are exact,
    and null if either class is missing.
    """
    spec = get_feature_spec(model)
    features = [*spec.categorical, *spec.binned, *spec.numeric]
    df = lower_case_names(test_df).select(*spec.keys, spec.label, *features)

    # The n-th row in key order takes its values from the n-th row in a random order.
    original = with_row_number(df, "_position", spec.keys)
    permuted = with_row_number(
        df, "_position", [deterministic_uniform(spec.keys, seed, "shuffle"), *spec.keys]
    )
    permuted_values = permuted.select("_position", F.struct(*features).alias("_donor"))
    joined = original.join(permuted_values, "_position")
    variants = joined.withColumn(
        "_shuffled", F.explode(F.lit(["", *features]))
    ).withColumns(
        {
            name: F.when(F.col("_shuffled") == name, F.col("_donor")[name]).otherwise(
                F.col(name)
            )
            for name in features
        }
    )
    scored = materialize(
        score(model, variants).select("_shuffled", spec.label, PROBABILITY)
    )
    auc_df = metrics.roc_auc(scored, spec.label, PROBABILITY, ["_shuffled"])
    aucs = dict(auc_df.select("_shuffled", "auc").collect())

    def summarize_feature(name: str, gain_share: float) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(gain_share).alias("gain_share"),
            F.count("*").alias("n_test"),
            F.lit(aucs.get("")).cast("double").alias("base_auc"),
            F.lit(aucs.get(name)).cast("double").alias("shuffled_auc"),
        )

    gains = model.stages[-1].featureImportances.toArray().tolist()
    stats = df.agg(
        F.array(*map(summarize_feature, features, gains)).alias("lines")
    ).select(F.inline("lines"))
    return stats.withColumn("auc_drop", F.col("base_auc") - F.col("shuffled_auc"))
