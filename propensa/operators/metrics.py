"""Binary classification metrics, computed as aggregations to avoid collecting scored rows.

Labels and predictions are 0 or 1. Metrics are computed per ``by`` group, or over the whole
DataFrame if ``by`` is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.classes import predict_class
from propensa.functions.numbers import (
    double_array,
    percentage,
    ratio_or_zero,
    sum_or_zero,
)
from propensa.operators.ranking import RANGE_COL, with_bucket_index, with_value_ranges

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def class_distribution(
    df: DataFrame, label_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each class's row count and percentage, and its group's negative-to-positive ratio."""
    class_count = F.col("cnt_per_group")
    counts_df = df.groupBy(*by, label_col).agg(
        F.sum(_weight(weight)).alias("cnt_per_group")
    )

    def sum_class_counts(*classes: int) -> Column:
        matching_count = F.when(F.col(label_col).isin(*classes), class_count).otherwise(
            0
        )
        return F.sum(matching_count).over(Window.partitionBy(*by))

    return counts_df.withColumns(
        {
            "pct_of_total": percentage(class_count, sum_class_counts(0, 1)),
            "neg_per_pos": F.try_divide(sum_class_counts(0), sum_class_counts(1)),
        }
    )


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` per group, the inputs to all class metrics."""

    def count_cell(actual: int, predicted: int) -> Column:
        in_cell = (F.col(label_col) == actual) & (F.col(prediction_col) == predicted)
        return sum_or_zero(F.when(in_cell, _weight(weight)))

    return df.groupBy(*by).agg(
        *(count_cell(*pair).alias(name) for name, pair in CONFUSION_CELLS.items())
    )


def accuracy() -> Column:
    """Compute the fraction of correct predictions from confusion counts."""
    return ratio_or_zero(F.col("tp") + F.col("tn"), support(0) + support(1))


def support(of_class: int = 1) -> Column:
    """Compute the number of rows labelled ``of_class`` from confusion counts."""
    return F.col("tp") + F.col("fn") if of_class else F.col("tn") + F.col("fp")


def precision(of_class: int = 1) -> Column:
    """Compute the precision for ``of_class`` from confusion counts."""
    true_pos, false_pos = (
        (F.col("tp"), F.col("fp")) if of_class else (F.col("tn"), F.col("fn"))
    )
    return ratio_or_zero(true_pos, true_pos + false_pos)


def recall(of_class: int = 1) -> Column:
    """Compute the recall for ``of_class`` from confusion counts."""
    return ratio_or_zero(F.col("tp" if of_class else "tn"), support(of_class))


def f1(of_class: int = 1) -> Column:
    """Compute F1, the harmonic mean of precision and recall, from confusion counts."""
    twice_true_pos = 2 * F.col("tp" if of_class else "tn")
    return ratio_or_zero(twice_true_pos, twice_true_pos + F.col("fp") + F.col("fn"))


def balanced_accuracy() -> Column:
    """Compute mean per-class recall from confusion counts; equals the AUC of 0/1 predictions."""
    return F.when((support(0) > 0) & (support(1) > 0), (recall(0) + recall(1)) / 2)


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including empty cells."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("n_rows"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return counts_df.select("*", F.inline(F.array(*cells))).drop(*CONFUSION_CELLS)


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Build five rows per group from confusion counts: both classes, accuracy and two averages."""
    metric_fns = {"precision_score": precision, "recall_score": recall, "f1_score": f1}
    per_class = {
        name: F.array(metric_fn(0), metric_fn(1))
        for name, metric_fn in metric_fns.items()
    }
    supports = support(0), support(1)
    n_rows = supports[0] + supports[1]
    entries = {
        "0": (lambda scores: scores[0], supports[0]),
        "1": (lambda scores: scores[1], supports[1]),
        "accuracy": (lambda scores: F.col("_accuracy"), n_rows),
        "macro avg": (lambda scores: (scores[0] + scores[1]) / 2, n_rows),
        "weighted avg": (
            lambda scores: ratio_or_zero(
                scores[0] * supports[0] + scores[1] * supports[1], n_rows
            ),
            n_rows,
        ),
    }
    report_rows = [
        F.struct(
            F.lit(entry).alias("entry"),
            *(combine_fn(F.col(name)).alias(name) for name in metric_fns),
            entry_support.alias("support"),
        )
        for entry, (combine_fn, entry_support) in entries.items()
    ]
    group_cols = [name for name in counts_df.columns if name not in CONFUSION_CELLS]
    metrics_df = counts_df.withColumns({**per_class, "_accuracy": accuracy()})
    return metrics_df.select(*group_cols, F.inline(F.array(*report_rows)))


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC ``auc`` as the fraction of concordant (positive, negative) pairs.

    Ties count as half, and rows without a score are dropped. Pairs are never materialized: counts
    are rolled up from distinct scores to score ranges to the whole group. The result also includes
    the confusion counts for predicting class 1 when the score exceeds 0.5.
    """
    scored_df = df.select(*by, label_col, score_col).dropna(subset=[score_col])
    ranged_df = with_value_ranges(scored_df, score_col).withColumn(
        "_class", predict_class(F.col(score_col))
    )
    per_score_df = confusion_counts(
        ranged_df, label_col, "_class", [*by, RANGE_COL, score_col]
    )
    per_score_df = per_score_df.withColumn("_wins", support(1) / 2 * support(0))
    per_group_df = _merge_concordant_counts(
        _merge_concordant_counts(per_score_df, [*by, RANGE_COL], score_col),
        by,
        RANGE_COL,
    )
    n_pairs = support(1).cast("double") * support(0)
    return per_group_df.withColumn("auc", F.try_divide(F.col("_wins"), n_pairs)).drop(
        "_wins"
    )


def threshold_sweep(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts per ``threshold_pct`` (0 to 100), predicting 1 at or above it."""
    thresholds = [pct / 100 for pct in range(101)]
    scored_df = df.dropna(subset=[score_col])
    bucketed_df = with_bucket_index(
        scored_df, "_passed", score_col, double_array(thresholds), len(thresholds)
    )
    predictions_df = (
        bucketed_df.groupBy(*by, label_col, "_passed")
        .count()
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumn("_class", (F.col("threshold_pct") < F.col("_passed")).cast("int"))
    )
    return confusion_counts(
        predictions_df, label_col, "_class", [*by, "threshold_pct"], weight="count"
    )


def lift_by_band(
    df: DataFrame,
    label_col: str,
    band_col: str,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return ``buyer``, ``decile_count``, any ``extra_aggs``, ``lift`` and ``base`` per band.

    Lift is a band's buyer count divided by the mean buyer count of the group's bands. This equals
    the usual ratio of rates when the bands are the same size. ``base`` is the group's row count.
    """
    group_window = Window.partitionBy(*by)
    totals_df = df.groupBy(*by, band_col).agg(
        F.count_if(F.col(label_col) == 1).alias("buyer"),
        F.count("*").alias("decile_count"),
        *extra_aggs,
    )
    return totals_df.withColumns(
        {
            "lift": F.try_divide(F.col("buyer"), F.avg("buyer").over(group_window)),
            "base": F.sum("decile_count").over(group_window),
        }
    )


def cumulative_gains(
    df: DataFrame, label_col: str, band_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cumulative row share, buyer share and lift from the highest band down."""
    group_window = Window.partitionBy(*by)
    totals_df = df.groupBy(*by, band_col).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(label_col) == 1).alias("buyers")
    )

    def cumulative_share(count_col: str) -> Column:
        running_total = F.sum(count_col).over(group_window.orderBy(F.desc(band_col)))
        return F.try_divide(running_total, F.sum(count_col).over(group_window))

    shares_df = totals_df.withColumns(
        {
            "row_share": cumulative_share("n_rows"),
            "buyer_share": cumulative_share("buyers"),
        }
    )
    return shares_df.withColumn(
        "cumulative_lift", F.col("buyer_share") / F.col("row_share")
    )


def _weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def _merge_concordant_counts(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Roll up ordered subgroups, counting their positives as concordant with all lower negatives."""
    negatives_below = F.sum(support(0)).over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - support(0)
    concordant_pairs = F.col("_wins") + support(1).cast("double") * negatives_below
    sum_exprs = (sum_or_zero(name).alias(name) for name in (*CONFUSION_CELLS, "_wins"))
    return (
        counts_df.withColumn("_wins", concordant_pairs)
        .groupBy(*group_cols)
        .agg(*sum_exprs)
    )
