"""Queries that evaluate candidate models using their predicted probabilities on a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.classes import (
    binary_label,
    predict_class_at_threshold,
    predict_class,
    positive_probability_from_array,
)
from propensa.operators import bands, metrics
from propensa.plans.monitoring import SCORE_COLUMN
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN
from propensa.queries import sql_parts as sql
from propensa.sources.warehouse import read_source_table

MODEL_KEYS = ["score_model_id"]


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all holdout rows with a binary label and a nullable positive-class probability."""
    return read_source_table(spark, data_dir, "holdout_scores").select(
        *MODEL_KEYS,
        *ACCOUNT_KEYS,
        positive_probability_from_array("probability").alias(SCORE_COLUMN),
        binary_label(LABEL_COLUMN).alias(LABEL_COLUMN),
    )


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = read_holdout(spark, data_dir).dropna(subset=[SCORE_COLUMN])
    predictions = scored.withColumn(
        "predicted", predict_class_at_threshold(F.col(SCORE_COLUMN))
    )
    return metrics.confusion_counts(predictions, LABEL_COLUMN, "predicted", MODEL_KEYS)


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row by a 0.5 threshold and by the model's rule; they differ at exactly 0.5."""
    return read_holdout(spark, data_dir).select(
        *MODEL_KEYS,
        *ACCOUNT_KEYS,
        F.col(SCORE_COLUMN).alias("prob_1"),
        predict_class_at_threshold(F.col(SCORE_COLUMN)).alias("threshold_class"),
        predict_class(F.col(SCORE_COLUMN)).alias("model_class"),
    )


THRESHOLD_PREDICTIONS_SQL = """
SELECT score_model_id, cust_id, acct_num,
       if(isnan(probability[2]), NULL, probability[2]) AS prob_1,
       (prob_1 >= 0.5)::INT AS threshold_class, (prob_1 > 0.5)::INT AS model_class
FROM holdout_scores
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at a threshold of 0.5."""
    return metrics.confusion_matrix(_confusion_counts(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT score_model_id, cell // 2 AS actual, cell % 2 AS predicted,
       count(*) FILTER (2 * y + (p >= 0.5)::INT = cell) AS n_rows
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM {sql.HOLDOUT}) GROUP BY score_model_id, cell
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy at a threshold of 0.5."""
    return _confusion_counts(spark, data_dir).select(
        *MODEL_KEYS, metrics.accuracy().alias("accuracy")
    )


ACCURACY_SQL = f"""
SELECT score_model_id, avg(((p >= 0.5)::INT = y)::INT) AS accuracy FROM {sql.HOLDOUT} GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and average precision, recall and F1."""
    return metrics.classification_report(_confusion_counts(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT score_model_id, class::VARCHAR AS entry,
           coalesce(avg((y = class)::INT) FILTER (guess = class), 0) AS precision_score,
           coalesce(avg((guess = class)::INT) FILTER (y = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score
                    / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (y = class) AS support
    FROM (SELECT *, (p >= 0.5)::INT AS guess, unnest([0, 1]) AS class FROM {sql.HOLDOUT})
    GROUP BY score_model_id, class
)
SELECT * FROM classes
UNION ALL
SELECT score_model_id, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT
FROM classes GROUP BY score_model_id
UNION ALL
SELECT score_model_id, 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
       sum(support)::BIGINT
FROM classes GROUP BY score_model_id
UNION ALL
SELECT score_model_id, 'accuracy', avg(hit), avg(hit), avg(hit), count(*)
FROM (SELECT *, ((p >= 0.5)::INT = y)::INT AS hit FROM {sql.HOLDOUT}) GROUP BY score_model_id
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC from its probabilities and from its binary predictions."""
    return metrics.roc_auc(
        read_holdout(spark, data_dir), LABEL_COLUMN, SCORE_COLUMN, MODEL_KEYS
    ).select(
        *MODEL_KEYS,
        metrics.support(1).alias("n_positive"),
        metrics.support(0).alias("n_negative"),
        "auc",
        metrics.balanced_accuracy().alias("auc_hard"),
    )


ROC_AUC_SQL = f"""
SELECT score_model_id, sum(y)::BIGINT AS n_positive, sum(1 - y)::BIGINT AS n_negative,
       (avg(soft) FILTER (y = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc,
       (avg(hard) FILTER (y = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc_hard
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS soft,
           (rank() OVER by_class + count(*) OVER by_class) / 2 AS hard
    FROM {sql.HOLDOUT}
    WINDOW by_score AS (PARTITION BY score_model_id ORDER BY p),
           by_class AS (PARTITION BY score_model_id ORDER BY p > 0.5)
) GROUP BY score_model_id
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision and recall at each threshold from 0% to 100%."""
    counts = metrics.threshold_sweep(
        read_holdout(spark, data_dir), LABEL_COLUMN, SCORE_COLUMN, MODEL_KEYS
    )
    metric_columns = {
        "precision_score": metrics.precision(),
        "recall_score": metrics.recall(),
    }
    return counts.select(
        *MODEL_KEYS, "threshold_pct", "tp", "fp", "fn", "tn"
    ).withColumns(metric_columns)


THRESHOLD_SWEEP_SQL = f"""
SELECT score_model_id, pct::INT AS threshold_pct,
       count(*) FILTER (p >= pct / 100 AND y = 1) AS tp,
       count(*) FILTER (p >= pct / 100 AND y = 0) AS fp,
       count(*) FILTER (p < pct / 100 AND y = 1) AS fn,
       count(*) FILTER (p < pct / 100 AND y = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score
FROM (SELECT *, unnest(range(101)) AS pct FROM {sql.HOLDOUT}) GROUP BY score_model_id, pct
"""


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer count and lift by approximate score decile. ``base`` includes unscored rows."""
    holdout = read_holdout(spark, data_dir)
    deciles = bands.with_deciles(holdout, SCORE_COLUMN, MODEL_KEYS)
    lift = metrics.lift_by_band(
        deciles,
        LABEL_COLUMN,
        "decile",
        MODEL_KEYS,
        [F.min(SCORE_COLUMN).alias("min_p")],
    )
    row_counts = holdout.groupBy(*MODEL_KEYS).agg(F.count("*").alias("base"))
    return lift.select(
        *MODEL_KEYS, "decile", "min_p", "buyer", "decile_count", "lift"
    ).join(row_counts, MODEL_KEYS)


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account its exact decile, centile and high-score flag per model."""
    return bands.score_bands(
        read_holdout(spark, data_dir).drop(LABEL_COLUMN), SCORE_COLUMN, MODEL_KEYS
    )


def _quantile_cuts_sql(n_buckets: int) -> str:
    cuts = f"list_distinct([scores[ceil((i / {n_buckets}) * len(scores))::BIGINT] FOR i IN range(1, {n_buckets})])"
    return f"{cuts} AS cuts_{n_buckets}"


BANDED_HOLDOUT = f"""(
    SELECT * EXCLUDE (cuts_10, cuts_100),
           (1 + len([c FOR c IN cuts_10 IF c <= p]))::INT AS score_decile,
           (1 + len([c FOR c IN cuts_100 IF c <= p]))::INT AS score_centile
    FROM {sql.HOLDOUT} JOIN (
        SELECT score_model_id, {_quantile_cuts_sql(10)}, {_quantile_cuts_sql(100)}
        FROM (SELECT score_model_id, list(p ORDER BY p) AS scores FROM {sql.HOLDOUT} GROUP BY ALL)
    ) USING (score_model_id)
)"""

SCORE_BANDS_SQL = f"""
SELECT score_model_id, cust_id, acct_num, p AS orig_score_value, score_decile, score_centile,
       if(score_centile > 75, 'Y', 'N') AS high_score_ind
FROM {BANDED_HOLDOUT}
"""


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of buyers captured, from the highest centile to the lowest."""
    bucketed = bands.quantile_buckets(
        read_holdout(spark, data_dir), SCORE_COLUMN, {"bucket": 100}, MODEL_KEYS
    )
    centiles = bucketed.withColumn("score_centile", F.col("bucket") + 1)
    return metrics.cumulative_gains(centiles, LABEL_COLUMN, "score_centile", MODEL_KEYS)


CUMULATIVE_GAINS_SQL = f"""
SELECT *, sum(n_rows) OVER from_top / sum(n_rows) OVER model AS row_share,
       sum(buyers) OVER from_top / nullif(sum(buyers) OVER model, 0) AS buyer_share,
       buyer_share / row_share AS cumulative_lift
FROM (
    SELECT score_model_id, score_centile, count(*) AS n_rows, sum(y)::BIGINT AS buyers
    FROM {BANDED_HOLDOUT} GROUP BY ALL
) WINDOW model AS (PARTITION BY score_model_id), from_top AS (model ORDER BY score_centile DESC)
"""
