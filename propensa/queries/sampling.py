"""Class balance, train/test splits, cross-validation folds, nearest neighbours and SMOTE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.functions.classes import binary_label
from propensa.ml.forest import encode
from propensa.ml.preparation import build_encoded_feature_pipeline
from propensa.ml.spec import VISITS_SPEC
from propensa.operators import metrics, sampling
from propensa.operators.neighbours import nearest_neighbours
from propensa.operators.smote import minority_rows, smote
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN
from propensa.queries.inputs import summarize_tables
from propensa.sources.files import write_parquet
from propensa.sources.scratch import scratch_folder
from propensa.sources.warehouse import read_source_table

MIN_NEIGHBOUR_RECALL = 0.9


def _encoded_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_source_table(spark, data_dir, "visits")
    return encode(
        build_encoded_feature_pipeline(VISITS_SPEC).fit(visits), visits, VISITS_SPEC
    )


def _read_visit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source_table(spark, data_dir, "visits").select(
        *VISITS_SPEC.keys, VISITS_SPEC.label
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled table's class distribution to show how much rebalancing it needs."""

    def compute_distribution(df: DataFrame) -> DataFrame:
        label = binary_label(
            LABEL_COLUMN if LABEL_COLUMN in df.columns else VISITS_SPEC.label
        )
        return metrics.class_distribution(df.select(label.alias("label")), "label")

    return summarize_tables(
        spark, data_dir, ["model_train", "model_test", "visits"], compute_distribution
    )


CLASS_DISTRIBUTION_SQL = """
SELECT DISTINCT table_name, label, count(*) OVER (PARTITION BY table_name, label) AS cnt_per_group,
       100 * cnt_per_group / count(*) OVER whole AS pct_of_total,
       sum(1 - label) OVER whole / nullif(sum(label) OVER whole, 0) AS neg_per_pos
FROM (
    SELECT 'model_train' AS table_name, coalesce(acc_flag, 0) AS label FROM model_train
    UNION ALL SELECT 'model_test', coalesce(acc_flag, 0) FROM model_test
    UNION ALL SELECT 'visits', flag FROM visits
) WINDOW whole AS (PARTITION BY table_name)
"""


def oversample_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training extract with positives oversampled, and return each account's copy count."""
    train_df = read_source_table(spark, data_dir, "model_train").withColumn(
        LABEL_COLUMN, binary_label(LABEL_COLUMN)
    )
    counts_df = sampling.with_oversampling_counts(train_df, ACCOUNT_KEYS, LABEL_COLUMN)
    oversampled_df = sampling.repeat_rows(counts_df, ACCOUNT_KEYS).drop("copy_no")
    write_parquet(oversampled_df, scratch_folder(spark, "rebalanced"))
    return counts_df.select(*ACCOUNT_KEYS, LABEL_COLUMN, sampling.COPIES)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign visits to a reproducible random train/test split with exactly 30% for testing."""
    return sampling.with_split(_read_visit_labels(spark, data_dir), VISITS_SPEC.keys)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visit to one of five folds, stratified by purchase label."""
    return sampling.with_folds(
        _read_visit_labels(spark, data_dir), VISITS_SPEC.keys, VISITS_SPEC.label
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class visit's five exact nearest neighbours within that class."""
    minority_df = minority_rows(_encoded_visits(spark, data_dir), VISITS_SPEC.label)
    return nearest_neighbours(minority_df, "visit_id")


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate minority-class nearest neighbours, stopping once 90% recall is guaranteed."""
    minority_df = minority_rows(_encoded_visits(spark, data_dir), VISITS_SPEC.label)
    return nearest_neighbours(minority_df, "visit_id", min_recall=MIN_NEIGHBOUR_RECALL)


def smote_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded visits plus enough synthetic SMOTE samples to balance the classes."""
    balanced_df = smote(
        _encoded_visits(spark, data_dir), VISITS_SPEC.keys, VISITS_SPEC.label
    )
    return balanced_df.selectExpr(
        "visit_id",
        "CAST(copy_no AS INT) AS copy_no",
        "neighbour.visit_id AS neighbour_id",
        "gap",
        "features",
        "flag",
    )
