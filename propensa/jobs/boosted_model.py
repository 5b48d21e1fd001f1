"""Training, evaluation and scoring jobs for the boosted model."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.classes import predict_class
from propensa.jobs.quality_reports import (
    PREDICTION,
    report_class_mix,
    report_predictions,
    report_ranking,
)
from propensa.ml.boosting import Boosting, fit_trees, rebalance
from propensa.ml.bundle import (
    PROBABILITY,
    build_pipeline_model,
    load_model,
    save_model,
    score,
    get_feature_spec,
)
from propensa.ml.spec import ACCOUNT_EXTRACT_SPEC, FeatureSpec
from propensa.operators.bands import score_bands, with_deciles
from propensa.operators.sampling import COPIES
from propensa.plans.monitoring import SCORE_COLUMN
from propensa.plans.rules import ACCOUNT_KEYS
from propensa.reporting import JobResult, Reports
from propensa.sources import schemas
from propensa.sources.catalog import Table, read_table, replace_table
from propensa.sources.scratch import materialize

# Feature table columns that are passed through to the score table.
PASSTHROUGH_COLUMNS = (
    "sor_id",
    *ACCOUNT_KEYS,
    "rpt_mth",
    "score_model_id",
    "area_cd",
    "score_type",
)


def predict(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` that is 1.0 if it exceeds 0.5."""
    prediction = predict_class(F.col(PROBABILITY)).cast("double")
    return score(model, df).withColumn(PREDICTION, prediction)


def compute_raw_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score the features and rename the output columns to match the score table.

    ``score_value`` holds the predicted class, not the probability.
    """
    return predict(model, features).select(
        *PASSTHROUGH_COLUMNS,
        F.col(PREDICTION).alias("score_value"),
        F.col(PROBABILITY).alias(SCORE_COLUMN),
    )


def train_boosted_model(
    training_df: DataFrame,
    model_path: str,
    spec: FeatureSpec = ACCOUNT_EXTRACT_SPEC,
    settings: Boosting = Boosting(),
) -> JobResult:
    """Train and report metrics on class-rebalanced data, overwriting any previously saved model.

    The result holds the original training rows, scored by the reloaded model.
    """
    spark = training_df.sparkSession
    rebalanced = rebalance(training_df, spec, settings.sampling_seed)
    tree_model = fit_trees(rebalanced, settings)
    save_model(
        spark, build_pipeline_model(rebalanced.preparation, tree_model), model_path
    )

    reports = Reports()
    rebalanced_df = rebalanced.rows
    report_class_mix(
        reports,
        "rebalanced",
        rebalanced_df,
        spec.label,
        len(training_df.columns),
        COPIES,
    )
    report_predictions(
        reports,
        "rebalanced",
        predict(tree_model, rebalanced_df),
        spec.label,
        weight=COPIES,
    )
    return JobResult(
        _predict_with_labels(load_model(spark, model_path), training_df), reports
    )


def evaluate_boosted_model(
    test_df: DataFrame, model_path: str, training_df: DataFrame | None = None
) -> JobResult:
    """Score held-out data with a saved model, add ``decile``, and report metrics and lift.

    If the unsampled ``training_df`` is given, evaluate it too: a large gap indicates overfitting.
    """
    model = load_model(test_df.sparkSession, model_path)
    label_col = get_feature_spec(model).label
    reports = Reports()

    def evaluate_split(split_name: str, df: DataFrame) -> DataFrame:
        scored_df = materialize(_predict_with_labels(model, df))
        report_class_mix(reports, split_name, scored_df, label_col, len(df.columns))
        report_predictions(reports, split_name, scored_df, label_col)
        return scored_df

    banded_df = with_deciles(evaluate_split("test", test_df), PROBABILITY)
    report_ranking(reports, "test", banded_df, label_col)
    if training_df is not None:
        evaluate_split("training", training_df)
    return JobResult(banded_df, reports)


def publish_scores(
    spark: SparkSession, features: Table, output: Table, model_path: str
) -> JobResult:
    """Score a feature table with a saved model, add score bands, and overwrite the score table."""
    features_df = read_table(spark, features)
    # Computing exact bands takes several passes, so materialize to run inference only once.
    scores_df = materialize(
        compute_raw_scores(load_model(spark, model_path), features_df)
    )
    banded_df = score_bands(scores_df, SCORE_COLUMN).select(*schemas.SCORES.names)
    return JobResult(replace_table(banded_df, output))


def _predict_with_labels(model: PipelineModel, df: DataFrame) -> DataFrame:
    spec = get_feature_spec(model)
    return predict(model, df).select(*spec.keys, spec.label, PROBABILITY, PREDICTION)
