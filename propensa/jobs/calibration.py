"""Calibration of model scores to purchase probabilities.

Models are trained on class-rebalanced data, so their scores rank accounts well but greatly
overestimate the purchase probability.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.months import month_end, require_month_start, shift_month
from propensa.operators.joins import union_all
from propensa.plans import monitoring, outcomes, rules
from propensa.plans.monitoring import SCORE_COLUMN
from propensa.plans.rules import ACCOUNT_KEYS, Campaign
from propensa.reporting import JobResult, Reports
from propensa.session import run_concurrently
from propensa.sources import schemas
from propensa.sources.catalog import Table, read_table, replace_table
from propensa.sources.scratch import materialize

MODEL_ID_COL = "score_model_id"
CALIBRATED_PROBABILITY_COL = "calibrated_probability"


def calibrate_scores(
    spark: SparkSession,
    scores: Table,
    transactions: Table,
    output: Table,
    run_date: date,
    campaign: Campaign = Campaign(),
) -> JobResult:
    """Overwrite ``output`` with the run month's purchase probability per account and model.

    Each model is calibrated by isotonic regression of the previous month's purchases on its scores
    for that month. Predictions are linearly interpolated within the fitted range and clamped
    outside it. Models with no previous-month scores get null. Scores outside [0, 1] are ignored,
    and accounts are deduplicated by keeping the highest score.
    """
    require_month_start(run_date)
    previous_month = shift_month(run_date, -1)
    valid_scores_df = read_table(spark, scores, schemas.SCORES).where(
        F.col(SCORE_COLUMN).between(0, 1)
    )
    transactions_df = read_table(
        spark, transactions, schemas.TRANSACTIONS, keep_others=True
    )

    def get_account_scores(month: date) -> DataFrame:
        month_scores_df = valid_scores_df.where(F.col("rpt_mth") == month_end(month))
        return monitoring.max_per_account(month_scores_df, SCORE_COLUMN)

    purchases_df = transactions_df.where(rules.paid_and_booked_in(previous_month))
    labelled_df = outcomes.with_target_value(
        get_account_scores(previous_month), purchases_df, "rpt_mth", campaign
    )
    purchase_rates_df = materialize(
        labelled_df.groupBy(MODEL_ID_COL, SCORE_COLUMN).agg(
            F.avg("target_value").alias("label"), F.count("*").alias("accounts")
        )
    )
    current_df = materialize(
        get_account_scores(run_date).select(MODEL_ID_COL, *ACCOUNT_KEYS, SCORE_COLUMN)
    )
    training_counts = dict(
        purchase_rates_df.groupBy(MODEL_ID_COL).agg(F.sum("accounts")).collect()
    )

    def calibrate_model(model_id: str) -> DataFrame:
        def prepare_input(df: DataFrame) -> DataFrame:
            vector = array_to_vector(F.array(SCORE_COLUMN))
            return df.where(F.col(MODEL_ID_COL) == model_id).withColumn(
                "features", vector
            )

        regression = IsotonicRegression(
            weightCol="accounts", predictionCol=CALIBRATED_PROBABILITY_COL
        )
        return (
            regression.fit(prepare_input(purchase_rates_df))
            .transform(prepare_input(current_df))
            .drop("features")
        )

    uncalibrated_df = current_df.where(~F.col(MODEL_ID_COL).isin(list(training_counts)))
    calibrated_dfs = run_concurrently(spark, calibrate_model, training_counts)
    output_df = union_all(
        [
            *calibrated_dfs,
            uncalibrated_df.withColumn(
                CALIBRATED_PROBABILITY_COL, F.lit(None).cast("double")
            ),
        ]
    )
    reports = Reports()
    for model_id, n_accounts in sorted(training_counts.items()):
        reports.add("calibration", model=model_id, learned_from=n_accounts)
    return JobResult(replace_table(output_df, output), reports)
