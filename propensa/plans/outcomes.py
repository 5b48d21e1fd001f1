"""Join published scores to actual purchase outcomes."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.functions.months import month_end, month_of, shift_month
from propensa.operators.joins import (
    join_feature_sets,
    join_lookup,
    fill_nulls_with_zero,
)
from propensa.plans import cohorts, rules
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN, Campaign

VALIDATION_COLUMNS = (
    "score_model_id",
    "sor_id",
    *ACCOUNT_KEYS,
    "score_value",
    "score_decile",
    "score_centile",
)


def attach_outcomes(
    scores: DataFrame,
    transactions: DataFrame,
    run_date: date,
    campaign: Campaign = Campaign(),
) -> DataFrame:
    """Add ``acc_flag`` to every score row: whether the account purchased in the run month."""
    buyers = cohorts.monthly_target(transactions, run_date, campaign)
    labels = buyers.select(*ACCOUNT_KEYS, F.col("accessory").alias(LABEL_COLUMN))
    return fill_nulls_with_zero(
        join_lookup(scores, labels, ACCOUNT_KEYS), [LABEL_COLUMN]
    )


def with_target_value(
    scores: DataFrame,
    transactions: DataFrame,
    date_column: str,
    campaign: Campaign = Campaign(),
) -> DataFrame:
    """Add ``target_value``: whether the account purchased in the month of ``date_column``."""
    buyers = cohorts.monthly_buyers(transactions, campaign).select(
        F.col("rpt_mth").alias("_month"),
        *ACCOUNT_KEYS,
        F.col("accessory").alias("target_value"),
    )
    scores_with_month = scores.withColumn("_month", month_of(date_column))
    joined = join_feature_sets(scores_with_month, [buyers], ["_month", *ACCOUNT_KEYS])
    return joined.select(*scores.columns, "target_value")


def filter_to_scored_months(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter transactions to the date range of the scores to avoid scanning the full history."""
    start_date, end_date = scores.agg(
        month_of(F.min("rpt_mth")), F.max("rpt_mth")
    ).first()
    return transactions.where(F.col("rpt_mth").between(start_date, end_date))


def drop_late_arrivals(transactions: DataFrame) -> DataFrame:
    """Keep only transactions loaded by the end of their booking month."""
    cutoff_ts = F.add_months("rpt_mth", 1).cast("timestamp_ntz")
    return transactions.where(F.col("load_ts") < cutoff_ts)


def validation_rows(
    scores: DataFrame,
    transactions: DataFrame,
    date_column: str = "rpt_mth",
    campaign: Campaign = Campaign(),
) -> DataFrame:
    """Deduplicate the scores and add the outcome for each row's ``validation_dt`` month."""
    distinct_scores = scores.select(
        F.col(date_column).alias("validation_dt"), *VALIDATION_COLUMNS
    ).distinct()
    return with_target_value(distinct_scores, transactions, "validation_dt", campaign)


def validation_table(
    scores: DataFrame,
    transactions: DataFrame,
    run_date: date,
    model_id: str,
    date_column: str = "rpt_mth",
    now: datetime | None = None,
    campaign: Campaign = Campaign(),
) -> DataFrame:
    """Return one model's scores for the *previous* month, with outcomes and an audit timestamp."""
    previous_month = shift_month(run_date, -1)
    model_scores = scores.where(
        (F.col(date_column) == month_end(previous_month))
        & (F.col("score_model_id") == model_id)
    )
    month_transactions = transactions.where(rules.paid_and_booked_in(previous_month))
    validation = validation_rows(
        model_scores, month_transactions, date_column, campaign
    )
    return validation.withColumn(
        "insert_dt", F.current_timestamp() if now is None else F.lit(now)
    )
