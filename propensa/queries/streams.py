"""Queries that replay historical data through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.plans.monitoring import SCORE_COLUMN
from propensa.plans.rules import ACCOUNT_KEYS
from propensa.queries import sql_parts as sql
from propensa.queries.boosted import saved_boosted_model
from propensa.queries.inputs import RUN_DATE
from propensa.sources.scratch import scratch_folder
from propensa.sources.warehouse import read_source_table
from propensa.streaming import transactions
from propensa.streaming.feeds import replay
from propensa.streaming.scoring import append_scores


def _transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_source_table(spark, data_dir, "equip_txn").drop("item_desc")
    return replay(history, scratch_folder(spark, "landing"))


def stream_monthly_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly buyers table by upserting each micro-batch."""
    stream = _transaction_stream(spark, data_dir)
    output_dir = scratch_folder(spark, "buyers")
    return transactions.maintain_buyers(stream, output_dir).read()


STREAM_MONTHLY_TARGET_SQL = f"SELECT * FROM {sql.BUYERS}"


def stream_labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly labelled cohorts, assigning and retracting labels as transactions arrive."""
    stream = _transaction_stream(spark, data_dir)
    output_dir = scratch_folder(spark, "labels")
    accounts = read_source_table(spark, data_dir, "cust_account")
    return transactions.select_labelled_cohorts(
        transactions.maintain_labels(stream, accounts, output_dir).read()
    )


STREAM_LABELLED_COHORT_SQL = f"""
SELECT rpt_mth, cust_id, acct_num, pymnt_dt, acc_flag FROM {sql.COHORTS}
"""


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly accessory amounts by account and channel, applying each batch exactly once."""
    stream = _transaction_stream(spark, data_dir)
    output_dir = scratch_folder(spark, "totals")
    return transactions.maintain_channel_totals(stream, output_dir).read()


STREAM_CHANNEL_TOTALS_SQL = f"""
SELECT cust_id, acct_num, sls_dist_chnl_type_cd, date_trunc('month', pymnt_dt)::DATE AS pay_mth,
       rpt_mth, {sql.AMOUNT_AGGREGATES}
FROM equip_txn WHERE lower(eqp_class_desc) = 'accessories' AND pymnt_dt IS NOT NULL GROUP BY ALL
"""


def stream_validation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running buyer count per decile of this month's scores."""
    stream = _transaction_stream(spark, data_dir)
    output_dir = scratch_folder(spark, "outcomes")
    scores = read_source_table(spark, data_dir, "score_history")
    counts = transactions.maintain_decile_outcomes(stream, scores, RUN_DATE, output_dir)
    return counts.read().drop("rpt_mth")


STREAM_VALIDATION_OUTCOMES_SQL = f"""
SELECT score_model_id, score_decile, count(*) AS decile_count, sum(bought)::BIGINT AS buyer
FROM (
    SELECT score_model_id, cust_id, acct_num, bought, max(score_decile) AS score_decile
    FROM {sql.SCORE_OUTCOMES} WHERE rpt_mth = '2021-05-31' AND score_decile IS NOT NULL
    GROUP BY ALL
) GROUP BY ALL
"""


def stream_account_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts in micro-batches with the saved boosted model."""
    model_path = saved_boosted_model(spark, data_dir)
    accounts = read_source_table(spark, data_dir, "score_input")
    stream = replay(accounts, scratch_folder(spark, "landing"))
    scores = append_scores(stream, model_path, scratch_folder(spark, "scores"))
    return scores.select(
        *ACCOUNT_KEYS, "rpt_mth", "score_model_id", "score_value", SCORE_COLUMN
    )
