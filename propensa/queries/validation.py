"""Queries that validate published scores against subsequent purchases."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.months import month_end, shift_month
from propensa.jobs import validation
from propensa.jobs.calibration import calibrate_scores
from propensa.plans import monitoring, outcomes
from propensa.queries import sql_parts as sql
from propensa.queries.inputs import (
    BASE_MODEL_ID,
    RUN_DATE,
    TRIAL_MODEL_ID,
    run_in_scratch_database,
)
from propensa.reporting import JobResult
from propensa.sources.catalog import Table
from propensa.sources.warehouse import read_source_table


def _read_scores_and_transactions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source_table(spark, data_dir, "score_history"), read_source_table(
        spark, data_dir, "equip_txn"
    )


def _run_table_job(
    spark: SparkSession, data_dir: str, job: Callable[..., JobResult], *job_args: object
) -> DataFrame:
    """Run a job against score, transaction and output tables in a scratch database."""
    source_names = ["score_history", "equip_txn"]

    def run(database: str) -> DataFrame:
        tables = (Table(database, name) for name in (*source_names, "output"))
        return job(spark, *tables, *job_args).data

    return run_in_scratch_database(spark, data_dir, source_names, run)


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate this month's scores to purchase probabilities using last month's outcomes."""
    return _run_table_job(spark, data_dir, calibrate_scores, RUN_DATE)


def attach_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all published scores with a flag for whether the account purchased this month."""
    return _run_table_job(spark, data_dir, validation.attach_outcomes, RUN_DATE)


ATTACH_OUTCOMES_JOB_SQL = f"""
SELECT s.*, (EXISTS (
    SELECT 1 FROM equip_txn t
    WHERE t.cust_id = s.cust_id AND t.acct_num = s.acct_num AND {sql.RUN_MONTH_FILTER} AND {sql.PURCHASE_FILTER}
))::INT AS acc_flag
FROM score_history s
"""


def validation_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base model's scores and outcomes for the run month after it closes."""
    next_month = shift_month(RUN_DATE, 1)
    return _run_table_job(
        spark, data_dir, validation.validate_last_month, next_month, BASE_MODEL_ID
    )


# Excludes insert_dt, which is the run timestamp.
VALIDATED_SCORES_SQL = f"""
SELECT DISTINCT rpt_mth AS validation_dt, score_model_id, sor_id, cust_id, acct_num, score_value,
       score_decile, score_centile, bought AS target_value
FROM {sql.SCORE_OUTCOMES} WHERE rpt_mth = '2021-05-31' AND score_model_id = 'acc_base_v1'
"""


def validation_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validation history as of each month's close, then upsert last month and this month.

    Those two months pick up late-arriving purchases; older months are unchanged.
    """
    scores, transactions = _read_scores_and_transactions(spark, data_dir)
    last_month_end = month_end(shift_month(RUN_DATE, -1))
    closed_month_scores = scores.where(F.col("rpt_mth") <= last_month_end)
    recent_scores = scores.where(F.col("rpt_mth") >= last_month_end)

    def run(database: str) -> DataFrame:
        history_table = Table(database, "history")
        on_time_transactions = outcomes.drop_late_arrivals(transactions)
        validation.update_validation_history(
            closed_month_scores, on_time_transactions, history_table
        )
        return validation.update_validation_history(
            recent_scores, transactions, history_table
        ).data

    return run_in_scratch_database(spark, data_dir, [], run)


VALIDATION_HISTORY_UPSERT_SQL = f"""
SELECT DISTINCT rpt_mth AS validation_dt, score_model_id, sor_id, cust_id, acct_num, score_value,
       score_decile, score_centile, (EXISTS (
    SELECT 1 FROM equip_txn t
    WHERE t.cust_id = s.cust_id AND t.acct_num = s.acct_num AND {sql.BOOKED_IN_PAYMENT_MONTH} AND {sql.PURCHASE_FILTER}
      AND t.rpt_mth = date_trunc('month', s.rpt_mth)
      AND (s.rpt_mth >= '2021-04-30' OR t.load_ts < t.rpt_mth + INTERVAL 1 MONTH)
))::INT AS target_value
FROM score_history s
"""


def realized_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realized purchase rate and lift per decile of each scoring run."""
    return monitoring.realized_lift(*_read_scores_and_transactions(spark, data_dir))


REALIZED_DECILE_LIFT_SQL = f"""
WITH accounts AS (
    SELECT score_model_id, rpt_mth, cust_id, acct_num, bought, max(score_decile) AS score_decile
    FROM {sql.SCORE_OUTCOMES} WHERE score_decile IS NOT NULL GROUP BY ALL
), deciles AS (
    SELECT score_model_id, rpt_mth, score_decile, count(*) AS decile_count,
           sum(bought)::BIGINT AS buyer, avg(bought) AS buy_rate
    FROM accounts GROUP BY ALL
)
SELECT *, buyer / nullif(avg(buyer) OVER run, 0) AS lift,
       (sum(decile_count) OVER run)::BIGINT AS base
FROM deciles WINDOW run AS (PARTITION BY score_model_id, rpt_mth)
"""


def realized_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly performance metrics per model to detect degradation."""
    return monitoring.realized_metrics(*_read_scores_and_transactions(spark, data_dir))


REALIZED_MODEL_METRICS_SQL = f"""
WITH accounts AS (
    SELECT score_model_id, rpt_mth, cust_id, acct_num, bought AS y, max(orig_score_value) AS p
    FROM {sql.SCORE_OUTCOMES} WHERE NOT isnan(orig_score_value) GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER run + count(*) OVER run) / 2 AS mid_rank
    FROM accounts WINDOW run AS (PARTITION BY score_model_id, rpt_mth ORDER BY p)
)
SELECT score_model_id, rpt_mth, count(*) AS n_accounts, sum(y)::BIGINT AS n_buyers,
       (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
       avg(((p > 0.5)::INT = y)::INT) AS accuracy,
       coalesce(avg(y) FILTER (p > 0.5), 0) AS precision_score,
       coalesce(avg((p > 0.5)::INT) FILTER (y = 1), 0) AS recall_score
FROM ranked GROUP BY ALL
"""


def high_score_capture_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-score flag's capture rate (recall) and hit rate (precision) by area."""
    return monitoring.high_score_capture(
        *_read_scores_and_transactions(spark, data_dir)
    )


HIGH_SCORE_CAPTURE_BY_AREA_SQL = f"""
SELECT *, n_flagged_buyers / nullif(n_buyers, 0) AS capture_rate,
       n_flagged_buyers / nullif(n_flagged, 0) AS hit_rate
FROM (
    SELECT score_model_id, rpt_mth, area_cd, count(DISTINCT account) AS n_accounts,
           count(DISTINCT account) FILTER (high_score_ind = 'Y') AS n_flagged,
           count(DISTINCT account) FILTER (bought = 1) AS n_buyers,
           count(DISTINCT account) FILTER (high_score_ind = 'Y' AND bought = 1) AS n_flagged_buyers
    FROM (SELECT *, [cust_id, acct_num] AS account FROM {sql.SCORE_OUTCOMES}) GROUP BY ALL
)
"""


def model_decile_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate outcomes by base and trial decile to compare the models where they differ."""
    scores, transactions = _read_scores_and_transactions(spark, data_dir)
    return monitoring.decile_agreement(
        scores, transactions, BASE_MODEL_ID, TRIAL_MODEL_ID
    )


MODEL_DECILE_AGREEMENT_SQL = f"""
WITH accounts AS (
    SELECT score_model_id, rpt_mth, cust_id, acct_num, bought, max(score_decile) AS decile
    FROM {sql.SCORE_OUTCOMES} WHERE score_decile IS NOT NULL GROUP BY ALL
)
SELECT rpt_mth, b.decile AS base_decile, t.decile AS trial_decile, count(*) AS n_accounts,
       sum(b.bought)::BIGINT AS n_buyers
FROM accounts b JOIN accounts t USING (rpt_mth, cust_id, acct_num)
WHERE b.score_model_id = 'acc_base_v1' AND t.score_model_id = 'acc_trial_v2'
GROUP BY ALL
"""


def top_accounts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a call list of the 20 highest-scoring accounts per scoring run and area."""
    return monitoring.top_accounts(read_source_table(spark, data_dir, "score_history"))


TOP_ACCOUNTS_BY_AREA_SQL = """
SELECT score_model_id, rpt_mth, area_cd,
       (row_number() OVER (PARTITION BY score_model_id, rpt_mth, area_cd
                           ORDER BY score DESC, cust_id, acct_num))::INT AS list_rank,
       cust_id, acct_num, score AS orig_score_value
FROM (
    SELECT score_model_id, rpt_mth, area_cd, cust_id, acct_num, max(orig_score_value) AS score
    FROM score_history WHERE NOT isnan(orig_score_value) GROUP BY ALL
) QUALIFY list_rank <= 20
"""
