"""Queries for cohorts, targets and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.months import shift_month
from propensa.jobs.training_set import rerun_cohort, store_cohort
from propensa.plans import cohorts, quality
from propensa.queries import sql_parts as sql
from propensa.queries.inputs import RUN_DATE, run_in_scratch_database
from propensa.sources.catalog import Table
from propensa.sources.warehouse import read_source_table


def _read_transactions_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source_table(spark, data_dir, "equip_txn"), read_source_table(
        spark, data_dir, "cust_account"
    )


def training_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that upgraded in the run month, with their latest upgrade date."""
    return cohorts.build_training_cohort(
        *_read_transactions_and_accounts(spark, data_dir), RUN_DATE
    )


TRAINING_COHORT_SQL = f"""
SELECT cust_id, acct_num, pymnt_dt, rpt_mth FROM {sql.COHORTS} WHERE rpt_mth = '2021-05-01'
"""


def monthly_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's online accessory buyers, the ground truth for training and validation."""
    return cohorts.monthly_target(
        read_source_table(spark, data_dir, "equip_txn"), RUN_DATE
    )


MONTHLY_TARGET_SQL = f"""
SELECT cust_id, acct_num, eqp_class_desc, max(pymnt_dt) AS pymnt_dt, 1 AS accessory
FROM equip_txn WHERE {sql.RUN_MONTH_FILTER} AND {sql.PURCHASE_FILTER}
GROUP BY cust_id, acct_num, eqp_class_desc
"""


def labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's cohort with its same-day (training) and any-day (validation) labels."""
    return cohorts.labelled_cohort(
        *_read_transactions_and_accounts(spark, data_dir), RUN_DATE
    )


LABELLED_COHORT_SQL = f"SELECT * FROM {sql.COHORTS} WHERE rpt_mth = '2021-05-01'"


def scoring_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts to score: active, open in the month and in the main billing system."""
    return cohorts.scoring_population(
        read_source_table(spark, data_dir, "cust_account"), RUN_DATE
    )


SCORING_POPULATION_SQL = f"SELECT * FROM {sql.POPULATION}"


def label_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label counts by month to show how many cohort buyers the training label excludes."""
    return cohorts.label_rates(*_read_transactions_and_accounts(spark, data_dir))


LABEL_RATES_BY_MONTH_SQL = f"""
WITH purchase_days AS (
    SELECT DISTINCT cust_id, acct_num, pymnt_dt, true AS bought_that_day
    FROM equip_txn WHERE {sql.BOOKED_IN_PAYMENT_MONTH} AND {sql.PURCHASE_FILTER}
)
SELECT rpt_mth, count(*) AS n_cohort, sum(any_day_flag)::BIGINT AS any_day,
       count(acc_flag) AS same_day,
       count(*) FILTER (bought_that_day AND acc_flag IS NULL) AS undone,
       count(acc_flag) / count(*) AS same_day_rate
FROM {sql.COHORTS} LEFT JOIN purchase_days USING (cust_id, acct_num, pymnt_dt)
GROUP BY rpt_mth
"""


def late_rows_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cohort as of month end, rebuild it with late-arriving rows and compare the two."""
    transactions, accounts = _read_transactions_and_accounts(spark, data_dir)
    on_time_transactions = transactions.where(
        F.col("load_ts") < shift_month(RUN_DATE, 1)
    )

    def run(database: str) -> DataFrame:
        table = Table(database, "cohort")
        store_cohort(on_time_transactions, accounts, RUN_DATE, table)
        return rerun_cohort(transactions, accounts, RUN_DATE, table).data

    return run_in_scratch_database(spark, data_dir, [], run)


LATE_ROWS_RERUN_SQL = f"""
WITH on_time AS (
    SELECT cust_id, acct_num, max(pymnt_dt) FILTER (fin_upg_flag = 'Y') AS upgraded,
           max(pymnt_dt) FILTER ({sql.PURCHASE_FILTER}) AS bought
    FROM equip_txn WHERE {sql.RUN_MONTH_FILTER} AND load_ts < '2021-06-01' GROUP BY ALL
)
SELECT cust_id, acct_num, pymnt_dt, acc_flag,
       CASE WHEN upgraded IS NULL THEN 'added'
            WHEN upgraded <> pymnt_dt THEN 'changed'
            WHEN coalesce(upgraded = bought, false) <> (acc_flag IS NOT NULL) THEN 'changed'
            ELSE 'same' END AS change_kind
FROM {sql.COHORTS} LEFT JOIN on_time USING (cust_id, acct_num)
WHERE rpt_mth = '2021-05-01'
"""


def target_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly buyer counts per equipment class and channel to size alternative targets."""
    return quality.estimate_target_sizes(
        read_source_table(spark, data_dir, "equip_txn")
    )
