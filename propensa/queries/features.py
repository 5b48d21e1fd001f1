"""Queries for account features, training sets and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.jobs.feature_table import backfill_feature_table, build_feature_table
from propensa.jobs.training_set import backfill_training_sets, build_training_set
from propensa.jobs.upkeep import update_rolling_channel_totals
from propensa.plans import cohorts, features
from propensa.queries import sql_parts as sql
from propensa.queries.inputs import (
    FIRST_RUN_DATE,
    MODEL_ID,
    RUN_DATE,
    run_in_scratch_database,
)
from propensa.sources.catalog import Table
from propensa.sources.scratch import scratch_folder
from propensa.sources.warehouse import DEFAULT_TABLE_NAMES, Warehouse, read_source_table


def _read_scoring_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.scoring_accounts(
        read_source_table(spark, data_dir, "cust_account"), RUN_DATE
    )


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last month's lines, loans and tenure for the scoring accounts that have a snapshot."""
    snapshots = read_source_table(spark, data_dir, "cust_snapshot")
    return features.snapshot_features(
        _read_scoring_accounts(spark, data_dir), snapshots, RUN_DATE
    )


SNAPSHOT_FEATURES_SQL = f"""
SELECT DISTINCT cust_id, acct_num, lines AS total_lines_on_acct, loans AS acct_active_loan_cnt,
       tenure AS acct_tenure_mths
FROM {sql.POPULATION} JOIN {sql.SNAPSHOTS} USING (cust_id)
WHERE rpt_mth = '2021-04-01'
"""


def lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-year accessory spending in each scoring account's highest-revenue channel."""
    transactions = read_source_table(spark, data_dir, "equip_txn")
    return features.lookback_features(
        _read_scoring_accounts(spark, data_dir), transactions, RUN_DATE
    )


LOOKBACK_FEATURES_SQL = f"""
SELECT cust_id, acct_num, coalesce(revenue, 0)::DECIMAL(28, 2) AS rev_last_2yr_purchase,
       coalesce(units, 0) AS tot_accssry_purchase,
       count(units) OVER (PARTITION BY cust_id, acct_num) AS n_channels
FROM (SELECT DISTINCT cust_id, acct_num FROM {sql.POPULATION})
LEFT JOIN (SELECT * FROM {sql.CHANNEL_TOTALS} WHERE units > 0) USING (cust_id, acct_num)
QUALIFY row_number() OVER (PARTITION BY cust_id, acct_num ORDER BY revenue DESC, units DESC) = 1
"""


def lookback_windows_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accessory spending across channels over the last 3, 6, 12 and 24 months."""
    return features.lookback_windows(
        read_source_table(spark, data_dir, "equip_txn"), RUN_DATE
    )


LOOKBACK_WINDOWS_ALL_CHANNELS_SQL = f"""
SELECT cust_id, acct_num, months, sum(revenue)::DECIMAL(28, 2) AS revenue,
       sum(units)::BIGINT AS units, count(*) AS n_channels
FROM (
    SELECT cust_id, acct_num, months, sls_dist_chnl_type_cd, {sql.AMOUNT_AGGREGATES}
    FROM (SELECT *, unnest([3, 6, 12, 24]) AS months FROM equip_txn WHERE {sql.LOOKBACK_FILTER})
    WHERE pymnt_dt >= DATE '2021-05-01' - to_months(months)
    GROUP BY ALL
) WHERE units > 0
GROUP BY ALL
"""


def recency_frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's purchase recency and frequency as of the run date."""
    return features.recency_frequency(
        read_source_table(spark, data_dir, "equip_txn"), RUN_DATE
    )


RECENCY_FREQUENCY_FEATURES_SQL = """
SELECT cust_id, acct_num,
       min(age) FILTER (accessory) AS days_since_accessory,
       min(age) FILTER (accessory AND online) AS days_since_online_accessory,
       min(age) FILTER (recent AND online) AS days_since_recent_online,
       count(*) FILTER (recent AND accessory) AS recent_accessory_rows,
       count(*) FILTER (recent AND accessory AND upgrade) AS recent_upgrade_accessory_rows
FROM (
    SELECT cust_id, acct_num, (DATE '2021-05-01' - pymnt_dt)::INT AS age,
           lower(eqp_class_desc) = 'accessories' AS accessory, fin_upg_flag = 'Y' AS upgrade,
           sls_dist_chnl_type_cd = 'N' AS online, pymnt_dt >= '2019-05-01' AS recent
    FROM equip_txn WHERE pymnt_dt < '2021-05-01' AND rpt_mth < '2021-05-01'
) GROUP BY ALL
"""


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's cohort with its label and five features, without materializing it."""
    return features.training_set(Warehouse.in_folder(spark, data_dir), RUN_DATE)


def training_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set to a new Parquet directory, count its rows and read it back."""
    output_dir = scratch_folder(spark, "training-set")
    return build_training_set(
        Warehouse.in_folder(spark, data_dir), RUN_DATE, output_dir
    ).data


TRAINING_DATASET_SQL = TRAINING_DATASET_JOB_SQL = f"""
WITH base AS (
    SELECT rpt_mth AS run_date, cust_id, acct_num, acc_flag
    FROM {sql.COHORTS} WHERE rpt_mth = '2021-05-01'
)
SELECT * EXCLUDE (run_date) FROM {sql.BASE_WITH_FEATURES}
"""


def training_dataset_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a training set for every available month, with point-in-time correct features."""
    output_dir = scratch_folder(spark, "training-sets")
    return backfill_training_sets(Warehouse.in_folder(spark, data_dir), output_dir).data


TRAINING_DATASET_BACKFILL_SQL = f"""
WITH base AS (SELECT rpt_mth AS run_date, cust_id, acct_num, acc_flag FROM {sql.COHORTS})
SELECT * FROM {sql.BASE_WITH_FEATURES}
"""


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of features and run metadata per scoring account, without materializing it."""
    return features.scoring_features(
        Warehouse.in_folder(spark, data_dir), RUN_DATE, MODEL_ID
    )


def scoring_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring features from catalog tables in four stages materialized as ORC."""

    def run(database: str) -> DataFrame:
        output_table = Table(database, "features")
        return build_feature_table(
            spark, database, output_table, RUN_DATE, MODEL_ID
        ).data

    return run_in_scratch_database(spark, data_dir, DEFAULT_TABLE_NAMES, run)


SCORING_FEATURES_SQL = SCORING_FEATURES_JOB_SQL = f"""
WITH base AS (
    SELECT DATE '2021-05-01' AS run_date, * FROM {sql.POPULATION}
    QUALIFY row_number() OVER (
        PARTITION BY cust_id, acct_num ORDER BY sor_id DESC, area_cd DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (run_date, sor_id, area_cd), 'acc_next_v3' AS score_model_id, 'P' AS score_type,
       DATE '2021-05-31' AS rpt_mth, sor_id, area_cd
FROM {sql.BASE_WITH_FEATURES}
"""


def scoring_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill six months of scoring accounts and features into one table to backtest models."""
    warehouse = Warehouse.in_folder(spark, data_dir)

    def run(database: str) -> DataFrame:
        output_table = Table(database, "feature_history")
        return backfill_feature_table(
            warehouse, FIRST_RUN_DATE, RUN_DATE, output_table
        ).data

    return run_in_scratch_database(spark, data_dir, [], run)


SCORING_FEATURES_BACKFILL_SQL = f"""
WITH base AS (
    SELECT DISTINCT month_start::DATE AS run_date, cust_id, acct_num
    FROM cust_account
    JOIN generate_series(DATE '2020-12-01', DATE '2021-05-01', INTERVAL 1 MONTH) m(month_start)
      ON acct_estb_dt < month_start AND (acct_term_dt IS NULL OR acct_term_dt >= month_start)
    WHERE acct_status_ind = 'A' AND upper(sor_id) = 'V'
)
SELECT last_day(run_date) AS rpt_mth, * EXCLUDE (run_date) FROM {sql.BASE_WITH_FEATURES}
"""


def rolling_lookback_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stored channel totals over six run dates, reading only the changes."""
    transactions = read_source_table(spark, data_dir, "equip_txn")
    output_dir = scratch_folder(spark, "channel-totals")
    return update_rolling_channel_totals(
        transactions, FIRST_RUN_DATE, RUN_DATE, output_dir
    ).data


ROLLING_LOOKBACK_UPDATE_SQL = f"SELECT * FROM {sql.CHANNEL_TOTALS}"
