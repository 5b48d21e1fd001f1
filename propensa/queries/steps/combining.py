"""Queries that join, union, deduplicate and sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.numbers import sum_money
from propensa.operators import dedupe, joins, sampling
from propensa.plans import cohorts, features
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN
from propensa.queries import sql_parts as sql
from propensa.queries.cohorts import (
    labelled_cohort,
    scoring_population,
    training_cohort,
)
from propensa.queries.features import (
    RECENCY_FREQUENCY_FEATURES_SQL,
    SNAPSHOT_FEATURES_SQL,
    recency_frequency_features,
    snapshot_features,
)
from propensa.queries.inputs import RUN_DATE, summarize_tables
from propensa.queries.quality import DEDUPE_ACCOUNTS_SQL, dedupe_accounts
from propensa.sources.warehouse import read_source_table


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the training cohort to the scoring population, dropping training-only accounts."""
    return training_cohort(spark, data_dir).join(
        scoring_population(spark, data_dir), list(ACCOUNT_KEYS)
    )


JOIN_INNER_SQL = f"""
SELECT cust_id, acct_num, pymnt_dt, rpt_mth, sor_id, area_cd
FROM {sql.COHORTS} JOIN {sql.POPULATION} USING (cust_id, acct_num) WHERE rpt_mth = '2021-05-01'
"""


def join_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join snapshot features and recent accessory counts to the scoring accounts, filling nulls with 0."""
    accounts = cohorts.scoring_accounts(
        read_source_table(spark, data_dir, "cust_account"), RUN_DATE
    )
    counts_df = recency_frequency_features(spark, data_dir).select(
        *ACCOUNT_KEYS, "recent_accessory_rows"
    )
    return joins.join_feature_sets(
        accounts, [snapshot_features(spark, data_dir), counts_df], ACCOUNT_KEYS
    )


JOIN_FEATURE_SETS_SQL = f"""
SELECT coalesce(COLUMNS(*), 0) FROM (
    SELECT DISTINCT cust_id, acct_num, s.* EXCLUDE (cust_id, acct_num), recent_accessory_rows
    FROM {sql.POPULATION}
    LEFT JOIN ({SNAPSHOT_FEATURES_SQL}) s USING (cust_id, acct_num)
    LEFT JOIN ({RECENCY_FREQUENCY_FEATURES_SQL}) USING (cust_id, acct_num)
)
"""


def join_aligned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set by joining cohort labels to recency features by key, not row position."""
    labels = labelled_cohort(spark, data_dir).select(*ACCOUNT_KEYS, LABEL_COLUMN)
    return labels.join(
        recency_frequency_features(spark, data_dir), list(ACCOUNT_KEYS), "left"
    )


JOIN_ALIGNED_COLUMNS_SQL = f"""
SELECT * FROM (SELECT cust_id, acct_num, acc_flag FROM {sql.COHORTS} WHERE rpt_mth = '2021-05-01')
LEFT JOIN ({RECENCY_FREQUENCY_FEATURES_SQL}) USING (cust_id, acct_num)
"""


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly transaction counts and revenue by account home area (null if unknown)."""
    area_lookup = dedupe_accounts(spark, data_dir).select(*ACCOUNT_KEYS, "home_area_cd")
    # Pre-aggregate to one row per account and month so high-volume accounts don't skew the join.
    by_account_month = read_source_table(spark, data_dir, "equip_txn").groupBy(
        *ACCOUNT_KEYS, "rpt_mth"
    )
    totals = by_account_month.agg(
        F.count("*").alias("n_rows"), F.sum("item_price_amt").alias("revenue")
    )
    return (
        totals.join(area_lookup, list(ACCOUNT_KEYS), "left")
        .groupBy("home_area_cd", "rpt_mth")
        .agg(F.sum("n_rows").alias("n_rows"), sum_money("revenue").alias("revenue"))
    )


JOIN_LOOKUP_SQL = f"""
SELECT * EXCLUDE (units) FROM (
    SELECT home_area_cd, rpt_mth, {sql.AMOUNT_AGGREGATES}
    FROM equip_txn LEFT JOIN ({DEDUPE_ACCOUNTS_SQL}) USING (cust_id, acct_num) GROUP BY ALL
)
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test extracts for a final fit on all labelled data."""
    return summarize_tables(
        spark, data_dir, ["model_train", "model_test"], lambda df: df
    )


UNION_ALL_SQL = """
SELECT 'model_train' AS table_name, * FROM model_train
UNION ALL SELECT 'model_test', * FROM model_test
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates caused by repeated loads from the published scores."""
    return read_source_table(spark, data_dir, "score_history").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM score_history"


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots by customer and month, keeping the row used to build features."""
    snapshots = features.snapshot_figures(
        read_source_table(spark, data_dir, "cust_snapshot")
    )
    return dedupe.deduplicate_by_key(snapshots, ["cust_id", "rpt_mth"])


ONE_PER_KEY_SQL = f"""
SELECT cust_id, rpt_mth, lines AS total_lines_on_acct, loans AS acct_active_loan_cnt,
       tenure AS acct_tenure_mths
FROM {sql.SNAPSHOTS}
"""


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible bootstrap sample of the test extract for estimating metric variance."""
    return sampling.sample_with_replacement(
        read_source_table(spark, data_dir, "model_test"), ACCOUNT_KEYS, 1.0
    )


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample positives in the training extract to match the boosted model's sample weights."""
    return sampling.oversample(
        read_source_table(spark, data_dir, "model_train"), ACCOUNT_KEYS, LABEL_COLUMN
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training accounts to five equal-sized random folds, without stratification."""
    return sampling.with_folds(
        read_source_table(spark, data_dir, "model_train").select(*ACCOUNT_KEYS),
        ACCOUNT_KEYS,
    )
