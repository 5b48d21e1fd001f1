"""Queries that demonstrate the date, string and numeric conversions used by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.months import month_of
from propensa.functions.numbers import MONEY_TYPE, percentage
from propensa.plans import features
from propensa.plans.monitoring import RUN_KEYS
from propensa.plans.rules import ACCOUNT_KEYS, CHANNEL_COLUMN, LOOKBACK_MONTHS
from propensa.queries import sql_parts as sql
from propensa.queries.steps.filters import filter_after_aggregate
from propensa.sources.warehouse import read_source_table


def _count_rows_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count("*").alias("n_rows"))


def fn_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by ISO date string for reconciliation with a source system's daily log."""
    day = F.date_format("pymnt_dt", "yyyy-MM-dd").alias("day")
    return _count_rows_by(read_source_table(spark, data_dir, "equip_txn"), day)


FN_DATE_FORMAT_SQL = """
SELECT strftime(pymnt_dt, '%Y-%m-%d') AS day, count(*) AS n_rows FROM equip_txn GROUP BY ALL
"""


def fn_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by payment and reporting month. Labels only use rows where the two match."""
    payment_month = month_of("pymnt_dt").alias("pay_mth")
    return _count_rows_by(
        read_source_table(spark, data_dir, "equip_txn"), payment_month, "rpt_mth"
    )


FN_MONTH_START_SQL = """
SELECT date_trunc('month', pymnt_dt)::DATE AS pay_mth, rpt_mth, count(*) AS n_rows
FROM equip_txn GROUP BY ALL
"""


def fn_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account records by their last eligible scoring run (null for open accounts)."""
    last_run = F.last_day("acct_term_dt").alias("last_run")
    return _count_rows_by(read_source_table(spark, data_dir, "cust_account"), last_run)


FN_LAST_DAY_SQL = """
SELECT last_day(acct_term_dt) AS last_run, count(*) AS n_rows FROM cust_account GROUP BY ALL
"""


def fn_add_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scoring runs with the snapshot month and lookback start to retain for a rerun."""
    run_date = month_of("rpt_mth")
    return _count_rows_by(
        read_source_table(spark, data_dir, "score_history"),
        *RUN_KEYS,
        F.add_months(run_date, -1).alias("snapshot_mth"),
        F.add_months(run_date, -LOOKBACK_MONTHS).alias("lookback_from"),
    )


FN_ADD_MONTHS_SQL = """
SELECT score_model_id, rpt_mth, (run_date - INTERVAL 1 MONTH)::DATE AS snapshot_mth,
       (run_date - INTERVAL 24 MONTH)::DATE AS lookback_from, count(*) AS n_rows
FROM (SELECT *, date_trunc('month', rpt_mth) AS run_date FROM score_history) GROUP BY ALL
"""


def fn_lower_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by raw and case-normalized equipment class and channel."""
    return _count_rows_by(
        read_source_table(spark, data_dir, "equip_txn"),
        "eqp_class_desc",
        CHANNEL_COLUMN,
        F.lower("eqp_class_desc").alias("folded_class"),
        F.upper(CHANNEL_COLUMN).alias("folded_channel"),
    )


FN_LOWER_UPPER_SQL = """
SELECT eqp_class_desc, sls_dist_chnl_type_cd, lower(eqp_class_desc) AS folded_class,
       upper(sls_dist_chnl_type_cd) AS folded_channel, count(*) AS n_rows
FROM equip_txn GROUP BY ALL
"""


def fn_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions caused by concatenating the account key columns without a separator."""
    accounts = (
        read_source_table(spark, data_dir, "cust_account")
        .select(*ACCOUNT_KEYS)
        .distinct()
    )
    concat_key = F.concat(*(F.col(key).cast("string") for key in ACCOUNT_KEYS)).alias(
        "glued_key"
    )
    return (
        accounts.groupBy(concat_key)
        .agg(F.count("*").alias("n_accounts"))
        .where("n_accounts > 1")
    )


FN_CONCAT_SQL = """
SELECT concat(cust_id, acct_num) AS glued_key, count(DISTINCT cust_id) AS n_accounts
FROM cust_account GROUP BY ALL HAVING n_accounts > 1
"""


def fn_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid snapshot rows with null feature values replaced by 0."""
    return features.snapshot_figures(
        read_source_table(spark, data_dir, "cust_snapshot")
    )


FN_COALESCE_SQL = """
SELECT cust_id, rpt_mth, ifnull(total_lines_on_acct, 0) AS total_lines_on_acct,
       ifnull(acct_active_loan_cnt, 0) AS acct_active_loan_cnt,
       ifnull(acct_tenure_mnths, 0) AS acct_tenure_mths
FROM cust_snapshot WHERE base_mth IS NOT NULL
"""


def fn_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accessory revenue per net unit by account and channel, rounded half up to the cent."""
    unit_price = (
        F.round(F.col("revenue") / F.col("units"), 2)
        .cast(MONEY_TYPE)
        .alias("unit_price")
    )
    return filter_after_aggregate(spark, data_dir).select(
        *ACCOUNT_KEYS, CHANNEL_COLUMN, unit_price
    )


FN_ROUND_SQL = f"""
SELECT cust_id, acct_num, sls_dist_chnl_type_cd,
       (sign(revenue) * (((200 * abs(revenue))::BIGINT + units) // (2 * units)) * 0.01)
           ::DECIMAL(28, 2) AS unit_price
FROM {sql.CHANNEL_TOTALS} WHERE units > 0
"""


def fn_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of returns per equipment class. Returns also count towards labels."""
    return_pct = percentage(F.count_if(F.col("net_sales") < 0), F.count("*")).alias(
        "return_pct"
    )
    return (
        read_source_table(spark, data_dir, "equip_txn")
        .groupBy("eqp_class_desc")
        .agg(return_pct)
    )


FN_ARITHMETIC_SQL = """
SELECT eqp_class_desc, avg(if(net_sales < 0, 100, 0)) AS return_pct FROM equip_txn GROUP BY ALL
"""


def fn_case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and returns per channel. A return often uses a different channel from its sale."""
    txn_type = F.when(F.col("net_sales") < 0, "return").otherwise("sale").alias("kind")
    return _count_rows_by(
        read_source_table(spark, data_dir, "equip_txn"), CHANNEL_COLUMN, txn_type
    )


FN_CASE_WHEN_SQL = """
SELECT sls_dist_chnl_type_cd, if(net_sales < 0, 'return', 'sale') AS kind, count(*) AS n_rows
FROM equip_txn GROUP BY ALL
"""


def fn_array_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows per candidate model by whether their class probabilities sum to 1."""
    abs_error = F.abs(F.get("probability", 0) + F.get("probability", 1) - 1)
    sums_to_one = F.coalesce(abs_error < 1e-6, F.lit(False)).alias("adds_up")
    return _count_rows_by(
        read_source_table(spark, data_dir, "holdout_scores"),
        "score_model_id",
        sums_to_one,
    )


FN_ARRAY_ELEMENT_SQL = """
SELECT score_model_id, (abs(probability[1] + probability[2] - 1) < 1e-6) IS TRUE AS adds_up,
       count(*) AS n_rows
FROM holdout_scores GROUP BY ALL
"""
