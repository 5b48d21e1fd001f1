"""Queries that apply each filter rule in isolation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions import months
from propensa.plans import features, rules
from propensa.queries import sql_parts as sql
from propensa.queries.inputs import RUN_DATE
from propensa.sources.warehouse import read_source_table

_TRANSACTIONS_WHERE = "SELECT * FROM equip_txn WHERE"


def _filter_transactions(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    return read_source_table(spark, data_dir, "equip_txn").where(condition)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that qualify as purchases. Class and channel codes must match exactly."""
    return _filter_transactions(spark, data_dir, rules.is_purchase())


FILTER_EQUALS_SQL = f"{_TRANSACTIONS_WHERE} {sql.PURCHASE_FILTER}"


def filter_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accessory transactions using the same case-insensitive match as the features."""
    return _filter_transactions(spark, data_dir, rules.is_accessory())


FILTER_IGNORE_CASE_SQL = f"{_TRANSACTIONS_WHERE} eqp_class_desc ILIKE 'accessories'"


def filter_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions paid in the run month, regardless of reporting month."""
    return _filter_transactions(spark, data_dir, months.in_month("pymnt_dt", RUN_DATE))


FILTER_MONTH_WINDOW_SQL = (
    f"{_TRANSACTIONS_WHERE} pymnt_dt BETWEEN '2021-05-01' AND '2021-05-31'"
)


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions in the two-year lookback window that were booked before the run date."""
    is_in_lookback = months.in_lookback(
        "pymnt_dt", "rpt_mth", RUN_DATE, rules.LOOKBACK_MONTHS
    )
    return _filter_transactions(spark, data_dir, is_in_lookback)


FILTER_LOOKBACK_SQL = f"""
{_TRANSACTIONS_WHERE} pymnt_dt BETWEEN '2019-05-01' AND '2021-04-30' AND rpt_mth < '2021-05-01'
"""


def filter_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots for the month before the run date, including invalid ones."""
    snapshots = read_source_table(spark, data_dir, "cust_snapshot")
    return snapshots.where(months.is_report_month("rpt_mth", RUN_DATE, -1))


FILTER_REPORT_MONTH_SQL = "SELECT * FROM cust_snapshot WHERE rpt_mth = '2021-04-01'"


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account records that were not terminated before the run month."""
    accounts = read_source_table(spark, data_dir, "cust_account")
    return accounts.where(months.not_ended_before("acct_term_dt", RUN_DATE))


FILTER_ACTIVE_SQL = """
SELECT * FROM cust_account WHERE acct_term_dt IS NULL OR acct_term_dt > '2021-04-30'
"""


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that belong to their month's customer base (non-null ``base_mth``)."""
    return read_source_table(spark, data_dir, "cust_snapshot").where(
        rules.is_valid_snapshot()
    )


FILTER_NOT_NULL_SQL = "SELECT * FROM cust_snapshot WHERE base_mth IS NOT NULL"


def filter_after_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accessory totals by account and channel where units net of returns are positive."""
    totals = features.channel_totals(
        read_source_table(spark, data_dir, "equip_txn"), RUN_DATE
    )
    return totals.where(F.col("units") > 0)


FILTER_AFTER_AGGREGATE_SQL = f"SELECT * FROM {sql.CHANNEL_TOTALS} WHERE units > 0"
