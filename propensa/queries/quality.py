"""Data quality checks and cleaning queries for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.jobs import upkeep
from propensa.operators.dedupe import latest_per_key, deduplicate_by_key
from propensa.plans import quality
from propensa.plans.rules import ACCOUNT_KEYS
from propensa.queries import sql_parts as sql
from propensa.queries.inputs import RUN_DATE, run_in_scratch_database, summarize_tables
from propensa.sources.catalog import Table
from propensa.sources.scratch import scratch_folder
from propensa.sources.warehouse import Warehouse, read_source_table


def latest_txn_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest sale or return, with all values taken from the same row."""
    transactions = read_source_table(spark, data_dir, "equip_txn").drop("load_ts")
    return latest_per_key(transactions, ACCOUNT_KEYS, "pymnt_dt")


LATEST_TXN_PER_ACCOUNT_SQL = """
SELECT DISTINCT ON (cust_id, acct_num) * EXCLUDE (load_ts)
FROM equip_txn ORDER BY ALL DESC NULLS LAST
"""


def dedupe_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts by key, breaking ties on column values so the result is deterministic."""
    return deduplicate_by_key(
        read_source_table(spark, data_dir, "cust_account"), ACCOUNT_KEYS
    )


DEDUPE_ACCOUNTS_SQL = """
SELECT DISTINCT ON (cust_id, acct_num) * FROM cust_account ORDER BY ALL DESC NULLS LAST
"""


def compact_orc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the transactions as an ORC table, and return monthly control totals read from it."""

    def run_archive_job(database: str) -> DataFrame:
        archive = Table(database, "transaction_archive")
        return upkeep.archive_transactions(
            read_source_table(spark, data_dir, "equip_txn"), archive
        ).data

    return run_in_scratch_database(spark, data_dir, [], run_archive_job)


COMPACT_ORC_TABLE_SQL = f"""
SELECT rpt_mth, n_rows, n_accounts, revenue, units, null_dates, desc_chars
FROM (
    SELECT rpt_mth, count(DISTINCT [cust_id, acct_num]) AS n_accounts, {sql.AMOUNT_AGGREGATES},
           count(*) - count(pymnt_dt) AS null_dates,
           sum(length(coalesce(item_desc, '')))::BIGINT AS desc_chars
    FROM equip_txn GROUP BY rpt_mth
)
"""


def txn_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid transactions and return row counts and revenue by month and status."""
    transactions = read_source_table(spark, data_dir, "equip_txn")
    accounts = read_source_table(spark, data_dir, "cust_account")
    quarantine_dir = scratch_folder(spark, "quarantine")
    return upkeep.screen_transactions(transactions, accounts, quarantine_dir).data


TXN_VALIDATION_SQL = f"""
SELECT rpt_mth, status, count(*) AS n_rows,
       sum(coalesce(item_price_amt, 0))::DECIMAL(28, 2) AS revenue
FROM (
    SELECT *, CASE
        WHEN pymnt_dt IS NULL THEN 'no_date'
        WHEN NOT ({sql.BOOKED_IN_PAYMENT_MONTH}) THEN 'other_month'
        WHEN [cust_id, acct_num] NOT IN (SELECT [cust_id, acct_num] FROM cust_account)
            THEN 'unknown_account'
        WHEN item_price_amt IS NULL OR net_sales IS NULL THEN 'no_amount'
        WHEN eqp_class_desc IS NULL THEN 'no_class'
        WHEN trim(lower(eqp_class_desc), ' ') = 'accessories' AND eqp_class_desc <> 'Accessories'
            THEN 'class_spelling'
        ELSE 'ok' END AS status
    FROM equip_txn
) GROUP BY ALL
"""


def count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers, accounts and concatenated account keys in three source tables."""
    table_names = ["equip_txn", "cust_account", "score_history"]
    return summarize_tables(spark, data_dir, table_names, quality.entity_counts)


COUNT_ENTITIES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT cust_id) AS n_customers,
           count(DISTINCT [cust_id, acct_num]) AS n_accounts,
           count(DISTINCT concat(cust_id, acct_num)) AS n_concatenated
    FROM {table}""" for table in ("equip_txn", "cust_account", "score_history"))


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate snapshot keys that would cause join fan-out, and flag conflicting values."""
    return quality.find_duplicate_snapshots(
        read_source_table(spark, data_dir, "cust_snapshot")
    )


DUPLICATE_KEY_CHECK_SQL = """
SELECT cust_id, rpt_mth, count(*) AS n_rows,
       count(DISTINCT [coalesce(total_lines_on_acct, 0), coalesce(acct_active_loan_cnt, 0),
                       coalesce(acct_tenure_mnths, 0)]) AS n_versions,
       n_versions > 1 AS conflicting
FROM cust_snapshot WHERE base_mth IS NOT NULL
GROUP BY cust_id, rpt_mth HAVING count(*) > 1
"""


def population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts remaining after each population filter, then those with feature data."""
    return quality.population_funnel(Warehouse.in_folder(spark, data_dir), RUN_DATE)


POPULATION_FUNNEL_SQL = f"""
WITH active AS (SELECT * FROM cust_account WHERE acct_status_ind = 'A'),
opened AS (SELECT * FROM active WHERE acct_estb_dt < '2021-05-01'),
unclosed AS (SELECT * FROM opened WHERE acct_term_dt IS NULL OR acct_term_dt > '2021-04-30')
SELECT 1 AS step, count(DISTINCT [cust_id, acct_num]) AS n_accounts FROM cust_account
UNION ALL SELECT 2, count(DISTINCT [cust_id, acct_num]) FROM active
UNION ALL SELECT 3, count(DISTINCT [cust_id, acct_num]) FROM opened
UNION ALL SELECT 4, count(DISTINCT [cust_id, acct_num]) FROM unclosed
UNION ALL SELECT 5, count(DISTINCT [cust_id, acct_num]) FROM {sql.POPULATION}
UNION ALL SELECT 6, count(DISTINCT [cust_id, acct_num])
    FROM {sql.POPULATION} JOIN {sql.SNAPSHOTS} USING (cust_id) WHERE rpt_mth = '2021-04-01'
UNION ALL SELECT 7, count(DISTINCT [cust_id, acct_num])
    FROM {sql.POPULATION} JOIN {sql.CHANNEL_TOTALS} USING (cust_id, acct_num) WHERE units > 0
"""


def score_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each published scoring run to check that it is valid for campaign use."""
    return quality.score_audit(read_source_table(spark, data_dir, "score_history"))


SCORE_TABLE_AUDIT_SQL = """
SELECT score_model_id, rpt_mth, count(*) AS n_rows,
       count(DISTINCT [cust_id, acct_num]) AS n_accounts,
       count(*) FILTER (bad) AS bad_scores,
       count(*) FILTER (NOT bad AND score_value IS DISTINCT FROM (p > 0.5)::INT) AS wrong_class,
       count(*) FILTER (high_score_ind IS DISTINCT FROM if(score_centile > 75, 'Y', 'N'))
           AS wrong_flag,
       count(DISTINCT score_centile) AS n_centiles
FROM (
    SELECT *, orig_score_value AS p, p IS NULL OR isnan(p) OR p < 0 OR p > 1 AS bad
    FROM score_history
) GROUP BY ALL
"""


def visit_price_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each visit's price as a number and quarantine unparseable values."""
    visits = read_source_table(spark, data_dir, "visits")
    return upkeep.screen_prices(visits, scratch_folder(spark, "quarantine")).data


VISIT_PRICE_VALIDATION_SQL = f"""
SELECT visit_id, {sql.PRICE} AS price,
       CASE WHEN price IS NOT NULL THEN 'ok'
            WHEN trim(coalesce(item_price_amt, ''), ' ') = '' THEN 'missing'
            ELSE 'bad' END AS status
FROM visits
"""
