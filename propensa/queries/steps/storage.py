"""Queries that read and write files and tables, or run Spark SQL against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.functions.months import month_end, shift_month
from propensa.plans import cohorts
from propensa.queries import sql_parts as sql
from propensa.queries.cohorts import labelled_cohort
from propensa.queries.inputs import BASE_MODEL_ID, RUN_DATE, run_in_scratch_database
from propensa.sources import catalog, files, schemas
from propensa.sources.catalog import Table
from propensa.sources.scratch import scratch_folder
from propensa.sources.warehouse import read_source_table

# Summarize one scoring run by decile, parameterized by score table, date column, month and model.
RUN_BY_DECILE = """
SELECT score_decile, count(*) AS n_rows, count_if(high_score_ind = 'Y') AS n_flagged
FROM IDENTIFIER(:scores)
WHERE IDENTIFIER(:date_column) = :month_end AND score_model_id = :model_id
GROUP BY score_decile
"""


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training extract with the same schema validation that the jobs use."""
    return read_source_table(spark, data_dir, "model_train")


SCAN_PARQUET_SQL = "SELECT * FROM model_train"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read account records from a catalog database whose name is only known at runtime."""

    def read_accounts(database: str) -> DataFrame:
        return catalog.read_table(
            spark, Table(database, "cust_account"), schemas.ACCOUNTS
        )

    return run_in_scratch_database(spark, data_dir, ["cust_account"], read_accounts)


SCAN_TABLE_SQL = "SELECT * FROM cust_account"


def temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily upgrades and same-day buyers by querying the ``labelled_cohort`` temp view."""
    labelled_cohort(spark, data_dir).createOrReplaceTempView("labelled_cohort")
    return spark.sql(
        "SELECT pymnt_dt, count(*) AS upgrades, count(acc_flag) AS buyers "
        "FROM labelled_cohort GROUP BY pymnt_dt"
    )


TEMP_VIEW_SQL = f"""
SELECT pymnt_dt, count(*) AS upgrades, count(acc_flag) AS buyers
FROM {sql.COHORTS} WHERE rpt_mth = '2021-05-01' GROUP BY ALL
"""


def parameterized_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the base model's scores for the run month by decile.

    Identifiers and values are bound as parameters, never interpolated into the SQL string.
    """
    params = {
        "month_end": month_end(RUN_DATE),
        "model_id": BASE_MODEL_ID,
        "date_column": "rpt_mth",
    }

    def run_query(database: str) -> DataFrame:
        return spark.sql(
            RUN_BY_DECILE, {"scores": str(Table(database, "score_history")), **params}
        )

    return run_in_scratch_database(spark, data_dir, ["score_history"], run_query)


PARAMETERIZED_QUERY_SQL = """
SELECT score_decile, count(*) AS n_rows, count(*) FILTER (high_score_ind = 'Y') AS n_flagged
FROM score_history WHERE rpt_mth = '2021-05-31' AND score_model_id = 'acc_base_v1' GROUP BY ALL
"""


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all monthly buyers to a new, compacted Parquet directory and read them back."""
    buyers = cohorts.monthly_buyers(read_source_table(spark, data_dir, "equip_txn"))
    return files.write_parquet(buyers, scratch_folder(spark, "buyers"))


WRITE_PARQUET_SQL = f"SELECT * FROM {sql.BUYERS}"


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the population table for two monthly runs. The second fully overwrites the first."""
    accounts = read_source_table(spark, data_dir, "cust_account")

    def write_and_overwrite(database: str) -> DataFrame:
        table = Table(database, "population")
        previous_month = shift_month(RUN_DATE, -1)
        catalog.replace_table(
            cohorts.scoring_population(accounts, previous_month), table
        )
        return catalog.replace_table(
            cohorts.scoring_population(accounts, RUN_DATE), table
        )

    return run_in_scratch_database(spark, data_dir, [], write_and_overwrite)


REPLACE_TABLE_SQL = f"SELECT * FROM {sql.POPULATION}"
