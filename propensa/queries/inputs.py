"""Shared run dates, model IDs and table helpers for the predefined queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators.joins import union_all
from propensa.sources.catalog import Table
from propensa.sources.paths import qualify_path
from propensa.sources.scratch import materialize, scratch_folder
from propensa.sources.warehouse import read_source_table

RUN_DATE = date(2021, 5, 1)
FIRST_RUN_DATE = date(2020, 12, 1)
MODEL_ID = "acc_next_v3"
BASE_MODEL_ID = "acc_base_v1"
TRIAL_MODEL_ID = "acc_trial_v2"


def register_external_tables(
    spark: SparkSession, database: str, data_dir: str, table_names: Sequence[str]
) -> None:
    """Register Parquet datasets as external tables. Dropping the database keeps their files."""
    for name in table_names:
        path = qualify_path(spark, f"{data_dir}/{name}.parquet")
        spark.catalog.createTable(str(Table(database, name)), path, "parquet")


def run_in_scratch_database(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    job: Callable[[str], DataFrame],
) -> DataFrame:
    """Run a job in a temporary database with the given tables and return its materialized result."""
    database = f"propensa_{uuid.uuid4().hex}"
    location = scratch_folder(spark, "database")
    spark.sql(f"CREATE DATABASE {database} LOCATION :location", {"location": location})
    try:
        register_external_tables(spark, database, data_dir, table_names)
        return materialize(job(database))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def summarize_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summarize`` to each table and union the results, with ``table_name`` as the first column."""
    return union_all(
        summarize(read_source_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )


def split_visits_at_run_date(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split visits into a training set (before the run date) and a scoring set (on or after it)."""
    visits = read_source_table(spark, data_dir, "visits")
    is_before_run_date = F.col("visit_ts") < RUN_DATE
    return visits.where(is_before_run_date), visits.where(~is_before_run_date)
