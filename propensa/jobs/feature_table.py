"""Jobs that build and backfill the feature table used for scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.months import month_end, require_month_start, run_dates
from propensa.operators.dedupe import require_unique
from propensa.operators.joins import join_feature_sets
from propensa.plans import cohorts, features
from propensa.plans.rules import ACCOUNT_KEYS, Campaign
from propensa.reporting import JobResult, Reports
from propensa.sources.catalog import ORC, Table, replace_partitions, replace_table
from propensa.sources.scratch import materialize
from propensa.sources.warehouse import Warehouse


def build_feature_table(
    spark: SparkSession,
    source_database: str,
    output: Table,
    run_date: date,
    model_id: str,
    campaign: Campaign = Campaign(),
) -> JobResult:
    """Overwrite ``output`` with one feature row per account in the scoring population.

    Staging tables are kept in the same database for inspection: ``<model_id>_population``,
    ``_snapshot``, ``_lookback`` and ``_combined``. Every run overwrites all five tables, so the
    job is idempotent even after a partial run. Key uniqueness is validated before ``output`` is
    published.
    """
    require_month_start(run_date)
    warehouse = Warehouse.in_database(spark, source_database)

    def write_staging(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, Table(output.database, f"{model_id}_{name}"), ORC)

    eligible_df = cohorts.scoring_population(warehouse.accounts, run_date, campaign)
    population_df = write_staging("population", eligible_df)
    keys_df = population_df.select(*ACCOUNT_KEYS).distinct()
    snapshot_df = write_staging(
        "snapshot", features.snapshot_features(keys_df, warehouse.snapshots, run_date)
    )
    lookback_df = write_staging(
        "lookback",
        features.lookback_features(keys_df, warehouse.transactions, run_date),
    )
    combined_df = write_staging(
        "combined",
        join_feature_sets(population_df, [snapshot_df, lookback_df], ACCOUNT_KEYS),
    )
    reports = Reports()

    def validate_unique_keys(df: DataFrame) -> None:
        reports.add("feature table", accounts=require_unique(df, ACCOUNT_KEYS))

    output_df = features.stamp_for_scoring(combined_df, run_date, model_id)
    return JobResult(
        replace_table(output_df, output, ORC, validate_unique_keys), reports
    )


def backfill_feature_table(
    warehouse: Warehouse, first: date, last: date, output: Table
) -> JobResult:
    """Backfill point-in-time features for each run date from ``first`` to ``last``.

    The table is partitioned by ``rpt_mth``; partitions outside the range are left unchanged.
    """
    months = run_dates(first, last)
    population_df = materialize(
        cohorts.scoring_accounts_by_month(warehouse.accounts, months)
    )
    populated_months = {
        month for (month,) in population_df.select("run_date").distinct().collect()
    }
    empty_partitions = [
        month_end(month) for month in months if month not in populated_months
    ]
    features_df = features.account_features_by_month(
        population_df, warehouse, first, last
    ).select(F.last_day("run_date").alias("rpt_mth"), *ACCOUNT_KEYS, *features.FEATURES)
    return JobResult(
        replace_partitions(features_df, output, "rpt_mth", ORC, empty_partitions)
    )
