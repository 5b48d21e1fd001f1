"""Labelled training data jobs: monthly builds, backfills and reruns for late-arriving data."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.months import month_of, require_month_start, shift_month
from propensa.plans import cohorts, features
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN, Campaign
from propensa.reporting import JobResult, Reports
from propensa.sources import files, schemas
from propensa.sources.catalog import Table, read_table, replace_table
from propensa.sources.scratch import materialize
from propensa.sources.warehouse import Warehouse

COHORT_COLUMNS = (*ACCOUNT_KEYS, "pymnt_dt", LABEL_COLUMN)

# File in each backfilled partition that holds a checksum of its source rows.
INPUT_FILE = "_INPUT"


def build_training_set(
    warehouse: Warehouse,
    run_date: date,
    output: str,
    overwrite: bool = False,
    campaign: Campaign = Campaign(),
) -> JobResult:
    """Write one month's training set as Parquet. By default, fail if ``output`` already exists."""
    require_month_start(run_date)
    if not overwrite and files.exists(warehouse.accounts.sparkSession, output):
        raise FileExistsError(f"The training set {output} already exists.")
    mode = "overwrite" if overwrite else "errorifexists"
    written_df = files.write_parquet(
        features.training_set(warehouse, run_date, campaign), output, mode
    )

    n_accounts, n_rows = written_df.agg(
        F.count_distinct(*ACCOUNT_KEYS), F.count("*")
    ).first()
    reports = Reports()
    reports.add(
        "training set",
        accounts=n_accounts,
        rows=n_rows,
        columns=len(written_df.columns),
    )
    return JobResult(written_df, reports)


def backfill_training_sets(warehouse: Warehouse, output: str) -> JobResult:
    """Write each month's training set to ``<output>/run_date=<month>``.

    Complete partitions whose input is unchanged are skipped. All others are rebuilt, so the result
    matches a full refresh even after late-arriving data or an interrupted run.
    """
    spark = warehouse.accounts.sparkSession

    def get_partition_path(month: date) -> str:
        return f"{output}/run_date={month}"

    def list_stored_months() -> list[date]:
        return [
            *map(date.fromisoformat, files.partition_values(spark, output, "run_date"))
        ]

    checksums = _SourceChecksums(warehouse)
    previous_files = {
        month: files.entries(spark, get_partition_path(month))
        for month in list_stored_months()
    }
    up_to_date_months = [
        month
        for month, file_names in previous_files.items()
        if files.SUCCESS_MARKER in file_names
        and files.read_text(spark, f"{get_partition_path(month)}/{INPUT_FILE}")
        == checksums.behind(month)
    ]
    training_df = features.training_sets(
        warehouse, ~F.col("rpt_mth").isin(up_to_date_months)
    )
    writer = files.rebalance_for_write(training_df, ["run_date"]).write.partitionBy(
        "run_date"
    )
    with files.full_sized_files(spark):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            output
        )

    built_months = [
        month for month in list_stored_months() if month not in up_to_date_months
    ]
    for month in built_months:
        no_rows_written = files.entries(
            spark, get_partition_path(month)
        ) == previous_files.get(month)
        if no_rows_written:
            files.write_parquet(
                training_df.drop("run_date").limit(0),
                get_partition_path(month),
                "overwrite",
            )
        files.write_text(
            spark, f"{get_partition_path(month)}/{INPUT_FILE}", checksums.behind(month)
        )
        files.mark_complete(spark, get_partition_path(month))
    reports = Reports()
    reports.add(
        "backfill", months_built=len(built_months), months_kept=len(up_to_date_months)
    )
    written_df = spark.read.schema(training_df.schema).parquet(output)
    return JobResult(written_df.select(*training_df.columns), reports)


def store_cohort(
    transactions: DataFrame, accounts: DataFrame, run_date: date, output: Table
) -> JobResult:
    """Overwrite ``output`` with the month's labelled cohort."""
    cohort_df = cohorts.labelled_cohort(transactions, accounts, run_date)
    return JobResult(replace_table(cohort_df.select(*COHORT_COLUMNS), output))


def rerun_cohort(
    transactions: DataFrame, accounts: DataFrame, run_date: date, output: Table
) -> JobResult:
    """Rebuild and overwrite an existing cohort to include late-arriving transactions.

    The returned rows include a ``change_kind`` column: 'added', 'changed' or 'same'.
    """
    outcome = F.struct("pymnt_dt", LABEL_COLUMN)
    previous_df = read_table(accounts.sparkSession, output).select(
        *ACCOUNT_KEYS, outcome.alias("earlier")
    )
    change_kind = (
        F.when(F.isnull("earlier"), "added")
        .when(F.col("earlier") == outcome, "same")
        .otherwise("changed")
    )
    cohort_df = cohorts.labelled_cohort(transactions, accounts, run_date)
    joined_df = cohort_df.join(previous_df, list(ACCOUNT_KEYS), "left")
    # Materialize the diff first, because it reads the table that is about to be overwritten.
    diff_df = materialize(
        joined_df.select(*COHORT_COLUMNS, change_kind.alias("change_kind"))
    )
    replace_table(diff_df.drop("change_kind"), output)

    reports = Reports()
    reports.add_summary("changes", diff_df.groupBy("change_kind").count())
    return JobResult(diff_df, reports)


class _SourceChecksums:
    """Monthly sums of row hashes. Each source is scanned once, and only the sums are shuffled."""

    def __init__(self, warehouse: Warehouse):
        transactions_df = warehouse.transactions.select(*schemas.TRANSACTIONS.names)
        self.transactions = self._by_month(
            transactions_df.drop("item_desc", "load_ts"), F.col("rpt_mth")
        )
        self.snapshots = self._by_month(warehouse.snapshots, F.col("rpt_mth"))
        end_date = F.coalesce("acct_term_dt", F.lit(date.max))
        accounts_df = warehouse.accounts.select(*ACCOUNT_KEYS, "acct_term_dt")
        self.accounts = self._by_month(accounts_df, end_date)

    def behind(self, run_date: date) -> str:
        """Return a digest of all source rows that can affect the run date's training set."""
        input_checksums = (
            sum(
                checksum
                for month, checksum in self.transactions.items()
                if month <= run_date
            ),
            self.snapshots.get(shift_month(run_date, -1)),
            sum(
                checksum
                for month, checksum in self.accounts.items()
                if month >= run_date
            ),
        )
        return hashlib.sha256(repr(input_checksums).encode()).hexdigest()

    @staticmethod
    def _by_month(df: DataFrame, date_col: Column) -> dict[date, int]:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        checksums_df = df.groupBy(month_of(date_col)).agg(
            F.sum(row_hash.cast("decimal(28,0)"))
        )
        return {
            month: int(checksum) for month, checksum in checksums_df.collect() if month
        }
