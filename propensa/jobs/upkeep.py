"""Maintenance jobs for the monthly run: input validation, archiving and incremental totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.functions.months import run_dates
from propensa.functions.numbers import number_status, parse_number
from propensa.plans import features, quality
from propensa.reporting import JobResult, Reports
from propensa.sources import files, schemas
from propensa.sources.catalog import ORC, Table, replace_table
from propensa.sources.conform import conform
from propensa.sources.scratch import materialize


def screen_transactions(
    transactions: DataFrame, accounts: DataFrame, quarantine: str
) -> JobResult:
    """Quarantine suspect transactions with their reason, and count all rows by month and status."""
    transactions = conform(transactions, schemas.TRANSACTIONS, "Transactions")
    accounts = conform(accounts, schemas.ACCOUNTS, "Accounts")
    checked = quality.with_transaction_status(transactions, accounts)
    quarantined = files.write_parquet(
        checked.where(F.col("status") != "ok"), quarantine
    )
    return JobResult(quality.status_summary(transactions, quarantined))


def screen_prices(
    visits: DataFrame, quarantine: str, strict: bool = False
) -> JobResult:
    """Parse each visit's price and write non-numeric prices to the quarantine folder.

    With ``strict``, any non-numeric price raises an error. The quarantined rows are written first.
    """
    raw_price = F.col("item_price_amt")
    checked = visits.select(
        "visit_id",
        raw_price,
        parse_number(raw_price).alias("price"),
        number_status(raw_price).alias("status"),
    )
    quarantined = files.write_parquet(
        checked.where(F.col("status") == "bad").drop("price"), quarantine
    )
    n_invalid = quarantined.count()
    if strict and n_invalid:
        raise ValueError(
            f"{n_invalid} visits have a price that is not a number; see {quarantine}."
        )
    reports = Reports()
    reports.add("prices", not_a_number=n_invalid)
    return JobResult(checked.drop("item_price_amt"), reports)


def archive_transactions(transactions: DataFrame, output: Table) -> JobResult:
    """Overwrite a compact ORC table with the transactions and return its control totals.

    The totals are computed from the written table and must match those of the source.
    """
    archived_totals = materialize(
        quality.control_totals(replace_table(transactions, output, ORC))
    )
    combined_totals = archived_totals.unionByName(quality.control_totals(transactions))
    if (
        not combined_totals.groupBy(*combined_totals.columns)
        .count()
        .where(F.col("count") != 2)
        .isEmpty()
    ):
        raise RuntimeError(
            f"The control totals of {output} differ from those of its source."
        )
    return JobResult(archived_totals)


def update_rolling_channel_totals(
    transactions: DataFrame, first: date, last: date, folder: str
) -> JobResult:
    """Write each run date's lookback totals to ``<folder>/run_date=<month>`` and return the latest.

    Only the first month is computed from the full lookback window. Later months are updated
    incrementally. The job resumes after the latest complete partition, so it is idempotent.
    """
    spark = transactions.sparkSession
    months = run_dates(first, last)
    completed = files.complete_partitions(spark, folder, "run_date")
    last_completed = max(
        (month for month in months if month.isoformat() in completed), default=None
    )
    state = (
        files.read_parquet(spark, f"{folder}/run_date={last_completed}")
        if last_completed
        else None
    )

    pending = [
        month for month in months if last_completed is None or month > last_completed
    ]
    for month in pending:
        if state is None:
            totals = features.channel_totals(transactions, month)
        else:
            totals = features.update_channel_totals(state, transactions, month)
        state = files.write_parquet(totals, f"{folder}/run_date={month}", "overwrite")

    reports = Reports()
    reports.add("rolled totals", resumed_from=last_completed, months_added=len(pending))
    return JobResult(state, reports)
