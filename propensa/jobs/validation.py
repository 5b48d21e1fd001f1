"""Jobs that join published scores to the outcomes observed later and store the result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from propensa.functions.months import require_month_start
from propensa.plans import outcomes
from propensa.plans.rules import Campaign
from propensa.reporting import JobResult
from propensa.sources import schemas
from propensa.sources.catalog import (
    Table,
    read_table,
    replace_partitions,
    replace_table,
)


def attach_outcomes(
    spark: SparkSession,
    scores: Table,
    transactions: Table,
    output: Table,
    run_date: date,
    campaign: Campaign = Campaign(),
) -> JobResult:
    """Overwrite ``output`` with every score row plus a purchase flag for the run month."""
    require_month_start(run_date)
    transactions_df = read_table(
        spark, transactions, schemas.TRANSACTIONS, keep_others=True
    )
    flagged = outcomes.attach_outcomes(
        read_table(spark, scores), transactions_df, run_date, campaign
    )
    return JobResult(replace_table(flagged, output))


def validate_last_month(
    spark: SparkSession,
    scores: Table,
    transactions: Table,
    output: Table,
    run_date: date,
    model_id: str,
    date_column: str = "rpt_mth",
    campaign: Campaign = Campaign(),
) -> JobResult:
    """Overwrite ``output`` with one model's scores and outcomes for the month before the run date."""
    require_month_start(run_date)
    date_column_lower = date_column.lower()
    required_fields = [
        StructField(date_column_lower, DateType()),
        *(schemas.SCORES[c] for c in outcomes.VALIDATION_COLUMNS),
    ]
    validation_df = outcomes.validation_table(
        read_table(spark, scores, StructType(required_fields)),
        read_table(spark, transactions, schemas.TRANSACTIONS, keep_others=True),
        run_date,
        model_id,
        date_column_lower,
        campaign=campaign,
    )
    return JobResult(replace_table(validation_df, output))


def update_validation_history(
    scores: DataFrame, transactions: DataFrame, history: Table
) -> JobResult:
    """Validate the months present in ``scores`` and write them to the history table.

    An existing month's partition is overwritten entirely, so pass the scores of all models for
    that month. Other partitions are unchanged.
    """
    validation_df = outcomes.validation_rows(
        scores, outcomes.filter_to_scored_months(transactions, scores)
    )
    return JobResult(replace_partitions(validation_df, history, "validation_dt"))
