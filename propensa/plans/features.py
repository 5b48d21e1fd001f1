"""Point-in-time account features, shared by training and scoring.

To prevent leakage, features exclude anything paid or booked on or after the run date. Transactions
are always aggregated before joins, so high-volume accounts do not cause join skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.months import (
    in_lookback,
    is_report_month,
    month_end,
    month_of,
    shift_month,
)
from propensa.functions.numbers import sum_money, sum_or_zero
from propensa.operators.dedupe import deduplicate_by_key
from propensa.operators.joins import (
    join_feature_sets,
    join_lookup,
    fill_nulls_with_zero,
)
from propensa.plans import cohorts, rules
from propensa.plans.rules import (
    ACCOUNT_KEYS,
    CHANNEL_COLUMN,
    LABEL_COLUMN,
    LOOKBACK_MONTHS,
    Campaign,
)
from propensa.sources.scratch import materialize
from propensa.sources.warehouse import Warehouse

# Maps each snapshot feature to its source column in the snapshot table.
SNAPSHOT_FEATURES = {
    "total_lines_on_acct": "total_lines_on_acct",
    "acct_active_loan_cnt": "acct_active_loan_cnt",
    "acct_tenure_mths": "acct_tenure_mnths",
}

# Maps each lookback feature to its source column in the channel totals.
LOOKBACK_FEATURES = {
    "rev_last_2yr_purchase": "revenue",
    "tot_accssry_purchase": "units",
}

FEATURES = (*SNAPSHOT_FEATURES, *LOOKBACK_FEATURES)
ACCOUNT_CHANNEL = (*ACCOUNT_KEYS, CHANNEL_COLUMN)
ACCOUNT_CHANNEL_MONTH = (*ACCOUNT_CHANNEL, "pay_mth", "rpt_mth")


def snapshot_figures(snapshots: DataFrame) -> DataFrame:
    """Select the feature columns from valid snapshot rows, replacing nulls with 0."""
    feature_cols = (
        F.zeroifnull(source_col).alias(name)
        for name, source_col in SNAPSHOT_FEATURES.items()
    )
    return snapshots.where(rules.is_valid_snapshot()).select(
        "cust_id", "rpt_mth", *feature_cols
    )


def snapshot_features(
    base: DataFrame,
    snapshots: DataFrame,
    run_date: date,
    lag_months: int = 1,
    how: str = "inner",
) -> DataFrame:
    """Add the customer's lines, loans and tenure as of ``lag_months`` before the run date.

    Snapshots are keyed by customer, so all of a customer's accounts share the same snapshot row.
    Unmatched accounts are dropped, or kept with nulls if ``how`` is 'left'.
    """
    month_df = snapshot_figures(
        snapshots.where(is_report_month("rpt_mth", run_date, -lag_months))
    )
    deduplicated_df = deduplicate_by_key(month_df.drop("rpt_mth"), ["cust_id"])
    return join_lookup(base, deduplicated_df, ["cust_id"], how, costly=True)


def accessory_amounts(transactions: DataFrame) -> DataFrame:
    """Filter to accessory transactions and add the three measures used by ``sum_amounts``."""
    measures = {
        "n_rows": F.lit(1).cast("long"),
        "revenue": F.col("item_price_amt"),
        "units": F.col("net_sales"),
    }
    return transactions.where(rules.is_accessory()).withColumns(measures)


def sum_amounts(amounts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``n_rows``, ``revenue`` and ``units`` per key; the result can be re-aggregated."""
    return amounts_df.groupBy(*keys).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        sum_money("revenue").alias("revenue"),
        sum_or_zero("units").alias("units"),
    )


def channel_totals(
    transactions: DataFrame, run_date: date, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Sum accessory rows, revenue and net units per account and channel over the lookback."""
    lookback_df = transactions.where(_in_lookback_window(run_date, months))
    return sum_amounts(accessory_amounts(lookback_df), ACCOUNT_CHANNEL)


def monthly_channel_totals(transactions: DataFrame) -> DataFrame:
    """Return channel totals per payment and booking month, which roll up to any lookback."""
    amounts_df = accessory_amounts(transactions.where(F.col("pymnt_dt").isNotNull()))
    return sum_amounts(
        amounts_df.withColumn("pay_mth", month_of("pymnt_dt")), ACCOUNT_CHANNEL_MONTH
    )


def update_channel_totals(
    previous_df: DataFrame,
    transactions: DataFrame,
    run_date: date,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Incrementally update the previous month's channel totals to the run date.

    Only transactions that enter or leave the lookback window are read. This assumes that booked
    months are immutable once they have been aggregated.
    """
    previous_run_date = shift_month(run_date, -1)
    is_new = (F.col("pymnt_dt") >= previous_run_date) | (
        F.col("rpt_mth") >= previous_run_date
    )
    enters_window = _in_lookback_window(run_date, months) & is_new
    leaves_window = _in_lookback_window(previous_run_date, months) & (
        F.col("pymnt_dt") < shift_month(run_date, -months)
    )
    changes_df = accessory_amounts(
        transactions.where(enters_window | leaves_window)
    ).select(
        *ACCOUNT_CHANNEL,
        *(
            F.when(leaves_window, -F.col(name)).otherwise(F.col(name)).alias(name)
            for name in ("n_rows", "revenue", "units")
        ),
    )
    return sum_amounts(previous_df.unionByName(changes_df), ACCOUNT_CHANNEL).where(
        F.col("n_rows") > 0
    )


def best_channel(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return totals for the top channel by revenue, then units, among those with positive units."""
    top_channel = F.max(F.struct("revenue", "units"))
    return _aggregate_positive_channels(
        totals, keys, top_channel["revenue"], top_channel["units"]
    )


def all_channels(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum revenue and units across the channels with positive net units."""
    return _aggregate_positive_channels(
        totals, keys, sum_money("revenue"), sum_or_zero("units")
    )


def lookback_features(
    base: DataFrame,
    transactions: DataFrame,
    run_date: date,
    months: int = LOOKBACK_MONTHS,
    channels: Literal["one", "all"] = "one",
) -> DataFrame:
    """Add accessory revenue, net units and ``n_channels`` over the lookback, defaulting to 0."""
    aggregate_fn = {"one": best_channel, "all": all_channels}[channels]
    spending_df = aggregate_fn(
        channel_totals(transactions, run_date, months), ACCOUNT_KEYS
    )
    return join_feature_sets(base, [_rename_to_features(spending_df)], ACCOUNT_KEYS)


def lookback_windows(
    transactions: DataFrame, run_date: date, lengths: Sequence[int] = (3, 6, 12, 24)
) -> DataFrame:
    """Return all-channel totals per account and lookback length (``months``) in a single pass."""
    lengths = sorted(set(lengths))
    shortest_window = F.coalesce(
        *(F.when(_in_lookback_window(run_date, months), months) for months in lengths)
    )
    lookback_df = accessory_amounts(
        transactions.where(_in_lookback_window(run_date, lengths[-1]))
    )
    subtotals_df = sum_amounts(
        lookback_df.withColumn("shortest", shortest_window),
        [*ACCOUNT_CHANNEL, "shortest"],
    )
    windows_df = (
        subtotals_df.repartition(*ACCOUNT_KEYS)
        .withColumn("months", F.explode(F.lit(lengths)))
        .where(F.col("months") >= F.col("shortest"))
    )
    return all_channels(
        sum_amounts(windows_df, [*ACCOUNT_CHANNEL, "months"]), [*ACCOUNT_KEYS, "months"]
    )


def recency_frequency(
    transactions: DataFrame, run_date: date, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute each account's recency in days for three transaction types, and recent counts."""
    is_accessory = rules.is_accessory()
    is_online = rules.is_online()
    is_recent = F.col("pymnt_dt") >= shift_month(run_date, -months)

    def days_since(condition: Column) -> Column:
        return F.datediff(F.lit(run_date), F.max(F.when(condition, F.col("pymnt_dt"))))

    history_df = transactions.where(
        (F.col("pymnt_dt") < run_date) & (F.col("rpt_mth") < run_date)
    )
    return history_df.groupBy(*ACCOUNT_KEYS).agg(
        days_since(is_accessory).alias("days_since_accessory"),
        days_since(is_accessory & is_online).alias("days_since_online_accessory"),
        days_since(is_recent & is_online).alias("days_since_recent_online"),
        F.count_if(is_recent & is_accessory).alias("recent_accessory_rows"),
        F.count_if(is_recent & is_accessory & rules.is_upgrade()).alias(
            "recent_upgrade_accessory_rows"
        ),
    )


def account_features(
    base: DataFrame, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Add the five model features to a table of accounts; missing features default to 0."""
    joined_df = snapshot_features(base, warehouse.snapshots, run_date, how="left")
    filled_df = fill_nulls_with_zero(joined_df, list(SNAPSHOT_FEATURES))
    return lookback_features(filled_df, warehouse.transactions, run_date).drop(
        "n_channels"
    )


def account_features_by_month(
    base: DataFrame, warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Add ``account_features`` as of each row's ``run_date``, from ``start_date`` to ``end_date``.

    Each source is scanned once for all months; ``base`` is scanned several times. An account's
    monthly totals are joined to its run dates, so the number of months bounds the join fan-out.
    """
    keys = ["run_date", *ACCOUNT_KEYS]
    run_date = F.col("run_date")

    in_date_range = F.col("rpt_mth").between(
        shift_month(start_date, -1), shift_month(end_date, -1)
    )
    snapshot_df = snapshot_figures(warehouse.snapshots.where(in_date_range))
    snapshot_df = snapshot_df.withColumn("run_date", F.add_months("rpt_mth", 1)).drop(
        "rpt_mth"
    )
    snapshot_keys = ["run_date", "cust_id"]
    joined_df = join_lookup(
        base, deduplicate_by_key(snapshot_df, snapshot_keys), snapshot_keys
    )

    in_date_range = (F.col("pymnt_dt") >= shift_month(start_date, -LOOKBACK_MONTHS)) & (
        F.col("rpt_mth") < end_date
    )
    monthly_totals_df = monthly_channel_totals(
        warehouse.transactions.where(in_date_range)
    )
    lookback_df = monthly_totals_df.join(base.select(*keys), list(ACCOUNT_KEYS)).where(
        (F.col("pay_mth") >= F.add_months(run_date, -LOOKBACK_MONTHS))
        & (F.col("pay_mth") < run_date)
        & (F.col("rpt_mth") < run_date)
    )
    spending_df = _rename_to_features(
        best_channel(sum_amounts(lookback_df, [*keys, CHANNEL_COLUMN]), keys)
    )
    filled_df = fill_nulls_with_zero(joined_df, list(SNAPSHOT_FEATURES))
    return join_feature_sets(filled_df, [spending_df], keys).drop("n_channels")


def training_set(
    warehouse: Warehouse, run_date: date, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return one month's cohort with its training label and the five features."""
    cohort_df = cohorts.labelled_cohort(
        warehouse.transactions, warehouse.accounts, run_date, campaign
    )
    return account_features(
        cohort_df.select(*ACCOUNT_KEYS, LABEL_COLUMN), warehouse, run_date
    )


def training_sets(
    warehouse: Warehouse, month_filter: Column | None = None
) -> DataFrame:
    """Build the training set per ``run_date``, with an optional ``month_filter`` on ``rpt_mth``."""
    transactions = (
        warehouse.transactions
        if month_filter is None
        else warehouse.transactions.where(month_filter)
    )
    cohort_df = cohorts.label_activity(
        cohorts.aggregate_account_activity(transactions), warehouse.accounts
    )
    base = materialize(
        cohort_df.select(
            F.col("rpt_mth").alias("run_date"), *ACCOUNT_KEYS, LABEL_COLUMN
        )
    )
    # An empty cohort has no date range; any placeholder month gives the same empty result.
    date_range = base.agg(F.min("run_date"), F.max("run_date")).first()
    start_date, end_date = (month or date(2000, 1, 1) for month in date_range)
    return account_features_by_month(base, warehouse, start_date, end_date)


def scoring_features(
    warehouse: Warehouse, run_date: date, model_id: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Build the month's features for the scoring population without persisting any stage."""
    population_df = cohorts.scoring_population(warehouse.accounts, run_date, campaign)
    return stamp_for_scoring(
        account_features(population_df, warehouse, run_date), run_date, model_id
    )


def run_metadata_columns(run_date: date, model_id: str) -> list[Column]:
    """Return the columns that identify a scoring run: model ID, score type and month-end date."""
    return [
        F.lit(model_id).alias("score_model_id"),
        F.lit(rules.PROPENSITY_SCORE).alias("score_type"),
        F.lit(month_end(run_date)).alias("rpt_mth"),
    ]


def stamp_for_scoring(
    features_df: DataFrame, run_date: date, model_id: str
) -> DataFrame:
    """Deduplicate by account and add the run metadata columns."""
    deduplicated_df = deduplicate_by_key(
        features_df, ACCOUNT_KEYS, prefer=["sor_id", "area_cd"]
    )
    return deduplicated_df.select(
        *ACCOUNT_KEYS,
        *FEATURES,
        *run_metadata_columns(run_date, model_id),
        "sor_id",
        "area_cd",
    )


def _in_lookback_window(run_date: date, months: int) -> Column:
    return in_lookback("pymnt_dt", "rpt_mth", run_date, months)


def _aggregate_positive_channels(
    totals: DataFrame, keys: Sequence[str], revenue: Column, units: Column
) -> DataFrame:
    return (
        totals.where(F.col("units") > 0)
        .groupBy(*keys)
        .agg(
            revenue.alias("revenue"),
            units.alias("units"),
            F.count("*").alias("n_channels"),
        )
    )


def _rename_to_features(spending_df: DataFrame) -> DataFrame:
    return spending_df.withColumnsRenamed(
        {old: new for new, old in LOOKBACK_FEATURES.items()}
    )
