"""Training cohorts, purchase labels and scoring populations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.operators.dedupe import latest_per_key
from propensa.plans import rules
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN, Campaign

ACCOUNT_MONTH = ("rpt_mth", *ACCOUNT_KEYS)


def aggregate_account_activity(
    transactions: DataFrame, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return the latest ``upgrade_dt`` and ``purchase_dt`` per account and month with either event.

    The cohort and label share this aggregation, so transactions are scanned once and skewed
    accounts are reduced to one row per task before the shuffle. ``purchase_days`` is a bitmask of
    the days of the month with a purchase. ``campaign`` can override both event definitions.
    """
    is_upgrade = campaign.is_cohort()
    is_purchase = campaign.is_target()
    payment_date = F.col("pymnt_dt")
    return (
        transactions.where(
            rules.is_booked_in_payment_month() & (is_upgrade | is_purchase)
        )
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            F.max(F.when(is_upgrade, payment_date)).alias("upgrade_dt"),
            F.max(F.when(is_purchase, payment_date)).alias("purchase_dt"),
            F.bit_or(F.when(is_purchase, F.expr("1L << day(pymnt_dt)"))).alias(
                "purchase_days"
            ),
        )
    )


def open_until(accounts: DataFrame) -> DataFrame:
    """Return each account's latest termination date, treating null as ``date.max``."""
    last_open_date = F.max(F.coalesce("acct_term_dt", F.lit(date.max)))
    return accounts.groupBy(*ACCOUNT_KEYS).agg(last_open_date.alias("open_until"))


def filter_open_account_activity(
    activity_df: DataFrame, open_until_df: DataFrame
) -> DataFrame:
    """Keep activity where the account's ``open_until`` is not before the report month."""
    joined_df = activity_df.join(open_until_df, list(ACCOUNT_KEYS))
    return joined_df.where(F.col("open_until") >= F.col("rpt_mth")).drop("open_until")


def same_day_label() -> Column:
    """Label activity 1 if the *latest* purchase and latest upgrade share a date, else null.

    This is the training label. A later purchase in the same month resets it to null.
    """
    return F.when(F.col("purchase_dt") == F.col("upgrade_dt"), 1)


def label_activity(activity_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter to open accounts that upgraded and add both labels.

    ``acc_flag`` is the same-day label. ``any_day_flag``, used for validation, is 1 for any
    purchase in the month.
    """
    return _upgraders(activity_df, accounts).select(
        *ACCOUNT_KEYS,
        F.col("upgrade_dt").alias("pymnt_dt"),
        "rpt_mth",
        same_day_label().alias(LABEL_COLUMN),
        F.col("purchase_dt").isNotNull().cast("int").alias("any_day_flag"),
    )


def labelled_cohort(
    transactions: DataFrame,
    accounts: DataFrame,
    run_date: date,
    campaign: Campaign = Campaign(),
) -> DataFrame:
    """Return the open accounts that upgraded in the run month, with both labels."""
    month_df = transactions.where(rules.paid_and_booked_in(run_date))
    return label_activity(aggregate_account_activity(month_df, campaign), accounts)


def build_training_cohort(
    transactions: DataFrame,
    accounts: DataFrame,
    run_date: date,
    campaign: Campaign = Campaign(),
) -> DataFrame:
    """Return open accounts with a financed upgrade in the month, and their latest upgrade date."""
    cohort_df = labelled_cohort(
        transactions.where(campaign.is_cohort()), accounts, run_date, campaign
    )
    return cohort_df.select(*ACCOUNT_KEYS, "pymnt_dt", "rpt_mth")


def monthly_buyers(
    transactions: DataFrame, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return one row per month and purchasing account, with its latest purchase date."""
    return (
        transactions.where(rules.is_booked_in_payment_month() & campaign.is_target())
        .groupBy(*ACCOUNT_MONTH)
        .agg(F.max("pymnt_dt").alias("pymnt_dt"), F.lit(1).alias("accessory"))
    )


def monthly_target(
    transactions: DataFrame, run_date: date, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return each account's latest purchase in the month, even if it has no billing record."""
    purchases_df = transactions.where(
        rules.paid_and_booked_in(run_date) & campaign.is_target()
    )
    details_df = purchases_df.select(*ACCOUNT_KEYS, "eqp_class_desc", "pymnt_dt")
    return latest_per_key(details_df, ACCOUNT_KEYS, "pymnt_dt").withColumn(
        "accessory", F.lit(1)
    )


def label_rates(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare both labels per month, and count same-day labels reset by a later purchase."""
    bought_with_upgrade = F.bit_get("purchase_days", F.day("upgrade_dt")) == 1
    bought_later = F.col("purchase_dt") > F.col("upgrade_dt")
    return (
        _upgraders(aggregate_account_activity(transactions), accounts)
        .groupBy("rpt_mth")
        .agg(
            F.count("*").alias("n_cohort"),
            F.count("purchase_dt").alias("any_day"),
            F.count(same_day_label()).alias("same_day"),
            F.count_if(bought_with_upgrade & bought_later).alias("undone"),
        )
        .withColumn("same_day_rate", F.col("same_day") / F.col("n_cohort"))
    )


def scoring_population(
    accounts: DataFrame, run_date: date, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return the accounts to score, with one row per account, source system and area."""
    eligible_df = accounts.where(campaign.is_scored(run_date))
    return eligible_df.select(
        *ACCOUNT_KEYS, "sor_id", F.col("home_area_cd").alias("area_cd")
    ).distinct()


def scoring_accounts(accounts: DataFrame, run_date: date) -> DataFrame:
    """Return the distinct keys of the accounts to score."""
    return (
        accounts.where(Campaign().is_scored(run_date)).select(*ACCOUNT_KEYS).distinct()
    )


def scoring_accounts_by_month(
    accounts: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return one row per ``run_date`` and account eligible for scoring, in a single pass."""
    date_exprs = (
        F.when(Campaign().is_scored(run_date), run_date) for run_date in run_dates
    )
    eligible_dates = F.array_compact(F.array(*date_exprs))
    return accounts.select(
        F.explode(eligible_dates).alias("run_date"), *ACCOUNT_KEYS
    ).distinct()


def _upgraders(activity_df: DataFrame, accounts: DataFrame) -> DataFrame:
    return filter_open_account_activity(
        activity_df.where(F.col("upgrade_dt").isNotNull()), open_until(accounts)
    )
