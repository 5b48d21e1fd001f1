"""Data quality checks for records that a monthly run would silently drop, miscount or duplicate."""

from __future__ import annotations

import operator
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.classes import predict_class
from propensa.functions.numbers import sum_money, sum_or_zero
from propensa.operators.bands import high_score_flag
from propensa.operators.joins import join_lookup, union_all
from propensa.plans import features, rules
from propensa.plans.monitoring import RUN_KEYS, SCORE_COLUMN
from propensa.plans.rules import ACCOUNT_KEYS, CHANNEL_COLUMN
from propensa.sources.warehouse import Warehouse

# Theta sketches with 2**14 entries are exact up to that many accounts, with about 0.8% error above.
SKETCH_BITS = 14


def with_transaction_status(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``status``: the first quality check that a transaction fails, or 'ok'.

    Unknown accounts are identified from the join keys alone. That set is usually small enough to
    broadcast, which avoids shuffling the full transaction rows.
    """
    key_dfs = [
        transactions.select(*ACCOUNT_KEYS, F.lit(True).alias("_unknown")),
        accounts.select(*ACCOUNT_KEYS, F.lit(False).alias("_unknown")),
    ]
    flagged_keys = (
        union_all(key_dfs)
        .groupBy(*ACCOUNT_KEYS)
        .agg(F.bool_and("_unknown").alias("_unknown"))
    )
    unknown_accounts = flagged_keys.where("_unknown")
    item_class = F.col("eqp_class_desc")
    is_misspelled = (F.lower(F.trim(item_class)) == rules.ACCESSORY_CLASS.lower()) & (
        item_class != rules.ACCESSORY_CLASS
    )
    status = (
        F.when(F.isnull("pymnt_dt"), "no_date")
        .when(~rules.is_booked_in_payment_month(), "other_month")
        .when(F.col("_unknown"), "unknown_account")
        .when(F.isnull("item_price_amt") | F.isnull("net_sales"), "no_amount")
        .when(item_class.isNull(), "no_class")
        .when(is_misspelled, "class_spelling")
        .otherwise("ok")
    )
    return (
        join_lookup(transactions, unknown_accounts, ACCOUNT_KEYS)
        .withColumn("status", status)
        .drop("_unknown")
    )


def status_summary(
    transactions: DataFrame, flagged_transactions: DataFrame
) -> DataFrame:
    """Aggregate row counts and revenue by booking month and status.

    The 'ok' totals are all transactions minus ``flagged_transactions``, which avoids recomputing
    the status.
    """

    def to_signed_entries(df: DataFrame, status: Column, sign: int) -> DataFrame:
        amount = F.col("item_price_amt") * sign
        return df.select(
            "rpt_mth",
            status.alias("status"),
            F.lit(sign).alias("sign"),
            amount.alias("amount"),
        )

    entries = [
        to_signed_entries(transactions, F.lit("ok"), 1),
        to_signed_entries(flagged_transactions, F.lit("ok"), -1),
        to_signed_entries(flagged_transactions, F.col("status"), 1),
    ]
    return (
        union_all(entries)
        .groupBy("rpt_mth", "status")
        .agg(sum_or_zero("sign").alias("n_rows"), sum_money("amount").alias("revenue"))
        .where(F.col("n_rows") > 0)
    )


def control_totals(transactions: DataFrame) -> DataFrame:
    """Compute control totals per booking month for reconciling a copy of the transactions."""
    return transactions.groupBy("rpt_mth").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*ACCOUNT_KEYS).alias("n_accounts"),
        sum_money("item_price_amt").alias("revenue"),
        sum_or_zero("net_sales").alias("units"),
        F.count_if(F.isnull("pymnt_dt")).alias("null_dates"),
        sum_or_zero(F.length("item_desc")).alias("desc_chars"),
    )


def entity_counts(frame: DataFrame) -> DataFrame:
    """Count rows and distinct customers, accounts and concatenated account keys.

    Without a separator, keys such as (1, 23) and (12, 3) collide. ``n_concatenated`` is the number
    of distinct keys left after those collisions.
    """
    concatenated_key = F.concat(*(F.col(key).cast("string") for key in ACCOUNT_KEYS))
    accounts = frame.groupBy(*ACCOUNT_KEYS).count()
    return accounts.agg(
        sum_or_zero("count").alias("n_rows"),
        F.count_distinct("cust_id").alias("n_customers"),
        F.count("*").alias("n_accounts"),
        F.count_distinct(concatenated_key).alias("n_concatenated"),
    )


def find_duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find customer-months with multiple valid snapshots and flag conflicting feature values."""
    snapshot_values = features.snapshot_figures(snapshots)
    return (
        snapshot_values.groupBy("cust_id", "rpt_mth")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*features.SNAPSHOT_FEATURES).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )


def population_funnel(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Count the accounts at each ``step`` of the population funnel.

    Step 1 is all accounts, and each following step adds one population rule. The last two steps
    count the eligible accounts that have a snapshot and that have accessory spending, respectively.
    """
    cumulative_rules = list(accumulate(rules.population_rules(run_date), operator.and_))
    rules_passed = sum(
        F.when(condition, 1).otherwise(0) for condition in cumulative_rules
    )
    accounts = warehouse.accounts.groupBy(*ACCOUNT_KEYS).agg(
        F.max(rules_passed).alias("passed")
    )
    accounts = features.snapshot_features(
        accounts, warehouse.snapshots, run_date, how="left"
    )
    accounts = features.lookback_features(accounts, warehouse.transactions, run_date)

    steps = [F.col("passed") >= n for n in range(len(cumulative_rules) + 1)]
    is_eligible = steps[-1]
    steps += [
        is_eligible & F.isnotnull("total_lines_on_acct"),
        is_eligible & (F.col("n_channels") > 0),
    ]
    counts = accounts.agg(F.array(*map(F.count_if, steps)).alias("counts"))
    step_counts = counts.select(F.posexplode("counts").alias("step", "n_accounts"))
    return step_counts.withColumn("step", F.col("step") + 1)


def score_audit(scores: DataFrame) -> DataFrame:
    """Audit each run for duplicates, invalid scores, inconsistent columns and centile count."""
    is_valid_score = F.coalesce(F.col(SCORE_COLUMN).between(0, 1), F.lit(False))
    class_matches = F.col("score_value").eqNullSafe(predict_class(F.col(SCORE_COLUMN)))
    flag_matches = F.col("high_score_ind").eqNullSafe(
        high_score_flag(F.col("score_centile"))
    )
    return scores.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*ACCOUNT_KEYS).alias("n_accounts"),
        F.count_if(~is_valid_score).alias("bad_scores"),
        F.count_if(is_valid_score & ~class_matches).alias("wrong_class"),
        F.count_if(~flag_matches).alias("wrong_flag"),
        F.count_distinct("score_centile").alias("n_centiles"),
    )


def estimate_target_sizes(transactions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct accounts per month and candidate target (class, channel).

    Only theta sketches are shuffled, not account keys.
    """
    group_columns = ["rpt_mth", "eqp_class_desc", CHANNEL_COLUMN]
    sketch = F.theta_sketch_agg(F.xxhash64(*ACCOUNT_KEYS), SKETCH_BITS)
    return (
        transactions.where(rules.is_booked_in_payment_month())
        .dropna(subset=group_columns)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_estimate(sketch).alias("approx_accounts"),
        )
    )
