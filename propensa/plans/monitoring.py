"""Performance monitoring of published scoring runs against actual purchases.

A *run* is one model's scores for one month. A run may contain duplicate accounts, so every
report first deduplicates it to one row per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.operators import metrics
from propensa.operators.dedupe import top_n_per_key
from propensa.plans.outcomes import filter_to_scored_months, with_target_value
from propensa.plans.rules import ACCOUNT_KEYS
from propensa.sources.scratch import materialize

RUN_KEYS = ("score_model_id", "rpt_mth")
RUN_AREA_KEYS = (*RUN_KEYS, "area_cd")
SCORE_COLUMN = "orig_score_value"


def max_per_account(
    scores: DataFrame, value_col: str, group_cols: tuple[str, ...] = RUN_KEYS
) -> DataFrame:
    """Return the maximum ``value_col`` per group and account, dropping accounts with no value."""
    non_null_df = scores.dropna(subset=[value_col])
    return non_null_df.groupBy(*group_cols, *ACCOUNT_KEYS).agg(
        F.max(value_col).alias(value_col)
    )


def realized_lift(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute buyer count, purchase rate and lift per run and published decile."""
    accounts_df = _with_outcome(
        max_per_account(scores, "score_decile"), scores, transactions
    )
    lift_df = metrics.lift_by_band(
        accounts_df, "target_value", "score_decile", RUN_KEYS
    )
    buy_rate = (F.col("buyer") / F.col("decile_count")).alias("buy_rate")
    return lift_df.select(
        *RUN_KEYS, "score_decile", "decile_count", "buyer", buy_rate, "lift", "base"
    )


def realized_metrics(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute exact AUC, accuracy, precision and recall per run."""
    accounts_df = materialize(
        _with_outcome(max_per_account(scores, SCORE_COLUMN), scores, transactions)
    )
    return metrics.roc_auc(accounts_df, "target_value", SCORE_COLUMN, RUN_KEYS).select(
        *RUN_KEYS,
        (metrics.support(0) + metrics.support(1)).alias("n_accounts"),
        metrics.support(1).alias("n_buyers"),
        "auc",
        metrics.accuracy().alias("accuracy"),
        metrics.precision().alias("precision_score"),
        metrics.recall().alias("recall_score"),
    )


def high_score_capture(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute high-score capture rate (recall) and hit rate (precision) per run and area."""
    is_flagged = F.col("flagged")
    is_buyer = F.col("target_value") == 1
    accounts_df = scores.groupBy(*RUN_AREA_KEYS, *ACCOUNT_KEYS).agg(
        F.bool_or(F.col("high_score_ind") == "Y").alias("flagged")
    )
    counts_df = (
        _with_outcome(accounts_df, scores, transactions)
        .groupBy(*RUN_AREA_KEYS)
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.count_if(is_buyer).alias("n_buyers"),
            F.count_if(is_flagged & is_buyer).alias("n_flagged_buyers"),
        )
    )
    return counts_df.withColumns(
        {
            "capture_rate": F.try_divide("n_flagged_buyers", "n_buyers"),
            "hit_rate": F.try_divide("n_flagged_buyers", "n_flagged"),
        }
    )


def decile_agreement(
    scores: DataFrame, transactions: DataFrame, base_model_id: str, trial_model_id: str
) -> DataFrame:
    """Count accounts and buyers per month and decile pair, for accounts scored by both models."""

    def max_decile(model_id: str) -> Column:
        return F.max(F.when(F.col("score_model_id") == model_id, F.col("score_decile")))

    model_scores_df = scores.where(
        F.col("score_model_id").isin(base_model_id, trial_model_id)
    )
    accounts_df = model_scores_df.groupBy("rpt_mth", *ACCOUNT_KEYS).agg(
        max_decile(base_model_id).alias("base_decile"),
        max_decile(trial_model_id).alias("trial_decile"),
    )
    return (
        _with_outcome(
            accounts_df.dropna(subset=["base_decile", "trial_decile"]),
            model_scores_df,
            transactions,
        )
        .groupBy("rpt_mth", "base_decile", "trial_decile")
        .agg(F.count("*").alias("n_accounts"), F.sum("target_value").alias("n_buyers"))
    )


def top_accounts(scores: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` accounts by score per run and area; lower account keys break ties."""
    accounts_df = max_per_account(scores, SCORE_COLUMN, RUN_AREA_KEYS)
    ranked_df = top_n_per_key(
        accounts_df,
        RUN_AREA_KEYS,
        [F.desc(SCORE_COLUMN), *ACCOUNT_KEYS],
        n,
        "list_rank",
    )
    return ranked_df.select(*RUN_AREA_KEYS, "list_rank", *ACCOUNT_KEYS, SCORE_COLUMN)


def _with_outcome(
    accounts_df: DataFrame, scores: DataFrame, transactions: DataFrame
) -> DataFrame:
    return with_target_value(
        accounts_df, filter_to_scored_months(transactions, scores), "rpt_mth"
    )
