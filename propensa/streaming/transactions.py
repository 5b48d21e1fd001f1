"""Tables maintained incrementally from the transaction stream.

Transactions can arrive months late and must still be counted, so there is no watermark. The stored
table is the only state, and each micro-batch writes only the keys it affects. Every job processes
the available data and returns its table; with ``trigger_interval`` it keeps running instead.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.functions.months import month_end
from propensa.plans import cohorts, features, monitoring, rules
from propensa.plans.cohorts import ACCOUNT_MONTH
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN
from propensa.session import task_count
from propensa.sources.scratch import materialize
from propensa.streaming.feeds import run_stream
from propensa.streaming.tables import OverwriteTable, UpsertTable

Transform = Callable[[DataFrame], DataFrame]

MIN_TASK_ACCOUNTS = 10_000
MAX_TASK_ACCOUNTS = 100_000


def maintain_buyers(
    stream_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> UpsertTable:
    """Upsert each month's online accessory buyers with their latest purchase date."""
    return _maintain_upserted_table(
        stream_df,
        output_dir,
        cohorts.monthly_buyers,
        _get_latest_purchases,
        trigger_interval,
    )


def maintain_channel_totals(
    stream_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> UpsertTable:
    """Sum accessory rows, revenue and units by account, channel, paid month and booked month."""

    def combine(totals_df: DataFrame) -> DataFrame:
        return features.sum_amounts(totals_df, features.ACCOUNT_CHANNEL_MONTH)

    return _maintain_upserted_table(
        stream_df,
        output_dir,
        features.monthly_channel_totals,
        combine,
        trigger_interval,
    )


def maintain_labels(
    stream_df: DataFrame,
    accounts_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> UpsertTable:
    """Upsert the latest upgrade date, purchase date and derived label per open account and month.

    Accounts with a purchase but no upgrade are retained, since the upgrade may arrive later.
    ``select_labelled_cohorts`` filters them out.
    """
    date_cols = ("upgrade_dt", "purchase_dt")
    lifetimes_df = materialize(cohorts.open_until(accounts_df))
    n_accounts = lifetimes_df.count()
    n_partitions = task_count(
        stream_df.sparkSession, n_accounts, MIN_TASK_ACCOUNTS, MAX_TASK_ACCOUNTS
    )

    def aggregate(batch_df: DataFrame) -> DataFrame:
        activity_df = cohorts.aggregate_account_activity(batch_df).select(
            *ACCOUNT_MONTH, *date_cols
        )
        # Repartition explicitly: Spark sizes tasks by compressed bytes, and these rows are tiny.
        return cohorts.filter_open_account_activity(
            activity_df.repartition(n_partitions, *ACCOUNT_KEYS), lifetimes_df
        )

    def combine(activity_df: DataFrame) -> DataFrame:
        latest_df = activity_df.groupBy(*ACCOUNT_MONTH).agg(
            *(F.max(name).alias(name) for name in date_cols)
        )
        return latest_df.withColumn(LABEL_COLUMN, cohorts.same_day_label())

    return _maintain_upserted_table(
        stream_df, output_dir, aggregate, combine, trigger_interval
    )


def select_labelled_cohorts(labels_df: DataFrame) -> DataFrame:
    """Select the labelled upgrade cohorts from a table written by ``maintain_labels``."""
    upgraded_df = labels_df.where(F.isnotnull("upgrade_dt"))
    return upgraded_df.select(
        *ACCOUNT_MONTH, F.col("upgrade_dt").alias("pymnt_dt"), LABEL_COLUMN
    )


def maintain_decile_outcomes(
    stream_df: DataFrame,
    scores_df: DataFrame,
    run_date: date,
    output_dir: str,
    trigger_interval: str | None = None,
) -> OverwriteTable:
    """Maintain account and buyer counts by model and decile for the run month's published scores.

    The month's buyers are also stored, to deduplicate repeat buyers across batches.
    """
    spark = stream_df.sparkSession
    month_scores_df = scores_df.where(F.col("rpt_mth") == month_end(run_date))
    deciles_df = materialize(
        monitoring.max_per_account(month_scores_df, "score_decile")
    )

    def count_by_decile(buyers: DataFrame) -> DataFrame:
        return (
            deciles_df.join(
                buyers.select(*ACCOUNT_KEYS, "accessory"), list(ACCOUNT_KEYS), "left"
            )
            .groupBy(*monitoring.RUN_KEYS, "score_decile")
            .agg(
                F.count("*").alias("decile_count"), F.count("accessory").alias("buyer")
            )
        )

    schema = cohorts.monthly_buyers(stream_df).schema
    buyers_table = UpsertTable(
        spark, f"{output_dir}/buyers", schema, _get_latest_purchases
    )
    counts_table = OverwriteTable(
        spark, f"{output_dir}/counts", count_by_decile(buyers_table.read()).schema
    )

    def update_tables(batch_df: DataFrame, batch_id: int) -> None:
        buyers_table.store(batch_id, cohorts.monthly_buyers(batch_df))
        counts_table.store(batch_id, count_by_decile(buyers_table.read()))

    purchases_df = stream_df.where(
        rules.paid_and_booked_in(run_date) & rules.is_purchase()
    )
    run_stream(
        _drop_text_column(purchases_df).writeStream.foreachBatch(update_tables),
        output_dir,
        trigger_interval,
    )
    return counts_table


def _maintain_upserted_table(
    stream_df: DataFrame,
    output_dir: str,
    aggregate: Transform,
    combine: Transform,
    trigger_interval: str | None,
) -> UpsertTable:
    table = UpsertTable(
        stream_df.sparkSession,
        output_dir,
        combine(aggregate(stream_df)).schema,
        combine,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.store(batch_id, aggregate(batch_df))

    run_stream(
        _drop_text_column(stream_df).writeStream.foreachBatch(upsert_batch),
        output_dir,
        trigger_interval,
    )
    return table


def _drop_text_column(stream_df: DataFrame) -> DataFrame:
    """Drop ``item_desc``, the bulk of the data, as Spark cannot prune through ``foreachBatch``."""
    return stream_df.drop("item_desc")


def _get_latest_purchases(buyers: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("pymnt_dt", "accessory"))
    return buyers.groupBy(*ACCOUNT_MONTH).agg(*max_exprs)
