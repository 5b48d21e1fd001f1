"""Tests for cohort, feature and outcome business rules against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from propensa.plans import cohorts, features, outcomes, quality
from propensa.queries import sql_parts
from propensa.queries.cohorts import target_counts_approx
from propensa.sources import schemas
from tests.builders import (
    APRIL,
    JUNE,
    MAY,
    account,
    create_dataframe,
    item,
    published,
    snapshot,
    make_upgrade,
    warehouse,
)
from tests.compare import rows, run_sql


def test_later_purchase_clears_training_label_but_not_any_day_flag(spark):
    purchases = [
        item(1, "2021-05-10"),
        item(2, "2021-05-10"),
        item(2, "2021-05-20"),
        item(3, "2021-05-10", eqp_class_desc="ACCESSORIES"),
        item(4, "2021-05-10", rpt_mth=JUNE),
        item(5, "2021-05-10", -10, net_sales=-1),
    ]
    upgrades = [make_upgrade(cust_id, "2021-05-10") for cust_id in range(1, 6)]
    sources = warehouse(
        spark, purchases + upgrades, [account(cust_id) for cust_id in range(1, 6)]
    )
    labelled_df = cohorts.labelled_cohort(sources.transactions, sources.accounts, MAY)
    assert rows(labelled_df.select("cust_id", "acc_flag", "any_day_flag")) == [
        (1, 1, 1),
        (2, None, 1),
        (3, None, 0),
        (4, None, 0),
        (5, 1, 1),
    ]


def test_account_open_and_close_date_boundaries(spark):
    accounts = [
        account(1, acct_term_dt=date(2021, 4, 30)),
        account(2, acct_term_dt=MAY),
        account(3, acct_estb_dt=MAY),
        account(4, acct_term_dt=date(2020, 1, 1)),
        account(4, sor_id="v"),
    ]
    sources = warehouse(
        spark,
        [make_upgrade(cust_id, "2021-05-31") for cust_id in range(1, 6)],
        accounts,
    )
    cohort_df = cohorts.build_training_cohort(
        sources.transactions, sources.accounts, MAY
    )
    assert rows(cohort_df.select("cust_id")) == [(2,), (3,), (4,)]
    assert rows(cohorts.scoring_accounts(sources.accounts, MAY)) == [(2, 1), (4, 1)]


def test_features_use_valid_prior_month_snapshot_and_only_data_before_run_date(spark):
    transactions = [
        item(1, "2019-04-30", 1),
        item(1, "2019-05-01", 2),
        item(1, "2021-04-30", 4, eqp_class_desc="ACCESSORIES"),
        item(1, "2021-05-01", 8, rpt_mth=APRIL),
        item(1, "2021-04-15", 16, rpt_mth=MAY),
    ]
    snapshots = [
        snapshot(1, 1, 9, 9),
        snapshot(1, 2, None, 3),
        snapshot(2, 5, 5, 5, rpt_mth=MAY),
        snapshot(2, 5, 5, 5, base_mth=None),
    ]
    accounts = [account(1), account(1, acct_num=2), account(2)]
    sources = warehouse(spark, transactions, accounts, snapshots)
    population_df = cohorts.scoring_accounts(sources.accounts, MAY)
    features_df = features.account_features(population_df, sources, MAY)
    assert rows(features_df) == [
        (1, 1, 2, 0, 3, 6, 2),
        (1, 2, 2, 0, 3, 0, 0),
        (2, 1, 0, 0, 0, 0, 0),
    ]


def test_lookback_aggregates_one_or_all_channels_with_net_units(spark):
    channel_sales = [("N", 30, 1), (None, 50, 2), ("S", 90, 0)]
    transactions = [
        item(1, "2021-01-05", price, net_sales=units, sls_dist_chnl_type_cd=channel)
        for channel, price, units in channel_sales
    ]
    sources = warehouse(spark, transactions, [account(1)])
    population_df = cohorts.scoring_accounts(sources.accounts, MAY)
    for channels, expected in (("one", (50, 2)), ("all", (80, 3))):
        lookback_df = features.lookback_features(
            population_df, sources.transactions, MAY, channels=channels
        )
        assert rows(lookback_df) == [(1, 1, *expected, 2)]


def test_validation_filters_by_model_and_prior_month(spark):
    april_end = date(2021, 4, 30)
    scores = [
        *[published(1, rpt_mth=april_end)] * 2,
        published(1, rpt_mth=april_end, score_decile=9),
        published(2, rpt_mth=april_end),
        published(2, rpt_mth=april_end, score_model_id="other"),
        published(3),
    ]
    transactions_df = warehouse(
        spark, [item(1, "2021-04-30"), item(2, "2021-05-01")]
    ).transactions
    now = datetime(2021, 5, 3, 6)
    validation_df = outcomes.validation_table(
        create_dataframe(spark, scores, schemas.SCORES),
        transactions_df,
        MAY,
        "acc_base_v1",
        now=now,
    )
    assert rows(validation_df.select("cust_id", "score_decile", "target_value")) == [
        (1, 5, 1),
        (1, 9, 1),
        (2, 5, 0),
    ]
    assert rows(validation_df.select("validation_dt", "insert_dt").distinct()) == [
        (april_end, now)
    ]


def test_features_accept_string_keys_and_round_double_amounts_to_cents(spark):
    sources = warehouse(spark, [item(1, "2021-01-05", 0.1), item(1, "2021-01-06", 0.2)])
    column_overrides = {
        "cust_id": F.lit("c-1"),
        "item_price_amt": F.col("item_price_amt").cast("double"),
    }
    totals_df = features.channel_totals(
        sources.transactions.withColumns(column_overrides), MAY
    )
    assert rows(totals_df) == [("c-1", 1, "N", 2, Decimal("0.30"), 2)]


def test_approximate_target_counts_are_within_tolerance(spark, any_dir):
    _, exact_counts = run_sql(
        any_dir,
        f"""
        SELECT rpt_mth, eqp_class_desc, sls_dist_chnl_type_cd, count(*),
               count(DISTINCT [cust_id, acct_num])
        FROM equip_txn
        WHERE {sql_parts.BOOKED_IN_PAYMENT_MONTH} AND eqp_class_desc || sls_dist_chnl_type_cd IS NOT NULL
        GROUP BY ALL
        """,
    )
    for actual, expected in zip(
        rows(target_counts_approx(spark, any_dir)), sorted(exact_counts), strict=True
    ):
        assert (
            actual[:4] == expected[:4]
            and abs(actual[4] - expected[4]) <= 0.03 * expected[4]
        )


def test_large_target_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    transactions_df = spark.range(200_000).selectExpr(
        "id DIV 30 AS cust_id",
        "id % 30 AS acct_num",
        "DATE '2021-05-09' AS pymnt_dt",
        "DATE '2021-05-01' AS rpt_mth",
        "'SIM' AS eqp_class_desc",
        "'S' AS sls_dist_chnl_type_cd",
    )
    input_dfs = transactions_df.coalesce(1), transactions_df.union(
        transactions_df
    ).repartition(5)
    estimate, estimate_with_duplicates = (
        quality.estimate_target_sizes(df).first().approx_accounts for df in input_dfs
    )
    assert estimate == estimate_with_duplicates and abs(estimate - 200_000) <= 6000
