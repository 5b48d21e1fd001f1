"""Tests for batch job outputs, idempotency and recovery from partial runs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from propensa.jobs import feature_table, training_set, upkeep, validation
from propensa.operators.dedupe import DuplicateKeyError
from propensa.plans import cohorts, features
from propensa.plans.rules import Campaign
from propensa.queries.validation import VALIDATED_SCORES_SQL, validation_table_job
from propensa.sources import schemas
from propensa.sources.catalog import Table, replace_table
from propensa.sources.conform import SchemaError
from propensa.sources.warehouse import DEFAULT_TABLE_NAMES, Warehouse, read_source_table
from tests.builders import (
    APRIL,
    JUNE,
    MAY,
    account,
    create_dataframe,
    item,
    published,
    make_upgrade,
    warehouse,
)
from tests.compare import assert_matches_sql, rows

MARCH = date(2021, 3, 1)


@pytest.fixture
def two_months(spark):
    transactions = [
        make_upgrade(1, "2021-04-02"),
        item(1, "2021-04-02"),
        make_upgrade(1, "2021-05-02"),
    ]
    return warehouse(spark, transactions, [account(1)])


def list_data_files(directory):
    return sorted(path.name for path in directory.glob("*.parquet"))


def test_training_set_reports_counts_and_rejects_overwrite(two_months, tmp_path):
    result = training_set.build_training_set(two_months, MAY, str(tmp_path / "set"))
    assert result.reports["training set"] == [{"accounts": 1, "rows": 1, "columns": 8}]
    with pytest.raises(FileExistsError):
        training_set.build_training_set(two_months, MAY, str(tmp_path / "set"))


def test_rejects_mid_month_run_date_before_reading_input(spark, two_months):
    table = Table("absent", "table")
    run_date = date(2021, 5, 15)
    for run_job in (
        lambda: training_set.build_training_set(two_months, run_date, "unused"),
        lambda: feature_table.build_feature_table(
            spark, "absent", table, run_date, "m"
        ),
        lambda: validation.attach_outcomes(spark, table, table, table, run_date),
        lambda: validation.validate_last_month(
            spark, table, table, table, run_date, "m"
        ),
    ):
        with pytest.raises(ValueError, match="first of a month"):
            run_job()


def test_backfill_rebuilds_only_incomplete_partitions(two_months, tmp_path):
    output_dir = tmp_path / "sets"
    expected = rows(
        training_set.backfill_training_sets(two_months, str(output_dir)).data
    )
    april_files = list_data_files(output_dir / "run_date=2021-04-01")
    (output_dir / "run_date=2021-05-01" / "_SUCCESS").unlink()

    resumed = training_set.backfill_training_sets(two_months, str(output_dir))
    assert rows(resumed.data) == expected and len(expected) == 2
    assert resumed.reports["backfill"] == [{"months_built": 1, "months_kept": 1}]
    assert list_data_files(output_dir / "run_date=2021-04-01") == april_files
    assert (
        rows(training_set.backfill_training_sets(two_months, str(output_dir)).data)
        == expected
    )


def test_backfill_rebuilds_partitions_with_changed_input(spark, two_months, tmp_path):
    training_set.backfill_training_sets(two_months, str(tmp_path))
    april_rows = [make_upgrade(1, "2021-04-02"), item(1, "2021-04-02")]
    late_purchase_rows = [make_upgrade(1, "2021-05-02"), item(1, "2021-05-02")]
    for may_rows in (late_purchase_rows, []):
        sources = warehouse(spark, april_rows + may_rows, [account(1)])
        rerun = training_set.backfill_training_sets(sources, str(tmp_path))
        assert rows(rerun.data) == rows(features.training_sets(sources))
        assert rerun.reports["backfill"] == [{"months_built": 1, "months_kept": 1}]


def test_feature_table_with_duplicate_keys_is_not_published(
    spark, source, database, monkeypatch
):
    output_table = Table(database, "features")
    replace_table(spark.range(1), output_table)
    monkeypatch.setattr(features, "stamp_for_scoring", lambda df, *_: df.union(df))
    with pytest.raises(DuplicateKeyError):
        feature_table.build_feature_table(spark, source, output_table, MAY, "m1")
    assert rows(spark.table(str(output_table))) == [(0,)]


def test_campaign_supports_custom_columns_and_inherits_default_rules(spark, database):
    transactions = [
        make_upgrade(1, "2021-05-02"),
        item(1, "2021-05-02"),
        make_upgrade(2, "2021-05-03", net_sales=7),
    ]
    inputs = warehouse(spark, transactions, [account(1), account(2)])
    transactions_df = inputs.transactions.withColumn("Insured", F.col("net_sales") == 7)
    for name, df in zip(
        DEFAULT_TABLE_NAMES, (transactions_df, inputs.accounts, inputs.snapshots)
    ):
        replace_table(df, Table(database, name))
    sources = Warehouse.in_database(spark, database)
    campaign = Campaign(target="insured")

    labelled_df = features.training_set(sources, MAY, campaign)
    assert rows(labelled_df.select("cust_id", "acc_flag")) == [(1, None), (2, 1)]
    target_df = cohorts.monthly_target(sources.transactions, MAY, campaign)
    assert rows(target_df) == [(2, 1, "Device", date(2021, 5, 3), 1)]

    tables = [Table(database, name) for name in ("scores", "equip_txn", "outcomes")]
    replace_table(
        create_dataframe(spark, [published(1), published(2)], schemas.SCORES), tables[0]
    )
    outcomes_df = validation.attach_outcomes(spark, *tables, MAY, campaign).data
    assert rows(outcomes_df.select("cust_id", "acc_flag")) == [(1, 0), (2, 1)]
    result = validation.validate_last_month(
        spark, *tables, JUNE, "acc_base_v1", campaign=campaign
    )
    assert rows(result.data.select("cust_id", "target_value")) == [(1, 0), (2, 1)]


def test_feature_job_rebuilds_identical_orc_tables_after_partial_run(
    spark, source, database
):
    output_table = Table(database, "features")

    def build_and_collect_tables() -> dict:
        feature_table.build_feature_table(spark, source, output_table, MAY, "m1")
        names = [
            row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        ]
        tables = {name: spark.table(f"{database}.{name}") for name in names}
        assert all(df.inputFiles()[0].endswith(".zlib.orc") for df in tables.values())
        return {name: rows(df) for name, df in tables.items()}

    first_run = build_and_collect_tables()
    assert set(first_run) == {
        "m1_population",
        "m1_snapshot",
        "m1_lookback",
        "m1_combined",
        "features",
    }
    spark.sql(f"DROP TABLE {database}.m1_lookback")
    assert build_and_collect_tables() == first_run


def test_feature_backfill_overwrites_only_requested_months(spark, database):
    table = Table(database, "history")

    def backfill_and_collect(start_month, end_month, *accounts):
        sources = warehouse(spark, [], accounts)
        result = feature_table.backfill_feature_table(
            sources, start_month, end_month, table
        )
        return rows(result.data.select(F.month("rpt_mth"), "cust_id"))

    assert backfill_and_collect(MARCH, MAY, account(1)) == [(3, 1), (4, 1), (5, 1)]
    assert backfill_and_collect(APRIL, APRIL, account(2)) == [(3, 1), (4, 2), (5, 1)]
    assert backfill_and_collect(MAY, MAY) == [(3, 1), (4, 2)]


def test_validation_table_has_single_audit_timestamp(spark, data_dir):
    validation_df = validation_table_job(spark, data_dir)
    assert_matches_sql(validation_df.drop("insert_dt"), data_dir, VALIDATED_SCORES_SQL)
    ((audit_time,),) = rows(validation_df.select("insert_dt").distinct())
    assert audit_time is not None and validation_df.dtypes[-1] == (
        "insert_dt",
        "timestamp",
    )


def test_validation_supports_custom_score_date_column(spark, database, two_months):
    tables = [
        Table(database, name) for name in ("scores", "transactions", "validation")
    ]
    scores_df = create_dataframe(
        spark, [published(1, rpt_mth=date(2021, 4, 30))], schemas.SCORES
    )
    replace_table(scores_df.withColumnRenamed("rpt_mth", "scored_on"), tables[0])
    replace_table(two_months.transactions, tables[1])
    result = validation.validate_last_month(
        spark, *tables, MAY, "acc_base_v1", "SCORED_ON"
    )
    assert rows(result.data.select("cust_id", "target_value")) == [(1, 1)]


def test_invalid_transactions_are_quarantined_with_all_columns(spark, tmp_path):
    transactions = [item(1, "2021-05-02"), item(1, None), item(9, "2021-05-02")]
    sources = warehouse(spark, transactions, [account(1)] * 2)
    upkeep.screen_transactions(
        sources.transactions, sources.accounts, str(tmp_path / "q")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "q"))
    assert quarantined_df.columns == [*schemas.TRANSACTIONS.names, "status"]
    assert rows(quarantined_df.select("cust_id", "status")) == [
        (1, "no_date"),
        (9, "unknown_account"),
    ]
    with pytest.raises(SchemaError, match="net_sales is absent"):
        upkeep.screen_transactions(
            sources.transactions.drop("net_sales"), sources.accounts, "unused"
        )


def test_month_with_only_invalid_transactions_has_no_ok_status_row(spark, tmp_path):
    sources = warehouse(spark, [item(9, "2021-05-02")] * 2, [account(1)])
    result = upkeep.screen_transactions(
        sources.transactions, sources.accounts, str(tmp_path / "q")
    )
    assert rows(result.data.select("status", "n_rows")) == [("unknown_account", 2)]


def test_strict_price_validation_quarantines_raw_values_before_raising(spark, tmp_path):
    prices = [(1, " 2 "), (2, " $2"), (3, None)]
    visits_df = create_dataframe(spark, prices, "visit_id long, item_price_amt string")
    with pytest.raises(ValueError, match="1 visits"):
        upkeep.screen_prices(visits_df, str(tmp_path / "q"), strict=True)
    assert rows(spark.read.parquet(str(tmp_path / "q"))) == [(2, " $2", "bad")]


def test_rolling_totals_resume_from_last_completed_month(spark, tiny_dir, tmp_path):
    transactions_df = read_source_table(spark, tiny_dir, "equip_txn")
    upkeep.update_rolling_channel_totals(transactions_df, MARCH, MAY, str(tmp_path))
    (tmp_path / "run_date=2021-05-01" / "_SUCCESS").unlink()

    expected = rows(features.channel_totals(transactions_df, JUNE))
    for resumed_from, months_added in ((APRIL, 2), (JUNE, 0)):
        result = upkeep.update_rolling_channel_totals(
            transactions_df, MARCH, JUNE, str(tmp_path)
        )
        assert result.reports["rolled totals"] == [
            {"resumed_from": resumed_from, "months_added": months_added}
        ]
        assert rows(result.data) == expected
