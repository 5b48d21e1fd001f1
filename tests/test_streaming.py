from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from propensa.plans.features import monthly_channel_totals
from propensa.sources import schemas
from propensa.sources.warehouse import read_source_table
from propensa.streaming import tables, transactions
from propensa.streaming.feeds import read_file_stream, replay
from propensa.streaming.tables import UpsertTable
from tests.builders import (
    APRIL,
    MAY,
    account,
    create_dataframe,
    item,
    published,
    make_upgrade,
)
from tests.compare import rows
from tests.running import MIN_PARTITION_SIZE, setting


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends one transaction file and returns a stream over all files."""
    landing_dir = str(tmp_path / "landing")

    def append_transactions(*records):
        create_dataframe(spark, records, schemas.TRANSACTIONS).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        return read_file_stream(spark, landing_dir, schemas.TRANSACTIONS, batch_bytes=1)

    return append_transactions


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(("batch_bytes", "n_batches"), [(2**30, {3, 4}), (1, {9})])
def test_history_is_replayed_in_several_batches_of_bounded_size(
    spark, tiny_dir, tmp_path, output, batch_bytes, n_batches
):
    history = (
        read_source_table(spark, tiny_dir, "equip_txn").drop("item_desc").repartition(9)
    )
    stream = replay(history, str(tmp_path / "in"), batch_bytes=batch_bytes)
    totals = transactions.maintain_channel_totals(stream, output)
    assert len(list((tmp_path / "output").glob("batch=*"))) in n_batches
    assert rows(totals.read()) == rows(monthly_channel_totals(history))


def test_batch_writes_only_upserted_keys_until_compaction(
    spark, deliver, output, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    for customer_ids in (range(100), [7], [7, 100], [8]):
        stream = deliver(
            *(item(customer_id, "2021-05-20") for customer_id in customer_ids)
        )
        table = transactions.maintain_buyers(stream, output)
    row_counts = [
        spark.read.parquet(f"{output}/batch={batch_id}").count()
        for batch_id in range(4)
    ]
    assert row_counts == [100, 1, 101, 1]
    assert table.live_batches() == [2, 3] and table.read().count() == 101


def test_keeps_latest_purchase_per_month_regardless_of_arrival_order(deliver, output):
    deliver(item(1, "2021-05-20"), item(1, "2021-04-02"))
    table = transactions.maintain_buyers(deliver(item(1, "2021-05-03")), output)
    expected = [(APRIL, date(2021, 4, 2)), (MAY, date(2021, 5, 20))]
    assert rows(table.read().select("rpt_mth", "pymnt_dt")) == expected


def test_later_batches_assign_and_retract_label(spark, deliver, output):
    accounts = create_dataframe(spark, [account(1)], schemas.ACCOUNTS)

    def ingest_and_get_labels(transaction):
        table = transactions.maintain_labels(deliver(transaction), accounts, output)
        return rows(
            transactions.select_labelled_cohorts(table.read()).select("acc_flag")
        )

    assert ingest_and_get_labels(item(1, "2021-05-10")) == []
    assert ingest_and_get_labels(make_upgrade(1, "2021-05-10")) == [(1,)]
    assert ingest_and_get_labels(item(1, "2021-05-11")) == [(None,)]


@pytest.mark.parametrize("write_finished", [True, False])
def test_retry_of_interrupted_batch_write_is_idempotent(
    deliver, output, tmp_path, monkeypatch, write_finished
):
    transactions.maintain_channel_totals(deliver(item(1, "2021-05-10", 1)), output)
    stream = deliver(*[item(1, "2021-05-10", 10)] * 2)
    original_store = UpsertTable.store

    def store_then_fail(table, batch_id, batch_df):
        original_store(table, batch_id, batch_df)
        raise RuntimeError("stopped before Spark could record the batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "store", store_then_fail)
        transactions.maintain_channel_totals(stream, output)
    if not write_finished:
        (tmp_path / "output" / "batch=1" / "_SUCCESS").unlink()

    table = transactions.maintain_channel_totals(stream, output)
    assert rows(table.read().select("n_rows", "revenue")) == [(3, 21)]


def test_buyers_are_deduplicated_across_batches(spark, deliver, output):
    records = [published(1), published(1, score_decile=9), published(2), published(3)]
    scores = create_dataframe(spark, records, schemas.SCORES)

    def ingest_and_get_counts(*purchases):
        table = transactions.maintain_decile_outcomes(
            deliver(*purchases), scores, MAY, output
        )
        return rows(table.read().select("score_decile", "decile_count", "buyer"))

    assert ingest_and_get_counts(item(1, "2021-04-30")) == [(5, 2, 0), (9, 1, 0)]
    assert ingest_and_get_counts(item(1, "2021-05-01")) == [(5, 2, 0), (9, 1, 1)]
    assert ingest_and_get_counts(item(1, "2021-05-02"), item(2, "2021-05-02")) == [
        (5, 2, 1),
        (9, 1, 1),
    ]


def test_batch_is_combined_by_multiple_tasks_and_written_as_one_file(spark, tmp_path):
    def combine(df):
        return (
            df.select("id").distinct().selectExpr("id", "spark_partition_id() AS task")
        )

    batch_df = spark.range(0, 20_000, 1, 4).selectExpr("id % 10000 AS id")
    table = UpsertTable(spark, str(tmp_path), combine(batch_df).schema, combine)
    with setting(spark, MIN_PARTITION_SIZE, "1k"):
        table.store(0, batch_df)
    stored_df = spark.read.parquet(str(tmp_path / "batch=0"))
    assert (stored_df.count(), len(stored_df.inputFiles())) == (10_000, 1)
    assert stored_df.select("task").distinct().count() > 1
