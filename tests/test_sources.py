from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.types import DecimalType, LongType, StructType

from propensa.queries.inputs import run_in_scratch_database
from propensa.sources import files
from propensa.sources.catalog import (
    ORC,
    Table,
    get_property,
    read_table,
    replace_partitions,
    replace_table,
    set_property,
)
from propensa.sources.conform import SchemaError, conform
from propensa.sources.scratch import CHECKPOINT_SETTING, scratch_folder, shared_folder
from propensa.sources.warehouse import read_source_table
from tests.builders import APRIL, JUNE, MAY, create_dataframe
from tests.compare import rows
from tests.running import MIN_PARTITION_SIZE, setting

DECLARED_SCHEMA = StructType().add("id", LongType()).add("amount", DecimalType(18, 2))


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def create_monthly_df(spark, *records):
    return create_dataframe(spark, records, "month date, n long")


def test_conform_lowercases_column_names_and_widens_types(spark):
    source_df = spark.range(1).selectExpr("1.5 AS Amount", "'x' AS extra", "7 AS ID")
    conformed_df = conform(source_df, DECLARED_SCHEMA, "source")
    assert conformed_df.dtypes == [("id", "bigint"), ("amount", "decimal(18,2)")]
    assert rows(conformed_df) == [(7, 1.5)]


def test_conform_reports_all_missing_columns_and_type_mismatches(spark):
    with pytest.raises(
        SchemaError, match="source: id is absent; amount is string, not decimal"
    ):
        conform(spark.range(1).selectExpr("'1.5' AS amount"), DECLARED_SCHEMA, "source")


@pytest.mark.parametrize(
    "text", ["scores", ".scores", "db.", "db.a; DROP TABLE b", "db.a`b"]
)
def test_table_parse_rejects_invalid_names(text):
    with pytest.raises(ValueError, match="name of letters"):
        Table.parse(text)


def test_read_table_raises_on_missing_table(spark, database):
    with pytest.raises(LookupError, match="nothing"):
        read_table(spark, Table(database, "nothing"))


def test_write_parquet_compacts_files_and_does_not_overwrite_by_default(
    spark, tmp_path
):
    written_df = files.write_parquet(spark.range(0, 1000, 1, 20), str(tmp_path / "out"))
    assert (written_df.count(), len(written_df.inputFiles())) == (1000, 1)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.write_parquet(spark.range(1), str(tmp_path / "out"))


def test_orc_table_uses_warehouse_compression_and_index_stride(spark, database):
    written_df = replace_table(spark.range(0, 1000, 1, 20), Table(database, "t"), ORC)
    (file_path,) = list_input_files(written_df)
    orc_file = orc.ORCFile(file_path)
    assert (orc_file.compression, orc_file.row_index_stride, orc_file.nrows) == (
        "ZLIB",
        100_000,
        1000,
    )


def test_replace_table_avoids_small_files_with_default_session_config(
    spark, data_dir, database
):
    transactions_df = read_source_table(
        spark, str(Path(data_dir).with_name("sf0.1")), "equip_txn"
    )
    assert (
        len(list_input_files(replace_table(transactions_df, Table(database, "t"), ORC)))
        == 1
    )
    assert spark.conf.get(files.PARALLELISM_FIRST) == "true"


def test_failed_write_preserves_existing_table_and_leaves_no_staging_table(
    spark, database
):
    table = Table(database, "t")
    replace_table(spark.range(2), table)
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) id"),
            table,
        )
    assert rows(read_table(spark, table)) == [(0,), (1,)]
    assert spark.sql(f"SHOW TABLES IN {database}").count() == 1


def test_replace_table_supports_reading_from_target_table(spark, database):
    table = Table(database, "t")
    original_df = replace_table(spark.range(3), table)
    assert rows(replace_table(original_df.where("id > 1"), table)) == [(2,)]


def test_scratch_database_cleanup_preserves_result_and_source_files(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "t.parquet"))
    result_df = run_in_scratch_database(
        spark,
        str(tmp_path),
        ["t"],
        lambda db_name: spark.sql(f"SELECT '{db_name}' FROM {db_name}.t"),
    )
    assert not spark.catalog.databaseExists(result_df.first()[0])
    assert spark.read.parquet(str(tmp_path / "t.parquet")).count() == 1


def test_replace_table_drops_previous_schema_and_properties(spark, database):
    table = Table(database, "t")
    spark.range(5).write.saveAsTable(str(table))
    set_property(spark, table, "note", "it's finished")
    assert get_property(spark, table, "note") == "it's finished"
    assert rows(replace_table(create_monthly_df(spark, (MAY, 1)), table)) == [(MAY, 1)]
    assert get_property(spark, table, "note") is None


def test_replace_table_handles_orphaned_files_at_table_location(spark, database):
    table = Table(database, "t")
    spark.range(5).write.parquet(f"{spark.catalog.getDatabase(database).locationUri}/t")
    assert rows(replace_table(spark.range(2), table)) == [(0,), (1,)]


def test_replace_partitions_overwrites_only_partitions_in_input(spark, database):
    table = Table(database, "t")
    replace_partitions(
        create_monthly_df(spark, (APRIL, 1), (MAY, 2), (MAY, 3)), table, "month", ORC
    )
    for _ in range(2):
        written_df = replace_partitions(
            create_monthly_df(spark, (MAY, 4), (JUNE, 5)), table, "month", ORC
        )
        assert rows(written_df) == [(APRIL, 1), (MAY, 4), (JUNE, 5)]


def test_replace_partitions_rejects_unpartitioned_table(spark, database):
    table = Table(database, "t")
    replace_table(create_monthly_df(spark, (APRIL, 1)), table)
    with pytest.raises(ValueError, match="partitioned by month"):
        replace_partitions(create_monthly_df(spark, (MAY, 2)), table, "month")
    assert rows(read_table(spark, table)) == [(APRIL, 1)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_uri = scratch_folder(spark, "a")
    second_uri = scratch_folder(spark, "a")
    assert first_uri != second_uri
    assert urlparse(first_uri).path.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_file_compaction_preserves_aggregation_parallelism(spark, tmp_path):
    counts_df = (
        spark.range(0, 20_000, 1, 4)
        .selectExpr("id % 10000 AS key")
        .groupBy("key")
        .count()
    )
    with_partition_id_df = counts_df.selectExpr("*", "spark_partition_id() AS task")
    with setting(spark, MIN_PARTITION_SIZE, "1k"):
        written_df = files.write_parquet(with_partition_id_df, str(tmp_path / "out"))
    assert (written_df.where("count = 2").count(), len(written_df.inputFiles())) == (
        10_000,
        1,
    )
    assert written_df.select("task").distinct().count() > 1
