"""The three raw tables that labels and features are built from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propensa.sources import schemas
from propensa.sources.catalog import Table, read_table
from propensa.sources.files import read_parquet

DEFAULT_TABLE_NAMES = ("equip_txn", "cust_account", "cust_snapshot")


def read_source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the schema declared for that table."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", schemas.SCHEMAS_BY_TABLE[name]
    )


@dataclass(frozen=True)
class Warehouse:
    """Sale and return transactions, account records, and monthly customer snapshots."""

    transactions: DataFrame
    accounts: DataFrame
    snapshots: DataFrame

    @classmethod
    def from_tables(
        cls, spark: SparkSession, transactions: Table, accounts: Table, snapshots: Table
    ) -> Warehouse:
        """Read the three given catalog tables. Campaign rules may reference undeclared columns."""
        return cls(
            read_table(spark, transactions, schemas.TRANSACTIONS, keep_others=True),
            read_table(spark, accounts, schemas.ACCOUNTS, keep_others=True),
            read_table(spark, snapshots, schemas.SNAPSHOTS),
        )

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> Warehouse:
        """Read the tables from a database using their default names."""
        return cls.from_tables(
            spark, *(Table(database, name) for name in DEFAULT_TABLE_NAMES)
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Read the tables from a directory of Parquet data using their default names."""
        return cls(
            *(read_source_table(spark, data_dir, name) for name in DEFAULT_TABLE_NAMES)
        )
