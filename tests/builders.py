"""Builders for small source tables. Tests set only the relevant fields; the rest use defaults."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propensa.sources import schemas
from propensa.sources.warehouse import Warehouse

APRIL = date(2021, 4, 1)
MAY = date(2021, 5, 1)
JUNE = date(2021, 6, 1)
NAN = float("nan")


def create_dataframe(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write each table's records to ``<table>.parquet`` using its declared schema."""
    for name, records in tables.items():
        table = pa.Table.from_pylist(
            records, to_arrow_schema(schemas.SCHEMAS_BY_TABLE[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def item(
    cust_id: int, payment_date: str | None, price: float | None = 10, **other
) -> dict:
    """Build an online accessory sale record, booked in the month it was paid."""
    parsed_date = date.fromisoformat(payment_date) if payment_date else None
    return {
        "cust_id": cust_id,
        "acct_num": 1,
        "pymnt_dt": parsed_date,
        "rpt_mth": (parsed_date or MAY).replace(day=1),
        "fin_upg_flag": "N",
        "eqp_class_desc": "Accessories",
        "sls_dist_chnl_type_cd": "N",
        "item_price_amt": None if price is None else Decimal(str(price)),
        "net_sales": 1,
        "item_desc": "case",
        "load_ts": datetime.combine(parsed_date or MAY, datetime.min.time()),
        **other,
    }


def make_upgrade(cust_id: int, payment_date: str | None, **other) -> dict:
    """Build a financed device upgrade record."""
    return item(
        cust_id,
        payment_date,
        **{"fin_upg_flag": "Y", "eqp_class_desc": "Device", **other},
    )


def account(cust_id: int, **other) -> dict:
    """Build a record for a long-standing, open, active account in the main billing system."""
    return {
        "cust_id": cust_id,
        "acct_num": 1,
        "sor_id": "V",
        "home_area_cd": "K01",
        "acct_status_ind": "A",
        "acct_estb_dt": date(2015, 1, 1),
        **other,
    }


def snapshot(
    cust_id: int,
    n_lines: int | None,
    n_loans: int | None,
    tenure_months: int | None,
    **other,
) -> dict:
    """Build a valid April snapshot record."""
    return {
        "cust_id": cust_id,
        "rpt_mth": APRIL,
        "base_mth": APRIL,
        "total_lines_on_acct": n_lines,
        "acct_active_loan_cnt": n_loans,
        "acct_tenure_mnths": tenure_months,
        **other,
    }


def published(cust_id: int, **other) -> dict:
    """Build a published record with a mid-range May score from the base model."""
    return {
        "sor_id": "V",
        "cust_id": cust_id,
        "acct_num": 1,
        "rpt_mth": date(2021, 5, 31),
        "score_model_id": "acc_base_v1",
        "score_value": 0.0,
        "score_decile": 5,
        "score_centile": 50,
        "area_cd": "K01",
        "score_type": "P",
        "orig_score_value": 0.25,
        "high_score_ind": "N",
        **other,
    }


def warehouse(
    spark: SparkSession, transactions=(), accounts=(), snapshots=()
) -> Warehouse:
    """Build a ``Warehouse`` from raw transaction, account and snapshot records."""
    return Warehouse(
        create_dataframe(spark, transactions, schemas.TRANSACTIONS),
        create_dataframe(spark, accounts, schemas.ACCOUNTS),
        create_dataframe(spark, snapshots, schemas.SNAPSHOTS),
    )
