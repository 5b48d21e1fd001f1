"""Aggregation queries: counts, sums, medians and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.numbers import parse_number
from propensa.operators import bands, metrics, ranking
from propensa.plans import cohorts, features
from propensa.plans.monitoring import SCORE_COLUMN
from propensa.plans.rules import ACCOUNT_KEYS, CHANNEL_COLUMN, LABEL_COLUMN
from propensa.queries import sql_parts as sql
from propensa.queries.evaluation import BANDED_HOLDOUT, MODEL_KEYS, read_holdout
from propensa.queries.inputs import summarize_tables
from propensa.sources.schemas import SCHEMAS_BY_TABLE
from propensa.sources.warehouse import read_source_table

PREVIEW_ROWS = 20


def _read_visits_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_source_table(spark, data_dir, "visits")
    return visits.withColumn("price", parse_number(F.col("item_price_amt")))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's row count, column count and column names as a post-load check."""

    def compute_shape(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(", ".join(df.columns)).alias("column_names"),
        )

    return summarize_tables(spark, data_dir, list(SCHEMAS_BY_TABLE), compute_shape)


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows,
           count(*)::INT AS n_columns,
           string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
    FROM information_schema.columns c WHERE c.table_name = '{name}'"""
    for name in SCHEMAS_BY_TABLE
)


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum accessory revenue and net units by reporting month and channel."""
    amounts = features.accessory_amounts(
        read_source_table(spark, data_dir, "equip_txn")
    )
    return features.sum_amounts(amounts, ["rpt_mth", CHANNEL_COLUMN])


GROUPED_SUM_SQL = f"""
SELECT rpt_mth, sls_dist_chnl_type_cd, {sql.AMOUNT_AGGREGATES}
FROM equip_txn WHERE lower(eqp_class_desc) = 'accessories' GROUP BY 1, 2
"""


def bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer count, row count and lift per *exact* score decile of each candidate model."""
    deciles = bands.with_deciles(
        read_holdout(spark, data_dir), SCORE_COLUMN, MODEL_KEYS, rank_error=0
    )
    return metrics.lift_by_band(deciles, LABEL_COLUMN, "decile", MODEL_KEYS)


BUCKET_TOTALS_SQL = f"""
SELECT *, buyer / nullif(avg(buyer) OVER model, 0) AS lift,
       (sum(decile_count) OVER model)::BIGINT AS base
FROM (
    SELECT score_model_id, score_decile - 1 AS decile, sum(y)::BIGINT AS buyer,
           count(*) AS decile_count
    FROM {BANDED_HOLDOUT} GROUP BY ALL
) WINDOW model AS (PARTITION BY score_model_id)
"""


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean monthly buyer count as a baseline for individual months."""
    buyers = cohorts.monthly_buyers(read_source_table(spark, data_dir, "equip_txn"))
    monthly_counts = buyers.groupBy("rpt_mth").count()
    return monthly_counts.agg(
        F.count("*").alias("n_months"), F.avg("count").alias("mean_buyers")
    )


GLOBAL_AVERAGE_SQL = f"""
SELECT count(DISTINCT rpt_mth) AS n_months, count(*) / nullif(n_months, 0) AS mean_buyers
FROM {sql.BUYERS}
"""


def exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median viewed price per device type, to assess using one imputation value."""
    return ranking.exact_medians(
        _read_visits_with_price(spark, data_dir), "price", ["visit_device_type"]
    )


EXACT_MEDIAN_SQL = f"""
SELECT visit_device_type, median(price) AS median
FROM (SELECT visit_device_type, {sql.PRICE} AS price FROM visits)
WHERE price IS NOT NULL GROUP BY ALL
"""


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase rate per exact decile of viewed price."""
    deciles = bands.quantile_buckets(
        _read_visits_with_price(spark, data_dir), "price", {"price_decile": 10}
    )
    return deciles.groupBy("price_decile").agg(
        F.count("*").alias("n_visits"), F.avg("flag").alias("purchase_rate")
    )


QUANTILE_BUCKETS_SQL = f"""
WITH priced AS (SELECT price, flag FROM {sql.CLEAN_VISITS} WHERE price IS NOT NULL),
cuts AS (
    SELECT DISTINCT prices[ceil((i / 10) * len(prices))::BIGINT] AS cut
    FROM (SELECT list(price ORDER BY price) AS prices, unnest(range(1, 10)) AS i FROM priced)
)
SELECT price_decile::INT AS price_decile, count(*) AS n_visits, avg(flag) AS purchase_rate
FROM (SELECT flag, (SELECT count(*) FROM cuts WHERE cut <= price) AS price_decile FROM priced)
GROUP BY ALL
"""


def sort_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 accounts by transaction count, to help identify house accounts."""
    transactions = read_source_table(spark, data_dir, "equip_txn")
    counts = transactions.groupBy(*ACCOUNT_KEYS).agg(F.count("*").alias("n_rows"))
    return counts.orderBy(F.desc("n_rows"), *ACCOUNT_KEYS).limit(PREVIEW_ROWS)


SORT_PREVIEW_SQL = """
SELECT cust_id, acct_num, count(*) AS n_rows FROM equip_txn
GROUP BY ALL ORDER BY n_rows DESC, cust_id, acct_num LIMIT 20
"""
