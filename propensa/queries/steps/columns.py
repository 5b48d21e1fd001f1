"""Queries that select, rename and derive columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.classes import binary_label
from propensa.ml.preparation import FixedBins, NumericImputer
from propensa.ml.spec import ACCOUNT_EXTRACT_SPEC, FeatureSpec
from propensa.operators import bands
from propensa.plans import cohorts, features
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN
from propensa.queries import sql_parts as sql
from propensa.queries.inputs import MODEL_ID, RUN_DATE
from propensa.sources.warehouse import read_source_table


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select published scores with clearer aliases, since ``score_value`` holds the predicted class."""
    return read_source_table(spark, data_dir, "score_history").select(
        "score_model_id",
        "rpt_mth",
        *ACCOUNT_KEYS,
        F.col("orig_score_value").alias("probability"),
        F.col("score_value").alias("prediction"),
    )


PROJECT_SQL = """
SELECT score_model_id, rpt_mth, cust_id, acct_num, orig_score_value AS probability,
       score_value AS prediction
FROM score_history
"""


def add_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts to score in the run month, with constant run metadata columns."""
    accounts = cohorts.scoring_accounts(
        read_source_table(spark, data_dir, "cust_account"), RUN_DATE
    )
    return accounts.select(
        *ACCOUNT_KEYS, *features.run_metadata_columns(RUN_DATE, MODEL_ID)
    )


STAMP_CONSTANTS_SQL = f"""
SELECT DISTINCT cust_id, acct_num, 'acc_next_v3' AS score_model_id, 'P' AS score_type,
       DATE '2021-05-31' AS rpt_mth
FROM {sql.POPULATION}
"""


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's ingestion lag in days and flag loads after its reporting month."""
    load_date = F.col("load_ts").cast("date")
    return read_source_table(spark, data_dir, "equip_txn").select(
        *ACCOUNT_KEYS,
        "rpt_mth",
        F.datediff(load_date, "pymnt_dt").alias("days_to_arrive"),
        (load_date > F.last_day("rpt_mth")).alias("missed_close"),
    )


DERIVE_COLUMNS_SQL = """
SELECT cust_id, acct_num, rpt_mth, (load_ts::DATE - pymnt_dt)::INT AS days_to_arrive,
       load_ts >= last_day(rpt_mth) + 1 AS missed_close
FROM equip_txn
"""


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the publishing metadata from the scoring input, leaving the columns passed to the model."""
    scoring_df = read_source_table(spark, data_dir, "score_input")
    return scoring_df.drop(
        "sor_id", "area_cd", "score_model_id", "score_type", "rpt_mth"
    )


DROP_COLUMNS_SQL = """
SELECT * EXCLUDE (sor_id, area_cd, score_model_id, score_type, rpt_mth) FROM score_input
"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename snapshot columns to their feature names."""
    column_mapping = {
        source: feature for feature, source in features.SNAPSHOT_FEATURES.items()
    }
    return read_source_table(spark, data_dir, "cust_snapshot").withColumnsRenamed(
        column_mapping
    )


RENAME_COLUMNS_SQL = (
    "SELECT * RENAME (acct_tenure_mnths AS acct_tenure_mths) FROM cust_snapshot"
)


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the test extract's keys, then its numeric and categorical features, inferred by type."""
    test_df = read_source_table(spark, data_dir, "model_test")
    spec = FeatureSpec.infer(test_df.schema, ACCOUNT_KEYS, LABEL_COLUMN)
    return test_df.select(*spec.keys, *spec.numeric, *spec.categorical)


FEATURE_ROLES_SQL = "SELECT * EXCLUDE (acc_flag) FROM model_test"


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training account's raw label and its binary label, with nulls mapped to 0."""
    label = binary_label(LABEL_COLUMN).cast("double").alias("label")
    return read_source_table(spark, data_dir, "model_train").select(
        *ACCOUNT_KEYS, LABEL_COLUMN, label
    )


DEFAULT_LABEL_SQL = """
SELECT cust_id, acct_num, acc_flag, coalesce(acc_flag, 0)::DOUBLE AS label FROM model_train
"""


def impute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing training recency values (no prior event) with the column maximum."""
    columns = list(ACCOUNT_EXTRACT_SPEC.numeric)
    recency_df = read_source_table(spark, data_dir, "model_train").select(
        *ACCOUNT_KEYS, *columns
    )
    return (
        NumericImputer(columns=columns, strategy="max")
        .fit(recency_df)
        .transform(recency_df)
    )


IMPUTE_MAX_SQL = """
SELECT cust_id, acct_num, coalesce(COLUMNS('recency'), max(COLUMNS('recency')) OVER ())
FROM (SELECT cust_id, acct_num, if(isnan(COLUMNS('recency')), NULL, COLUMNS('recency'))
      FROM model_train)
"""


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training accounts and buyers per bin pair to check that the edges separate the classes."""
    binned_df = FixedBins(edges=dict(ACCOUNT_EXTRACT_SPEC.binned)).transform(
        read_source_table(spark, data_dir, "model_train")
    )
    return binned_df.groupBy(
        *(f"{column}_bkt" for column in ACCOUNT_EXTRACT_SPEC.binned)
    ).agg(
        F.count("*").alias("n_accounts"),
        F.sum(binary_label(LABEL_COLUMN)).alias("n_buyers"),
    )


BUCKETIZE_SQL = """
SELECT least(greatest(freq_acc_upg_acc_2yrs + 1, 0), 3)::DOUBLE AS freq_acc_upg_acc_2yrs_bkt,
       least(greatest(tot_accsry_purchse + 1, 0), 4)::DOUBLE AS tot_accsry_purchse_bkt,
       count(*) AS n_accounts, count(*) FILTER (acc_flag = 1) AS n_buyers
FROM model_train GROUP BY ALL
"""


def high_score_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published scores whose campaign flag does not match their centile, with the expected flag."""
    scores = read_source_table(spark, data_dir, "score_history")
    flagged_df = scores.withColumn(
        "right_flag", bands.high_score_flag(F.col("score_centile"))
    )
    return flagged_df.where(~F.col("right_flag").eqNullSafe(F.col("high_score_ind")))


HIGH_SCORE_FLAG_SQL = """
SELECT *, if(score_centile > 75, 'Y', 'N') AS right_flag
FROM score_history WHERE right_flag IS DISTINCT FROM high_score_ind
"""
