"""Queries that run the standard jobs with custom campaign rules and feature specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.classes import binary_label
from propensa.functions.months import shift_month
from propensa.jobs.boosted_model import publish_scores, train_boosted_model
from propensa.jobs.feature_table import build_feature_table
from propensa.jobs.training_set import build_training_set
from propensa.jobs.validation import validate_last_month
from propensa.ml.preparation import bin_index
from propensa.ml.spec import FeatureSpec
from propensa.plans.features import FEATURES
from propensa.plans.monitoring import SCORE_COLUMN
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN, Campaign
from propensa.queries import sql_parts as sql
from propensa.queries.inputs import (
    BASE_MODEL_ID,
    MODEL_ID,
    RUN_DATE,
    run_in_scratch_database,
)
from propensa.sources.catalog import Table
from propensa.sources.scratch import scratch_folder
from propensa.sources.warehouse import DEFAULT_TABLE_NAMES, Warehouse

# Predict which device buyers will buy an accessory in a store or from a dealer.
IN_STORE_CAMPAIGN = Campaign(
    cohort="eqp_class_desc = 'Device' AND net_sales > 0",
    target="eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd IN ('S', 'I') "
    "AND net_sales > 0",
    population="acct_status_ind IN ('A', 'S')",
)

UNITS_COLUMN = "tot_accssry_purchase"
SPEC_WITHOUT_REVENUE = FeatureSpec(
    keys=ACCOUNT_KEYS,
    label=LABEL_COLUMN,
    categorical=("acct_active_loan_cnt",),
    binned={UNITS_COLUMN: (0, 1, 2, 3)},
    numeric=("total_lines_on_acct", "acct_tenure_mths"),
)


def custom_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an in-store campaign's training, scoring and validation rows, tagged by ``stage``."""

    def run(database: str) -> DataFrame:
        warehouse = Warehouse.in_database(spark, database)
        output_dir = scratch_folder(spark, "set")
        training = build_training_set(
            warehouse, RUN_DATE, output_dir, campaign=IN_STORE_CAMPAIGN
        ).data
        feature_table = Table(database, "features")
        scoring = build_feature_table(
            spark, database, feature_table, RUN_DATE, MODEL_ID, IN_STORE_CAMPAIGN
        ).data
        tables = (
            Table(database, name)
            for name in ("score_history", "equip_txn", "validation")
        )
        validation = validate_last_month(
            spark,
            *tables,
            shift_month(RUN_DATE, 1),
            BASE_MODEL_ID,
            campaign=IN_STORE_CAMPAIGN,
        ).data

        def select_with_stage(name: str, df: DataFrame, *columns) -> DataFrame:
            return df.select(F.lit(name).alias("stage"), *ACCOUNT_KEYS, *columns)

        outcomes = select_with_stage(
            "validation", validation, F.col("target_value").alias("label")
        ).distinct()
        return (
            select_with_stage(
                "training",
                training,
                binary_label(LABEL_COLUMN).alias("label"),
                *FEATURES,
            )
            .unionByName(
                select_with_stage("scoring", scoring, *FEATURES),
                allowMissingColumns=True,
            )
            .unionByName(outcomes, allowMissingColumns=True)
        )

    return run_in_scratch_database(
        spark, data_dir, [*DEFAULT_TABLE_NAMES, "score_history"], run
    )


OWN_RULES_JOB_SQL = f"""
WITH bought AS (
    SELECT cust_id, acct_num, max(pymnt_dt) AS bought_on
    FROM equip_txn WHERE {sql.RUN_MONTH_FILTER} AND {IN_STORE_CAMPAIGN.target} GROUP BY ALL
), open_records AS (
    SELECT * FROM cust_account WHERE acct_term_dt IS NULL OR acct_term_dt > '2021-04-30'
), cohort AS (
    SELECT cust_id, acct_num, max(pymnt_dt) AS joined_on
    FROM equip_txn SEMI JOIN open_records USING (cust_id, acct_num)
    WHERE {sql.RUN_MONTH_FILTER} AND {IN_STORE_CAMPAIGN.cohort} GROUP BY ALL
), staged AS (
    SELECT 'training' AS stage, cust_id, acct_num, coalesce(bought_on = joined_on, 0)::INT AS label
    FROM cohort LEFT JOIN bought USING (cust_id, acct_num)
    UNION SELECT 'scoring', cust_id, acct_num, NULL
    FROM open_records WHERE acct_estb_dt < '2021-05-01' AND {IN_STORE_CAMPAIGN.population}
), base AS (SELECT DISTINCT DATE '2021-05-01' AS run_date, cust_id, acct_num FROM staged)
SELECT * EXCLUDE (run_date) FROM staged JOIN {sql.BASE_WITH_FEATURES} USING (cust_id, acct_num)
UNION BY NAME
SELECT 'validation' AS stage, cust_id, acct_num, (bought_on IS NOT NULL)::INT AS label
FROM score_history LEFT JOIN bought USING (cust_id, acct_num)
WHERE rpt_mth = '2021-05-31' AND score_model_id = 'acc_base_v1'
"""


def custom_feature_spec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model without the revenue feature and return the run month's scores and features."""

    def run(database: str) -> DataFrame:
        warehouse = Warehouse.in_database(spark, database)
        output_dir = scratch_folder(spark, "roles")
        training = build_training_set(
            warehouse, shift_month(RUN_DATE, -1), f"{output_dir}/set"
        ).data
        train_boosted_model(training, f"{output_dir}/model", SPEC_WITHOUT_REVENUE)
        tables = Table(database, "features"), Table(database, "scores")
        features = build_feature_table(
            spark, database, tables[0], RUN_DATE, MODEL_ID
        ).data
        scores = publish_scores(spark, *tables, f"{output_dir}/model").data
        units_bin = bin_index(
            F.col(UNITS_COLUMN), SPEC_WITHOUT_REVENUE.binned[UNITS_COLUMN]
        )
        band_columns = ("score_decile", "score_centile", "high_score_ind")
        return features.join(scores, list(ACCOUNT_KEYS)).select(
            *ACCOUNT_KEYS,
            *SPEC_WITHOUT_REVENUE.categorical,
            units_bin.cast("double").alias(f"{UNITS_COLUMN}_bkt"),
            *SPEC_WITHOUT_REVENUE.numeric,
            SCORE_COLUMN,
            "score_value",
            *band_columns,
        )

    return run_in_scratch_database(spark, data_dir, DEFAULT_TABLE_NAMES, run)
