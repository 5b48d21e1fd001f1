"""Profiling and preprocessing queries for the account extracts used by the boosted model."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.ml import profile
from propensa.ml.bundle import load_model, save_model
from propensa.ml.preparation import (
    build_binned_feature_pipeline,
    build_binning_pipeline,
)
from propensa.ml.relevance import compute_correlations
from propensa.ml.spec import ACCOUNT_EXTRACT_SPEC as SPEC
from propensa.operators.cells import FEATURES
from propensa.queries.inputs import summarize_tables
from propensa.sources.scratch import scratch_folder
from propensa.sources.warehouse import read_source_table

_IMPUTED_RECENCIES = ", ".join(
    f"if({column} IS NULL OR isnan({column}), (SELECT max({column}) FROM model_train WHERE NOT isnan({column})), {column})"
    f" AS {column}"
    for column in SPEC.numeric
)

_BINS = """
    least(greatest(freq_acc_upg_acc_2yrs + 1, 0), 3)::DOUBLE AS freq_acc_upg_acc_2yrs_bkt,
    least(greatest(tot_accsry_purchse + 1, 0), 4)::DOUBLE AS tot_accsry_purchse_bkt"""

_BOTH_EXTRACTS = """(
    SELECT *, true AS is_train FROM model_train
    UNION ALL BY NAME SELECT *, false AS is_train FROM score_input
)"""


def _read_training_and_scoring(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source_table(spark, data_dir, "model_train"), read_source_table(
        spark, data_dir, "score_input"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both labelled extracts: each column's role, missing count and distinct count."""
    return summarize_tables(
        spark,
        data_dir,
        ["model_train", "model_test"],
        lambda extract: profile.profile_columns(extract, SPEC.keys, SPEC.label),
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{role}' AS role,
           count(*) AS n_rows, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct
    FROM (SELECT {column if role == "categorical" else f"if(isnan({column}), NULL, {column})"} AS v
          FROM {table})"""
    for table in ("model_train", "model_test")
    for column, role in {
        **SPEC.roles(),
        **dict.fromkeys(SPEC.binned, "numeric"),
    }.items()
)


def recency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the three recency features, up to the maximum imputed for "never"."""
    return profile.approx_quantiles(
        read_source_table(spark, data_dir, "model_train"), SPEC.numeric
    )


def prepare_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training extract with a binary label, imputed recencies and binned counts.

    The fitted pipeline is saved because scoring must use the same imputation values.
    """
    training = read_source_table(spark, data_dir, "model_train")
    pipeline_model = build_binning_pipeline(SPEC).fit(training)
    save_model(spark, pipeline_model, scratch_folder(spark, "preparation"))
    return pipeline_model.transform(training)


PREPARE_BINNED_SQL = f"""
SELECT cust_id, acct_num, {_IMPUTED_RECENCIES}, segment, device_family,
       coalesce(acc_flag, 0)::DOUBLE AS acc_flag, {_BINS}
FROM model_train
"""


_CORRELATION_COLUMNS = [
    *SPEC.numeric,
    *(f"{name}_bkt" for name in SPEC.binned),
    SPEC.label,
]


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the preprocessed numeric features and the label to detect redundancy or leakage."""
    training = read_source_table(spark, data_dir, "model_train")
    return compute_correlations(
        build_binning_pipeline(SPEC).fit(training).transform(training),
        _CORRELATION_COLUMNS,
    )


FEATURE_CORRELATION_SQL = f"""
WITH ranked AS (
    SELECT cust_id, acct_num, name, v,
           rank() OVER (PARTITION BY name ORDER BY v)
               + (count(*) OVER (PARTITION BY name, v) - 1) / 2 AS r
    FROM ({PREPARE_BINNED_SQL}) UNPIVOT (v FOR name IN ({", ".join(_CORRELATION_COLUMNS)}))
), finite AS (SELECT *, if(isfinite(v), v, NULL) AS f FROM ranked)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows,
       if(count(a.f + b.f) = count(*), nullif(corr(a.f, b.f), 'NaN'::DOUBLE), NULL) AS pearson,
       nullif(corr(a.r, b.r), 'NaN'::DOUBLE) AS spearman
FROM finite a JOIN finite b USING (cust_id, acct_num) WHERE a.name < b.name GROUP BY ALL
"""


def prepare_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and bin the scoring data with a saved and reloaded pipeline fit on training data."""
    training, scoring = _read_training_and_scoring(spark, data_dir)
    path = scratch_folder(spark, "preparation")
    save_model(spark, build_binning_pipeline(SPEC).fit(training), path)
    features = scoring.select(
        *SPEC.keys, *SPEC.numeric, *SPEC.categorical, *SPEC.binned
    )
    return load_model(spark, path).transform(features)


PREPARE_SCORING_ROWS_SQL = f"""
SELECT cust_id, acct_num, {_IMPUTED_RECENCIES}, segment, device_family, {_BINS} FROM score_input
"""


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's index and account counts, including categories unseen in training."""
    return profile.category_coverage(
        *_read_training_and_scoring(spark, data_dir), SPEC.categorical
    )


INDEX_CATEGORIES_SQL = f"""
SELECT feature, category,
       if(learned, rank() OVER (PARTITION BY feature, learned ORDER BY n_train DESC, category) - 1,
          count(*) FILTER (learned) OVER (PARTITION BY feature))::INT AS category_index,
       n_train, n_scoring
FROM (
    SELECT feature, category, count(*) FILTER (is_train) AS n_train,
           count(*) FILTER (NOT is_train) AS n_scoring,
           n_train > 0 AND category IS NOT NULL AS learned
    FROM {_BOTH_EXTRACTS} UNPIVOT INCLUDE NULLS (category FOR feature IN (segment, device_family))
    GROUP BY feature, category
)
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the boosted model's seven-element feature vector for each account to score."""
    training, scoring = _read_training_and_scoring(spark, data_dir)
    prepared = build_binned_feature_pipeline(SPEC).fit(training).transform(scoring)
    return prepared.select(*SPEC.keys, vector_to_array(F.col(FEATURES)).alias(FEATURES))


ASSEMBLE_FEATURES_SQL = f"""
WITH indexes AS ({INDEX_CATEGORIES_SQL})
SELECT cust_id, acct_num,
       [s.category_index, d.category_index, freq_acc_upg_acc_2yrs_bkt, tot_accsry_purchse_bkt,
        recency_acc_dig, recency_dig_2yr, acc_recency_mf]::DOUBLE[] AS features
FROM ({PREPARE_SCORING_ROWS_SQL})
JOIN indexes s ON s.feature = 'segment' AND s.category IS NOT DISTINCT FROM segment
JOIN indexes d ON d.feature = 'device_family' AND d.category IS NOT DISTINCT FROM device_family
"""


def feature_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and scoring feature distributions to detect drift."""
    return profile.compare_feature_distributions(
        *_read_training_and_scoring(spark, data_dir), SPEC
    )


_IMPUTATION_CASES = ", ".join(f"""CASE WHEN {column} IS NULL OR isnan({column}) THEN 0
             WHEN {column} > (SELECT max({column}) FROM model_train WHERE NOT isnan({column})) THEN 2
             ELSE 1 END AS {column}""" for column in SPEC.numeric)

FEATURE_MIX_SHIFT_SQL = f"""
SELECT replace(name, '_bkt', '') AS feature, value::INT AS bin,
       count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_scoring,
       100 * n_train / (SELECT count(*) FROM model_train) AS train_pct,
       100 * n_scoring / (SELECT count(*) FROM score_input) AS scoring_pct
FROM (
    UNPIVOT (SELECT is_train, {_IMPUTATION_CASES}, {_BINS} FROM {_BOTH_EXTRACTS})
    ON COLUMNS(* EXCLUDE (is_train))
) GROUP BY name, value
"""
