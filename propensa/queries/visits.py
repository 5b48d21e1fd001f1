"""Imputation and target encoding of web-shop visits for the random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.ml.bundle import load_model, save_model
from propensa.ml.preparation import (
    MISSING_CATEGORY,
    build_encoded_feature_pipeline,
    build_imputation_pipeline,
)
from propensa.ml.spec import VISITS_SPEC as SPEC
from propensa.operators import categories
from propensa.queries import sql_parts as sql
from propensa.queries.inputs import split_visits_at_run_date
from propensa.sources.scratch import scratch_folder
from propensa.sources.warehouse import read_source_table

N_FOLDS = 5

_KEY_AND_FEATURES = (*SPEC.keys, *SPEC.numeric, *SPEC.categorical)


def _categorical_select_sql(template: str) -> str:
    return ", ".join(
        f"{template.format(c=column)} AS {column}" for column in SPEC.categorical
    )


def _read_visits_with_filled_categories(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return read_source_table(spark, data_dir, "visits").fillna(
        MISSING_CATEGORY, list(SPEC.categorical)
    )


def impute_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null or invalid prices with the exact median, and null categories with a sentinel."""
    visits = read_source_table(spark, data_dir, "visits")
    imputed = build_imputation_pipeline(SPEC).fit(visits).transform(visits)
    return imputed.select(*_KEY_AND_FEATURES, F.col(SPEC.label).cast("int"))


IMPUTE_VISITS_SQL = f"""
SELECT visit_id, coalesce(price, median(price) OVER ()) AS item_price_amt,
       {_categorical_select_sql("{c}")}, flag
FROM {sql.CLEAN_VISITS}
"""


def target_encoding_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase rate and visit count for each category value."""
    rates = categories.category_rates(
        _read_visits_with_filled_categories(spark, data_dir),
        SPEC.categorical,
        SPEC.label,
    )
    return rates.withColumnsRenamed({"n_rows": "n_visits", "rate": "mean_flag"})


TARGET_ENCODING_MAP_SQL = f"""
SELECT feature, category, count(*) AS n_visits, sum(flag)::BIGINT AS n_positive,
       avg(flag) AS mean_flag
FROM {sql.CLEAN_VISITS} UNPIVOT (category FOR feature IN ({", ".join(SPEC.categorical)}))
GROUP BY ALL
"""


def prepare_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric visit features by imputing the price and target-encoding the categories."""
    visits = read_source_table(spark, data_dir, "visits")
    encoded = build_encoded_feature_pipeline(SPEC).fit(visits).transform(visits)
    return encoded.select(*_KEY_AND_FEATURES, F.col(SPEC.label).cast("int"))


PREPARE_ENCODED_SQL = f"""
SELECT visit_id, coalesce(price, median(price) OVER ()) AS item_price_amt,
       {_categorical_select_sql("avg(flag) OVER (PARTITION BY {c})")}, flag
FROM {sql.CLEAN_VISITS}
"""


def encode_new_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pipeline on earlier visits, save and reload it, then encode this month's visits."""
    train_visits, new_visits = split_visits_at_run_date(spark, data_dir)
    model_path = scratch_folder(spark, "encoding")
    save_model(
        spark, build_encoded_feature_pipeline(SPEC).fit(train_visits), model_path
    )
    encoded = load_model(spark, model_path).transform(new_visits.drop(SPEC.label))
    return encoded.select(*_KEY_AND_FEATURES, "n_unseen")


_TRAINING_RATE = """coalesce(
    (SELECT avg(e.flag) FROM earlier e WHERE e.{c} = v.{c}), (SELECT avg(flag) FROM earlier))"""

ENCODE_NEW_VISITS_SQL = f"""
WITH earlier AS (SELECT * FROM {sql.CLEAN_VISITS} WHERE visit_ts < '2021-05-01')
SELECT visit_id, coalesce(price, (SELECT median(price) FROM earlier)) AS item_price_amt,
       {_categorical_select_sql(_TRAINING_RATE)},
       {" + ".join(f"(v.{c} NOT IN (SELECT {c} FROM earlier))::INT" for c in SPEC.categorical)}
           AS n_unseen
FROM {sql.CLEAN_VISITS} v WHERE visit_ts >= '2021-05-01'
"""


def out_of_fold_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply out-of-fold target encoding to prevent target leakage through rare categories."""
    fold = F.pmod("visit_id", N_FOLDS).cast("int")
    visits = _read_visits_with_filled_categories(spark, data_dir).withColumn(
        "fold", fold
    )
    encoded = categories.out_of_fold_rates(
        visits, SPEC.categorical, SPEC.label, N_FOLDS
    )
    return encoded.select(*SPEC.keys, "fold", *SPEC.categorical, SPEC.label)


_OTHER_FOLDS_WINDOW = """
    ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"""

_OUT_OF_FOLD_RATE = f"""coalesce(
    avg(flag) OVER (PARTITION BY {{c}} {_OTHER_FOLDS_WINDOW}), avg(flag) OVER ({_OTHER_FOLDS_WINDOW}))"""

OUT_OF_FOLD_ENCODING_SQL = f"""
SELECT visit_id, fold, {_categorical_select_sql(_OUT_OF_FOLD_RATE)}, flag
FROM (SELECT *, ((visit_id % 5 + 5) % 5)::INT AS fold FROM {sql.CLEAN_VISITS})
"""
