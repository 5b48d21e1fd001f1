from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.jobs import boosted_model
from propensa.ml.bundle import load_model, score
from propensa.ml.spec import ACCOUNT_EXTRACT_SPEC as SPEC
from propensa.queries.account_extracts import PREPARE_BINNED_SQL
from propensa.queries.campaigns import custom_feature_spec_job
from propensa.queries.features import (
    SCORING_FEATURES_SQL,
    TRAINING_DATASET_BACKFILL_SQL,
)
from propensa.queries.streams import stream_account_scoring
from propensa.sources.catalog import read_table
from propensa.sources.warehouse import read_source_table
from tests.compare import to_pandas, auc, best_single_feature_auc, rows, sql_to_pandas

KEYS = list(SPEC.keys)
SINGLE_FEATURES = [*SPEC.numeric, *(f"{name}_bkt" for name in SPEC.binned)]


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("boosted"))


@pytest.fixture(scope="module")
def trained(spark, data_dir, model_path):
    return boosted_model.train_boosted_model(
        read_source_table(spark, data_dir, "model_train"), model_path
    )


@pytest.fixture(scope="module")
def saved(spark, trained, model_path):
    return load_model(spark, model_path)


@pytest.fixture(scope="module")
def held_out(spark, data_dir, saved):
    scored_df = score(saved, read_source_table(spark, data_dir, "model_test"))
    return to_pandas(
        scored_df.select(*KEYS, "acc_flag", "probability", *SINGLE_FEATURES)
    )


@pytest.fixture(scope="module")
def this_month(spark, data_dir, saved):
    scored_df = score(saved, read_source_table(spark, data_dir, "score_input"))
    return rows(scored_df.select(*KEYS, "probability"))


def test_saved_model_has_expected_hyperparameters(saved):
    gbt_model = saved.stages[-1]
    assert (
        gbt_model.getNumTrees,
        gbt_model.getMaxDepth(),
        gbt_model.getLossType(),
    ) == (50, 4, "logistic")


def test_training_beats_single_feature_auc_and_reports_balanced_classes(
    trained, data_dir
):
    predictions_pdf = to_pandas(trained.data)
    prepared_pdf = sql_to_pandas(data_dir, PREPARE_BINNED_SQL)
    assert len(
        predictions_pdf.merge(prepared_pdf, on=[*KEYS, "acc_flag"], validate="1:1")
    ) == len(prepared_pdf)
    assert (predictions_pdf.prediction == (predictions_pdf.probability > 0.5)).all()
    baseline_auc = best_single_feature_auc(prepared_pdf, "acc_flag", SINGLE_FEATURES)
    assert auc(predictions_pdf.acc_flag, predictions_pdf.probability) > baseline_auc

    negatives, positives = trained.reports["rebalanced class mix"]
    assert negatives["cnt_per_group"] == (prepared_pdf.acc_flag == 0).sum()
    assert positives["pct_of_total"] == pytest.approx(50, abs=2)
    assert trained.reports["rebalanced confusion"][0]["auc_hard"] > 0.7
    assert len(trained.reports["rebalanced classes"]) == 5


def test_model_generalizes_to_holdout_accounts(spark, data_dir, model_path, held_out):
    test_df, train_df = (
        read_source_table(spark, data_dir, name)
        for name in ("model_test", "model_train")
    )
    result = boosted_model.evaluate_boosted_model(test_df, model_path, train_df)
    predictions_pdf = to_pandas(result.data).sort_values("probability")
    reports = result.reports
    holdout_auc = auc(predictions_pdf.acc_flag, predictions_pdf.probability)
    assert (
        holdout_auc
        >= best_single_feature_auc(held_out, "acc_flag", SINGLE_FEATURES) - 0.02
    )
    assert reports["test auc"][0]["auc"] == pytest.approx(holdout_auc)
    assert predictions_pdf.decile.is_monotonic_increasing and len(
        predictions_pdf
    ) == len(held_out)
    assert [row["decile"] for row in reports["test lift"]] == list(range(9, -1, -1))
    assert reports["test lift"][0]["lift"] > 2
    assert reports["training shape"] == [{"rows": train_df.count(), "columns": 10}]


def test_holdout_labels_do_not_leak_into_probabilities(
    spark, data_dir, model_path, held_out
):
    test_df = read_source_table(spark, data_dir, "model_test")
    flipped_df = test_df.withColumn("acc_flag", 1 - F.coalesce("acc_flag", F.lit(0)))
    predictions_pdf = to_pandas(
        boosted_model.evaluate_boosted_model(flipped_df, model_path).data
    )
    joined_pdf = predictions_pdf.merge(held_out, on=KEYS, validate="1:1")
    assert (joined_pdf.acc_flag_x != joined_pdf.acc_flag_y).all()
    assert (joined_pdf.probability_x == joined_pdf.probability_y).all()
