from __future__ import annotations

import random

import numpy as np
import pytest

from propensa.operators import metrics
from propensa.queries import sql_parts
from propensa.queries.evaluation import lift_table
from tests.builders import NAN, create_dataframe
from tests.compare import to_pandas, assert_same_rows, rows, sql_to_pandas


@pytest.fixture
def counts(spark):
    predictions_df = create_dataframe(
        spark, [(0, 0, 5), (0, 1, 1), (1, 0, 2), (1, 1, 2)], "y int, guess int, n long"
    )
    return metrics.confusion_counts(predictions_df, "y", "guess", weight="n")


def test_classification_metrics_match_hand_computed_values(counts):
    metric_cols = [
        metrics.accuracy(),
        metrics.precision(),
        metrics.recall(),
        metrics.f1(),
    ]
    assert counts.select(
        *metric_cols, metrics.balanced_accuracy()
    ).first() == pytest.approx((0.7, 2 / 3, 0.5, 4 / 7, 2 / 3))


def test_classification_report_includes_macro_and_weighted_averages(counts):
    assert_same_rows(
        rows(metrics.classification_report(counts)),
        [
            ("0", 5 / 7, 5 / 6, 10 / 13, 6),
            ("1", 2 / 3, 1 / 2, 4 / 7, 4),
            ("accuracy", 0.7, 0.7, 0.7, 10),
            ("macro avg", 29 / 42, 2 / 3, 61 / 91, 10),
            ("weighted avg", 73 / 105, 0.7, 314 / 455, 10),
        ],
    )


def test_auc_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(3)
    records = [(rng.randrange(2), rng.choice([0.5, rng.random()])) for _ in range(600)]
    concordance = [
        (a > b) + (a == b) / 2
        for y_a, a in records
        if y_a
        for y_b, b in records
        if not y_b
    ]
    df = create_dataframe(
        spark, [*records, (1, NAN), (0, None)], "y int, p double"
    ).repartition(4)
    assert metrics.roc_auc(df, "y", "p").first().auc == pytest.approx(
        np.mean(concordance), abs=1e-14
    )
    rescaled_df = df.selectExpr("y", "exp(20 * p) - 3 AS p")
    assert metrics.roc_auc(rescaled_df, "y", "p").first().auc == pytest.approx(
        np.mean(concordance)
    )


def test_auc_is_null_without_both_classes(spark):
    result_df = metrics.roc_auc(
        create_dataframe(spark, [(1, 0.2), (1, 0.9)], "y int, p double"), "y", "p"
    )
    assert rows(result_df.select("auc", metrics.balanced_accuracy())) == [(None, None)]


def test_lift_uses_buyer_counts_not_rates(spark):
    deciles_df = create_dataframe(
        spark, [(0, 1), *[(1, 1)] * 3, *[(1, None)] * 6], "decile int, y int"
    )
    lift_df = metrics.lift_by_band(deciles_df, "y", "decile")
    assert rows(lift_df) == [(0, 1, 1, 0.5, 10), (1, 3, 9, 1.5, 10)]


def test_lift_table_has_cutoffs_within_tolerance_and_exact_counts(spark, any_dir):
    result = to_pandas(lift_table(spark, any_dir))
    holdout = sql_to_pandas(any_dir, f"SELECT * FROM {sql_parts.HOLDOUT}")
    all_model_ids = sql_to_pandas(
        any_dir, "SELECT score_model_id FROM holdout_scores"
    ).score_model_id
    assert set(result.score_model_id) == set(holdout.score_model_id)

    for model_id, scores in holdout.groupby("score_model_id"):
        deciles = result[result.score_model_id == model_id].sort_values("decile")
        n, cutoffs = len(scores), deciles.min_p[deciles.decile > 0]
        rank_ranges = [
            ((scores.p < cutoff).sum() + 1, (scores.p <= cutoff).sum())
            for cutoff in cutoffs
        ]
        for target_rank in np.arange(1, 10) * n / 10:
            rank_errors = [
                max(first - target_rank, target_rank - last)
                for first, last in rank_ranges
            ]
            assert min(rank_errors) <= 0.0001 * n + 1
        expected = scores.groupby(np.searchsorted(cutoffs, scores.p, side="right")).y
        assert list(deciles.decile) == list(expected.groups)
        assert list(deciles.decile_count) == list(expected.size())
        assert list(deciles.buyer) == list(expected.sum())
        assert set(deciles.base) == {(all_model_ids == model_id).sum()}
        np.testing.assert_allclose(deciles.lift, deciles.buyer / deciles.buyer.mean())
