from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from propensa.operators import sampling
from propensa.operators.sampling import (
    oversample,
    with_oversampling_counts,
    with_folds,
    with_split,
)
from propensa.queries import sampling as queries
from propensa.queries.steps import combining
from tests.compare import to_pandas, get_physical_plan, rows, sql_to_pandas


def create_labelled_df(spark, negatives: int, positives: int):
    label = F.when(F.col("id") < positives, 1).alias("y")
    return spark.range(negatives + positives).select("id", label)


def get_visit_slices(result, data_dir):
    visits = sql_to_pandas(
        data_dir, "SELECT visit_id, month(visit_ts) AS month FROM visits"
    )
    joined = result.merge(visits, on="visit_id", validate="1:1")
    assert len(joined) == len(visits)
    slices = [
        group for column in ("flag", "month") for _, group in joined.groupby(column)
    ]
    return [*slices, joined[joined.visit_id <= joined.visit_id.median()]]


def test_oversampling_draws_poisson_counts_for_positives_only(spark, data_dir):
    result = to_pandas(queries.oversample_positives(spark, data_dir))
    negatives, positives = (result.copies[result.acc_flag == label] for label in (0, 1))
    assert set(negatives) == {1}
    assert abs(positives.sum() - len(negatives)) <= 4 * math.sqrt(len(negatives))
    assert positives.var() == pytest.approx(len(negatives) / len(positives), rel=0.25)


@pytest.mark.parametrize(("negatives", "positives"), [(400_000, 200), (500, 5000)])
def test_oversampling_balances_very_rare_and_majority_positives(
    spark, negatives, positives
):
    counts_df = with_oversampling_counts(
        create_labelled_df(spark, negatives, positives), ["id"], "y"
    ).where("y = 1")
    total, variance = counts_df.agg(F.sum("copies"), F.variance("copies")).first()
    assert abs(total - negatives) <= 4 * math.sqrt(negatives)
    assert variance == pytest.approx(negatives / positives, rel=0.3)


def test_oversample_replicates_rows_by_sampled_counts(spark):
    df = create_labelled_df(spark, 90, 60)
    counts_df = with_oversampling_counts(df, ["id"], "y").where("copies > 0")
    assert counts_df.count() < 150
    assert rows(oversample(df, ["id"], "y").groupBy("id", "y").count()) == rows(
        counts_df
    )


def test_oversampled_extract_keeps_all_columns_and_matches_sampled_counts(
    spark, odd_dir
):
    counts_df = (
        queries.oversample_positives(spark, odd_dir)
        .where("copies > 0")
        .drop("acc_flag")
    )
    rebalanced_df = combining.oversample(spark, odd_dir)
    assert len(rebalanced_df.columns) == 10
    assert rows(rebalanced_df.groupBy("cust_id", "acct_num").count()) == rows(counts_df)


def test_bootstrap_sample_has_expected_size_and_distinct_account_fraction(
    spark, data_dir
):
    sample = to_pandas(combining.sample_with_replacement(spark, data_dir))
    n_rows = len(sql_to_pandas(data_dir, "SELECT cust_id FROM model_test"))
    assert abs(len(sample) - n_rows) <= 4 * math.sqrt(n_rows)
    n_accounts = len(sample.drop_duplicates(["cust_id", "acct_num"]))
    assert n_accounts / n_rows == pytest.approx(1 - 1 / math.e, abs=0.05)


def test_unstratified_fold_sizes_differ_by_at_most_one(spark, odd_dir):
    sizes = to_pandas(combining.assign_folds(spark, odd_dir)).fold.value_counts()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1


def test_oversampling_raises_without_positives(spark):
    with pytest.raises(ValueError, match="no row has y = 1"):
        with_oversampling_counts(create_labelled_df(spark, 5, 0), ["id"], "y")


@pytest.mark.parametrize("n", [0, 1, 2, 10, 11, 1003])
def test_split_assigns_thirty_percent_rounded_up_to_test_set(spark, n):
    split_df = with_split(spark.range(n), ["id"])
    assert (split_df.count(), split_df.where("split = 'test'").count()) == (
        n,
        -(-3 * n // 10),
    )


def test_split_is_independent_of_label_time_and_id(spark, data_dir):
    split_df = queries.train_test_split(spark, data_dir)
    assert "Exchange" not in get_physical_plan(split_df)
    for subset in get_visit_slices(to_pandas(split_df), data_dir):
        assert abs((subset.split == "test").mean() - 0.3) <= 2.5 / math.sqrt(
            len(subset)
        )


def test_folds_are_stratified_and_independent_of_time_and_id(spark, data_dir):
    result = to_pandas(queries.stratified_folds(spark, data_dir))
    for _, class_rows in result.groupby("flag"):
        sizes = class_rows.fold.value_counts()
        assert set(sizes.index) == set(range(5)) and sizes.max() - sizes.min() <= 1
    for subset in get_visit_slices(result, data_dir):
        fold_fractions = subset.fold.value_counts(normalize=True)
        assert (fold_fractions - 0.2).abs().max() <= 2.5 / math.sqrt(len(subset))


def test_folds_are_balanced_with_string_keys_and_fewer_positives_than_folds(spark):
    df = create_labelled_df(spark, 12, 3).selectExpr(
        "concat('k', id % 4) AS a", "id DIV 4 AS b", "y"
    )
    sizes = to_pandas(with_folds(df, ["a", "b"], "y").groupBy("y", "fold").count())
    assert sorted(sizes["count"][sizes.y == 1]) == [1, 1, 1]
    assert sorted(sizes["count"][sizes.y != 1]) == [2, 2, 2, 3, 3]


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: with_oversampling_counts(df, ["id"], "y", seed),
        lambda df, seed: with_split(df, ["id"], seed=seed),
        lambda df, seed: with_folds(df, ["id"], "y", seed=seed),
    ],
    ids=["copies", "split", "folds"],
)
def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, draw):
    df = create_labelled_df(spark, 400, 100)
    baseline = rows(draw(df, 1))
    assert rows(draw(df.orderBy(F.desc("id")).repartition(5), 1)) == baseline
    assert rows(draw(df, 2)) != baseline


@pytest.mark.parametrize(
    ("positives", "kept"), [(300, 30), (1, 1), (0, 0), (1000, 100)]
)
def test_stratified_sample_preserves_class_proportions_and_rare_classes(
    spark, positives, kept
):
    df = create_labelled_df(spark, 1000 - positives, positives)
    sample_df, n_rows = sampling.stratified_sample(df, ["id"], "y", 100, seed=1)
    assert n_rows == 100 and sampling.count_classes(sample_df, "y") == (
        100 - kept,
        kept,
    )


def test_oversample_distributes_rare_positive_copies_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "MAX_RUN", 100)
    positives_df = oversample(create_labelled_df(spark, 5000, 1), ["id"], "y").where(
        "y = 1"
    )
    sizes = [
        n for _, n in positives_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == pytest.approx(5000, rel=0.1) and max(sizes) < 5000 / 3
