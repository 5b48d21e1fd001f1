from __future__ import annotations

import math
import random
import statistics

import pytest
from hypothesis import settings
from pyspark.sql import functions as F
from propensa.operators.ranking import (
    RANGE_COL,
    exact_medians,
    with_row_number,
    with_value_ranges,
)
from tests.builders import NAN, create_dataframe
from tests.compare import rows


def values(spark, numbers):
    return create_dataframe(spark, [(n,) for n in numbers], "p double")


def exact_median(df, column):
    return exact_medians(df, column).first()["median"]


def brute_force_band(scores, score, n_bands):
    sorted_scores = sorted(scores)
    cutoffs = {
        sorted_scores[math.ceil((i / n_bands) * len(scores)) - 1]
        for i in range(1, n_bands)
    }
    return 1 + sum(cutoff <= score for cutoff in cutoffs)


@pytest.mark.parametrize(
    ("numbers", "median"),
    [
        ([1, 2, 3, 4], 2.5),
        ([5], 5),
        ([3, NAN, None, 1, 2], 2),
        ([1e308, 1e308], 1e308),
        ([-0.0, 0.0, 7], 0),
        ([NAN, None], None),
        ([], None),
    ],
)
def test_median_interpolates_and_skips_missing_values(spark, numbers, median):
    assert exact_median(values(spark, numbers), "p") == median


def test_median_is_exact_with_heavily_duplicated_value(spark):
    rng = random.Random(1)
    numbers = [rng.gauss(0, 1) for _ in range(4000)] + [-1.0] * 2000
    assert exact_median(
        values(spark, numbers).repartition(5), "p"
    ) == statistics.median(numbers)


def test_value_ranges_are_balanced_for_skewed_scores(spark):
    skewed_df = (
        spark.range(64_000)
        .select((0.5 + F.pow(F.rand(1), 8) * 1e-3).alias("p"))
        .distinct()
    )
    sizes = [
        n
        for _, n in with_value_ranges(skewed_df, "p")
        .groupBy(RANGE_COL)
        .count()
        .collect()
    ]
    assert max(sizes) < sum(sizes) / 100


@pytest.mark.usefixtures("no_broadcast")
def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 3000, 1, 7).selectExpr("id", "IF(id % 3 = 0, NULL, 'hot') AS g")
    numbered_rows = with_row_number(df, "position", [F.desc("id")], ["g"]).collect()
    for group in (None, "hot"):
        group_rows = sorted(
            (row for row in numbered_rows if row.g == group), key=lambda row: -row.id
        )
        assert [row.position for row in group_rows] == list(range(len(group_rows)))
