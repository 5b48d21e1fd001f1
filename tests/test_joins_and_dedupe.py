from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propensa.operators.dedupe import (
    DuplicateKeyError,
    latest_per_key,
    deduplicate_by_key,
    require_unique,
    top_n_per_key,
)
from propensa.operators.joins import (
    LookupTable,
    get_broadcast_threshold,
    join_feature_sets,
    join_lookup,
)
from tests.builders import create_dataframe
from tests.compare import get_physical_plan, rows
from tests.running import BROADCAST_THRESHOLD, setting


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 1000 <> 1 THEN id END AS key"
    return spark.range(0, 60_000, 1, 16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    even_keys_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "id + 1 AS value")
    return even_keys_df.union(
        create_dataframe(spark, [(None, -1)], "key long, value long")
    )


def count_mismatched_values(joined_df):
    expected = F.expr("CASE WHEN key IS NULL THEN -1 WHEN key % 2 = 0 THEN key + 1 END")
    return joined_df.where(~F.col("value").eqNullSafe(expected)).count()


def test_join_lookup_broadcasts_small_lookup_without_shuffle(skewed, lookup):
    joined_df = join_lookup(skewed, lookup, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert (joined_df.count(), count_mismatched_values(joined_df)) == (60_000, 0)


@pytest.mark.usefixtures("no_broadcast")
def test_join_lookup_distributes_hot_key_when_lookup_is_large(spark, skewed, lookup):
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        joined_df = join_lookup(skewed, lookup, ["key"])
        by_partition = joined_df.groupBy(F.spark_partition_id())
        partition_stats = by_partition.agg(F.count("*"), F.max("value")).collect()
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(n for _, n, _ in partition_stats) < 60_000 / 8
    assert (joined_df.count(), count_mismatched_values(joined_df)) == (60_000, 0)


@pytest.mark.usefixtures("no_broadcast")
def test_join_lookup_distributes_hot_key_from_single_input_partition(spark, lookup):
    skewed_df = spark.range(0, 60_000, 1, 3).selectExpr(
        "id", "if(id < 20000, 0, id) AS key"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        by_partition = join_lookup(skewed_df, lookup, ["key"]).groupBy(
            F.spark_partition_id()
        )
        sizes = [
            n for _, n, _ in by_partition.agg(F.count("*"), F.max("value")).collect()
        ]
    assert sum(sizes) == 60_000 and max(sizes) < 2 * 60_000 / 8


def test_lookup_size_reflects_string_and_array_lengths(spark):
    lookup_df = create_dataframe(
        spark, [("x" * 5000, [1.0] * 1000), (None, None)], "k string, v array<double>"
    )
    assert LookupTable.measure(lookup_df).size_bytes >= 13_000


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("123", 123), ("2k", 2048), ("1MB", 2**20)]
)
def test_get_broadcast_threshold_parses_size_units(spark, no_broadcast, text, size):
    spark.conf.set(BROADCAST_THRESHOLD, text)
    assert get_broadcast_threshold(spark) == size


def test_join_feature_sets_zero_fills_features_and_preserves_base_nulls(spark):
    base_df = create_dataframe(spark, [(1, None), (2, 1)], "k int, label int")
    features_df = create_dataframe(spark, [(2, 2**62 + 1)], "k int, lines long")
    assert rows(join_feature_sets(base_df, [features_df], ["k"])) == [
        (1, None, 0),
        (2, 1, 2**62 + 1),
    ]


def test_deduplicate_keeps_whole_row_and_ranks_nulls_lowest(spark):
    records = [(1, 1, 9), (1, 2, 3), (1, None, 99), (2, None, None)]
    deduped_df = deduplicate_by_key(
        create_dataframe(spark, records, "k int, a int, b int"), ["k"]
    )
    assert rows(deduped_df) == [(1, 2, 3), (2, None, None)]
    assert rows(deduplicate_by_key(deduped_df, ["k"])) == rows(deduped_df)


def test_deduplicate_and_top_n_reduce_rows_before_shuffle(skewed):
    df = skewed.withColumn("other", F.col("key") % 7)

    def get_pre_shuffle_plan(result_df):
        return get_physical_plan(result_df).partition("Exchange")[2]

    assert "partial_max" in get_pre_shuffle_plan(deduplicate_by_key(df, ["key"]))
    assert "WindowGroupLimit" in get_pre_shuffle_plan(
        top_n_per_key(df, ["key"], ["other"], 20)
    )


def test_require_unique_raises_on_duplicate_keys(spark):
    assert require_unique(spark.range(3), ["id"]) == 3
    with pytest.raises(DuplicateKeyError, match="1 values"):
        require_unique(spark.range(3).union(spark.range(1)), ["id"])


@pytest.mark.usefixtures("no_broadcast")
def test_latest_per_key_sorts_only_rows_from_latest_day(spark):
    records = [(1, 1, "z"), (1, 2, "a"), (1, 2, "b"), (1, 2, "b"), (1, None, "z")]
    records += [
        (2, None, "a"),
        (2, None, None),
        (None, 3, "a"),
        (None, 1, "b"),
        (0, 0, "c"),
    ]
    latest_df = latest_per_key(
        create_dataframe(spark, records, "k int, day int, item string"), ["k"], "day"
    )
    _, join_node, pre_join_plan = get_physical_plan(latest_df).partition(
        "ShuffledHashJoin"
    )
    assert join_node and "Sort" not in pre_join_plan
    expected = [(None, 3, "a"), (0, 0, "c"), (1, 2, "b"), (2, None, "a")]
    assert latest_df.orderBy("k").collect() == expected
