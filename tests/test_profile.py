from __future__ import annotations

import math

from propensa.ml.profile import profile_columns
from tests.builders import create_dataframe
from tests.compare import assert_same_rows, get_physical_plan, rows

EXTRACT_SCHEMA = "id bigint, days double, segment string, flag int"


def test_profile_computes_exact_counts_without_expand_operator(spark):
    records = [
        (2**60, 0.0, "a", 1),
        (2**60 + 1, -0.0, "A", None),
        (3, math.nan, "", None),
        (4, None, None, 1),
    ]
    profile_df = profile_columns(
        create_dataframe(spark, records, EXTRACT_SCHEMA), ["id"], "flag"
    )
    expected = [
        ("id", "key", 4, 0, 4),
        ("days", "numeric", 4, 2, 1),
        ("segment", "categorical", 4, 1, 3),
        ("flag", "label", 4, 2, 1),
    ]
    assert_same_rows(rows(profile_df), expected)
    assert "Expand" not in get_physical_plan(profile_df)


def test_profile_returns_one_row_per_column_for_empty_input(spark):
    profile_df = profile_columns(
        create_dataframe(spark, [], EXTRACT_SCHEMA), ["id"], "flag"
    )
    assert (
        rows(profile_df.select("n_rows", "n_missing", "n_distinct")) == [(0, 0, 0)] * 4
    )
