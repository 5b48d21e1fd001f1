from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import PipelineModel

from propensa.ml.bundle import load_model, save_model, get_feature_spec
from propensa.ml.preparation import (
    AssembleFeatures,
    CategoryIndexer,
    FixedBins,
    TargetEncoder,
    build_binned_feature_pipeline,
    build_binning_pipeline,
    required_max_bins,
)
from propensa.ml.spec import FeatureSpec
from propensa.queries.account_extracts import recency_quantiles_approx
from tests.builders import NAN, create_dataframe
from tests.compare import rows, sql_to_pandas

SPEC = FeatureSpec(["id"], "y", ["kind"], {"n": [0, 1]}, ["days"])
SCHEMA = "ID long, Y int, Kind string, N long, Days double"


def create_string_df(spark, values):
    return create_dataframe(spark, [(value,) for value in values], "c string")


@pytest.fixture
def training(spark):
    records = [(1, 1, "a", 0, 4.5), (2, None, "b", 5, NAN), (3, 0, "b", -1, None)]
    return create_dataframe(spark, records, SCHEMA)


def test_fixed_bins_are_left_closed_with_separate_nan_bin(spark):
    df = create_dataframe(
        spark, enumerate([-1, 0, 0.5, 1, 2, 9, NAN, None]), "i int, x double"
    )
    binned_df = FixedBins(edges={"x": [0, 1, 2]}).transform(df)
    assert [bucket for _, bucket in rows(binned_df)] == [0, 1, 1, 2, 3, 3, 4, None]


def test_category_indexer_orders_by_frequency_and_treats_null_as_unseen(spark):
    indexer_model = CategoryIndexer(columns=["c"]).fit(
        create_string_df(spark, ["b", "b", "c", "a", None])
    )
    indexed_df = indexer_model.transform(
        create_string_df(spark, ["a", "b", "c", None, "z"])
    )
    assert rows(indexed_df) == [(None, 3), ("a", 1), ("b", 0), ("c", 2), ("z", 3)]


def test_target_encoder_uses_global_mean_for_unseen_category(spark):
    labelled_df = create_dataframe(
        spark, zip("AABBC", [1, 0, 1, 1, 0]), "c string, y int"
    )
    encoded_df = (
        TargetEncoder(columns=["c"], label="y")
        .fit(labelled_df)
        .transform(create_string_df(spark, "ABCD"))
    )
    assert rows(encoded_df) == [(0.0, 0), (0.5, 0), (0.6, 1), (1.0, 0)]


def test_approx_quantiles_are_observed_values_at_expected_rank(spark, any_dir):
    extract = sql_to_pandas(any_dir, "SELECT * FROM model_train")
    actual = rows(recency_quantiles_approx(spark, any_dir))
    assert len(actual) == 18
    for feature, pct, n_values, quantile in actual:
        values = np.sort(extract[feature].dropna())
        min_rank = values.searchsorted(quantile) + 1
        max_rank = values.searchsorted(quantile, "right")
        assert n_values == len(values) and min_rank <= max_rank
        assert min_rank - 1 <= n_values * pct / 100 <= max_rank + (pct < 100)


def test_fit_raises_on_column_with_only_missing_values(spark):
    with pytest.raises(ValueError, match="no value to learn a fill from in: days"):
        build_binning_pipeline(SPEC).fit(
            create_dataframe(spark, [(1, 1, "a", 0, NAN)], SCHEMA)
        )


def test_fit_raises_on_missing_feature_column(training):
    with pytest.raises(ValueError, match="absent: kind"):
        build_binning_pipeline(SPEC).fit(training.drop("Kind"))


def test_assemble_features_raises_on_nan_feature(spark):
    df = spark.range(1).selectExpr("sqrt(id - 1) AS x")
    assembled_df = AssembleFeatures(columns=["x"]).transform(df)
    with pytest.raises(SparkRuntimeException, match="The feature x has no value"):
        assembled_df.collect()


def test_required_max_bins_matches_cardinality_and_raises_on_too_few_rows(spark):
    df = create_string_df(spark, map(str, range(50)))
    spec = FeatureSpec([], "y", ["c"])
    prepared_df = build_binned_feature_pipeline(spec).fit(df).transform(df)
    assert required_max_bins(prepared_df, n_rows=51) == 51
    with pytest.raises(ValueError, match="51 values of c_index from 50 rows"):
        required_max_bins(prepared_df, n_rows=50)


def test_saved_pipeline_can_be_overwritten_and_transforms_unlabelled_rows(
    spark, training, tmp_path
):
    path = str(tmp_path / "model")
    save_model(spark, build_binned_feature_pipeline(SPEC).fit(training), path)
    loaded_model = load_model(spark, path)
    save_model(spark, loaded_model, path)

    unlabelled_df = create_dataframe(
        spark, [(7, None, "z", 1, None), (8, None, "b", 0, 99.0)], SCHEMA
    ).drop("Y")
    for model in (loaded_model, PipelineModel.load(path)):
        prepared_rows = model.transform(unlabelled_df).sort("id").collect()
        assert [list(row.features) for row in prepared_rows] == [
            [2, 2, 4.5],
            [0, 1, 99],
        ]
        assert get_feature_spec(model) == SPEC


def test_save_model_does_not_overwrite_unrelated_files(spark, training, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        save_model(spark, build_binning_pipeline(SPEC).fit(training), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_load_model_rejects_partially_saved_model(spark, tmp_path):
    (tmp_path / "metadata").mkdir()
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
