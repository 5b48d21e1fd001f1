"""Bundle a fitted model and everything needed for scoring into one MLlib ``PipelineModel``."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from propensa.functions.classes import positive_probability
from propensa.ml.spec import FeatureSpec
from propensa.sources import files

PROBABILITY = "probability"
SAVED_MODEL_DIRS = {"metadata", "stages"}


def build_pipeline_model(
    preprocessor: PipelineModel, classifier: Transformer
) -> PipelineModel:
    """Chain the preprocessor and classifier. Resampling runs between their fits and is excluded."""
    return PipelineModel([*preprocessor.stages, classifier])


def get_feature_spec(model: PipelineModel) -> FeatureSpec:
    """Return the keys, label and feature roles that the model was fitted with."""
    return FeatureSpec(**model.stages[0].get("spec"))


def score(model: Transformer, df: DataFrame) -> DataFrame:
    """Apply a model and store the positive-class probability as a scalar in ``probability``."""
    return model.transform(df).withColumn(
        PROBABILITY, positive_probability(PROBABILITY)
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing one. Raise if ``path`` contains unrelated entries."""
    unexpected = {
        name for name in files.entries(spark, path) if name[0] != "_"
    } - SAVED_MODEL_DIRS
    if unexpected:
        raise FileExistsError(
            f"{path} is not a saved model: it holds {min(unexpected)}."
        )
    model.write().session(spark).overwrite().save(path)
    files.mark_complete(spark, path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model. Raise if it is missing or incomplete."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"There is no complete model at {path}.")
    return PipelineModel.read().session(spark).load(path)
