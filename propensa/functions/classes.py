"""Column expressions for labels, probabilities and predicted classes."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from propensa.functions.numbers import nan_to_null

DEFAULT_THRESHOLD = 0.5


def binary_label(label_col: str) -> Column:
    """Return 1 if the label is 1, otherwise 0. Null labels count as negative."""
    return F.col(label_col).eqNullSafe(1).cast("int")


def positive_probability_from_array(probabilities: Column | str) -> Column:
    """Return the positive-class probability from an array, or null if it is missing or NaN."""
    return nan_to_null(F.get(probabilities, 1))


def positive_probability(vector_col: str = "probability") -> Column:
    """Return the positive-class probability from an MLlib probability vector."""
    return vector_to_array(F.col(vector_col))[1]


def probability_vector(positive_prob: Column) -> Column:
    """Build a two-class MLlib probability vector from the positive-class probability."""
    return array_to_vector(F.array(1 - positive_prob, positive_prob))


def predict_class(probability: Column) -> Column:
    """Apply the default decision rule: predict 1 if the probability is *strictly above* 0.5."""
    return (probability > DEFAULT_THRESHOLD).cast("int")


def predict_class_at_threshold(
    probability: Column, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Predict 1 if the probability is *at or above* ``threshold``."""
    return (probability >= threshold).cast("int")
