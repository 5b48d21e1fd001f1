"""Feature preprocessing stages and pipelines.

Stages are fitted on the training data only, and their state is saved with the model. Scoring
applies that saved state, so a row's features never depend on the other rows being scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from propensa.functions.classes import binary_label
from propensa.functions.numbers import nan_to_null, parse_number
from propensa.ml.spec import FeatureSpec
from propensa.ml.stage import Stage, TableModel, param
from propensa.operators import categories
from propensa.operators.categories import FEATURE_CATEGORY, category_code
from propensa.operators.cells import FEATURES
from propensa.operators.ranking import exact_medians
from propensa.sources.conform import lower_case_names
from propensa.sources.scratch import materialize

MISSING_CATEGORY = "missing"

# Lower bound for maxBins, which controls the candidate tree splits per numeric feature.
MIN_BINS = 32


class ApplyRoles(Stage, Transformer):
    """Lowercases column names, casts features by role, and converts the label to 0.0 or 1.0.

    Unparseable numeric strings become null. The label is optional at scoring time.
    """

    spec = param("spec", "the fields of the model's FeatureSpec")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = FeatureSpec(**self.get("spec"))
        df = lower_case_names(dataset)
        dtypes = dict(df.dtypes)
        missing = [
            c
            for c in (*spec.categorical, *spec.binned, *spec.numeric)
            if c not in dtypes
        ]
        if missing:
            raise ValueError(f"These features are absent: {', '.join(missing)}.")
        casts = {c: F.col(c).cast("string") for c in spec.categorical}
        for name in (*spec.binned, *spec.numeric):
            is_string = dtypes[name] == "string"
            casts[name] = (
                parse_number(F.col(name)) if is_string else F.col(name).cast("double")
            )
        if spec.label in dtypes:
            casts[spec.label] = binary_label(spec.label).cast("double")
        return df.withColumns(casts)


class FillMissing(Stage, Model):
    """Fills nulls, and NaNs in numeric columns, with a stored value per column."""

    values = param("values", "the fill value of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.fillna(self.get("values"))


class NumericImputer(Stage, Estimator):
    """Computes each column's exact maximum or median for imputing missing values.

    Use the maximum for recency features, where missing means "never" and should rank as oldest.
    """

    columns = param("columns", "the columns to fill")
    strategy = param("strategy", "'max' or 'median'")

    def _fit(self, dataset: DataFrame) -> FillMissing:
        compute_stats = {"max": column_maxima, "median": _column_medians}[
            self.get("strategy")
        ]
        fill_values = compute_stats(dataset, self.get("columns"))
        empty_cols = [column for column, value in fill_values.items() if value is None]
        if empty_cols:
            raise ValueError(
                f"There is no value to learn a fill from in: {', '.join(empty_cols)}."
            )
        return FillMissing(values=fill_values)


class FixedBins(Stage, Transformer):
    """Replaces each column with its bin index, ``<column>_bkt``, marked as categorical."""

    edges = param("edges", "the ascending bin edges of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_edges = self.get("edges")
        bins = (
            _with_nominal_metadata(
                bin_index(F.col(column), edges), f"{column}_bkt", len(edges) + 2
            )
            for column, edges in bin_edges.items()
        )
        return dataset.select("*", *bins).drop(*bin_edges)


class CategoryCodes(TableModel):
    """Encodes categories using a lookup table of ``feature``, ``category`` and ``code``."""

    unseen = param("unseen", "each column's code for values that training did not see")
    sizes = param("sizes", "the bytes that each column takes in the table")

    def _with_codes(self, dataset: DataFrame) -> DataFrame:
        columns = list(self.get("unseen"))
        return categories.join_codes(dataset, columns, self.table, self.get("sizes"))

    def _code(self, column: str) -> Column:
        return F.coalesce(
            category_code(column), F.lit(float(self.get("unseen")[column]))
        )


class CategoryIndexes(CategoryCodes):
    """Adds ``<column>_index``. Null and unseen values share the index after the last one."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexes = (
            _with_nominal_metadata(
                self._code(column), f"{column}_index", unseen_index + 1
            )
            for column, unseen_index in self.get("unseen").items()
        )
        return self._with_codes(dataset).select(*dataset.columns, *indexes)


class CategoryIndexer(Stage, Estimator):
    """Assigns an index to each category in descending order of frequency."""

    columns = param("columns", "the columns to index")

    def _fit(self, dataset: DataFrame) -> CategoryIndexes:
        columns = self.get("columns")
        code = F.col("category_index").cast("double").alias("code")
        indexes = categories.category_indexes(dataset, columns)
        table = materialize(indexes.select(*FEATURE_CATEGORY, code))
        cardinalities = dict(table.groupBy("feature").count().collect())
        unseen = {column: cardinalities.get(column, 0) for column in columns}
        return CategoryIndexes(
            table, unseen=unseen, sizes=categories.feature_sizes(table)
        )


class CategoryRates(CategoryCodes):
    """Applies the fitted target encoding and counts each row's unseen values in ``n_unseen``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.get("unseen")
        output_cols = (
            self._code(c).alias(c) if c in columns else c for c in dataset.columns
        )
        n_unseen = sum(category_code(column).isNull().cast("int") for column in columns)
        return self._with_codes(dataset).select(
            *output_cols, n_unseen.alias("n_unseen")
        )


class TargetEncoder(Stage, Estimator):
    """Computes the unsmoothed mean label per category; unseen values get the global mean."""

    columns = param("columns", "the columns to encode")
    label = param("label", "the 0/1 label")

    def _fit(self, dataset: DataFrame) -> CategoryRates:
        columns = self.get("columns")
        rates = materialize(
            categories.category_rates(dataset, columns, self.get("label"))
        )
        global_rate = rates.agg(
            F.try_divide(F.sum("n_positive"), F.sum("n_rows"))
        ).first()[0]
        if global_rate is None:
            raise ValueError("There are no rows to learn category rates from.")
        table = rates.select(*FEATURE_CATEGORY, F.col("rate").alias("code"))
        unseen = dict.fromkeys(columns, global_rate)
        return CategoryRates(
            table, unseen=unseen, sizes=categories.feature_sizes(table)
        )


class AssembleFeatures(Stage, Transformer):
    """Adds the ``features`` vector. A null or NaN feature raises an error naming the column."""

    columns = param("columns", "the features, in order")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.get("columns")

        def require_non_null(field: StructField) -> Column:
            missing_error = F.raise_error(f"The feature {field.name} has no value.")
            value = F.coalesce(nan_to_null(F.col(field.name)), missing_error)
            return value.alias(field.name, metadata=field.metadata)

        projection = [
            require_non_null(f) if f.name in columns else f.name for f in dataset.schema
        ]
        assembler = VectorAssembler(inputCols=columns, outputCol=FEATURES)
        return assembler.transform(dataset.select(*projection))


def build_binning_pipeline(spec: FeatureSpec) -> Pipeline:
    """Build a pipeline that imputes numeric features with their maximum and bins the counts."""
    stages = [ApplyRoles(spec=asdict(spec))]
    if spec.numeric:
        stages.append(NumericImputer(columns=list(spec.numeric), strategy="max"))
    if spec.binned:
        stages.append(FixedBins(edges=dict(spec.binned)))
    return Pipeline(stages=stages)


def build_binned_feature_pipeline(spec: FeatureSpec) -> Pipeline:
    """Extend ``build_binning_pipeline`` with a vector ordered categorical, binned, numeric."""
    stages = build_binning_pipeline(spec).getStages()
    if spec.categorical:
        stages.append(CategoryIndexer(columns=list(spec.categorical)))
    indexes = [f"{column}_index" for column in spec.categorical]
    bins = [f"{column}_bkt" for column in spec.binned]
    return Pipeline(
        stages=[*stages, AssembleFeatures(columns=[*indexes, *bins, *spec.numeric])]
    )


def build_imputation_pipeline(spec: FeatureSpec) -> Pipeline:
    """Build a pipeline that imputes numerics with the median and categories with a placeholder."""
    stages = [ApplyRoles(spec=asdict(spec))]
    if spec.numeric:
        stages.append(NumericImputer(columns=list(spec.numeric), strategy="median"))
    if spec.categorical:
        stages.append(
            FillMissing(values=dict.fromkeys(spec.categorical, MISSING_CATEGORY))
        )
    return Pipeline(stages=stages)


def build_encoded_feature_pipeline(spec: FeatureSpec) -> Pipeline:
    """Extend ``build_imputation_pipeline`` with target encoding and a vector, numerics first."""
    if spec.binned:
        raise ValueError(
            "Target-encoded models take numeric and categorical features only."
        )
    stages = build_imputation_pipeline(spec).getStages()
    if spec.categorical:
        stages.append(TargetEncoder(columns=list(spec.categorical), label=spec.label))
    return Pipeline(
        stages=[*stages, AssembleFeatures(columns=[*spec.numeric, *spec.categorical])]
    )


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the number of edges at or below the value. NaN gets an extra bin; null stays null."""
    index = sum((value >= edge).cast("int") for edge in edges)
    return F.when(F.isnan(value), len(edges) + 1).otherwise(index)


def column_maxima(frame: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's maximum in a single pass, ignoring null and NaN."""
    return (
        frame.agg(*(F.max(nan_to_null(F.col(c))).alias(c) for c in columns))
        .first()
        .asDict()
    )


def required_max_bins(frame: DataFrame, n_rows: int) -> int:
    """Return the ``maxBins`` MLlib trees need to cover every categorical feature's cardinality."""
    attrs = frame.schema[FEATURES].metadata.get("ml_attr", {}).get("attrs", {})
    cardinalities = {
        feature["name"]: feature["num_vals"] for feature in attrs.get("nominal", [])
    }
    for name, n_values in cardinalities.items():
        if n_values > n_rows:
            raise ValueError(
                f"Trees cannot learn {n_values} values of {name} from {n_rows} rows."
            )
    return max([MIN_BINS, *cardinalities.values()])


def _column_medians(
    frame: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    unpivoted = frame.unpivot([], list(columns), "column", "value")
    medians = exact_medians(unpivoted, "value", ["column"], n_groups=len(columns))
    return {**dict.fromkeys(columns), **dict(medians.collect())}


def _with_nominal_metadata(code: Column, name: str, n_values: int) -> Column:
    """Cast to double and attach MLlib metadata marking the column as nominal."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_values}}
    return code.cast("double").alias(name, metadata=metadata)
