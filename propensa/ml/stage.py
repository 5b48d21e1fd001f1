"""Base classes for custom pipeline stages with MLlib-compatible persistence."""

from __future__ import annotations

import json
from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from propensa.sources.files import read_parquet, write_parquet, write_text
from propensa.sources.scratch import materialize


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage configured by keyword arguments, with hooks to save and load additional state."""

    def __init__(self, **values: Any):
        super().__init__()
        self._set(**values)

    def get(self, name: str) -> Any:
        """Return the value of a parameter."""
        return self.getOrDefault(name)

    def save_state(self, spark: SparkSession, path: str) -> None:
        """Save any state that is not stored in parameters."""

    def load_state(self, spark: SparkSession, path: str) -> None:
        """Load the state written by ``save_state``."""

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class TableModel(Stage, Model):
    """A model whose fitted state is stored in a DataFrame because it scales with the data."""

    def __init__(self, table: DataFrame | None = None, **values: Any):
        super().__init__(**values)
        self.table = table

    def save_state(self, spark: SparkSession, path: str) -> None:
        write_parquet(self.table, path)

    def load_state(self, spark: SparkSession, path: str) -> None:
        # Materialize a copy so the loaded model still works if its path is overwritten.
        self.table = materialize(read_parquet(spark, path))


class _StageWriter(DefaultParamsWriter):
    """Writes standard MLlib metadata without launching a Spark job per stage."""

    def saveImpl(self, path: str) -> None:
        stage, spark = self.instance, self.sparkSession
        metadata = {
            "class": f"{stage.__module__}.{type(stage).__name__}",
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": self.extractJsonParams(stage, skipParams=[]),
            "defaultParamMap": {},
        }
        write_text(spark, f"{path}/metadata/part-00000", json.dumps(metadata))
        stage.save_state(spark, f"{path}/data")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.load_state(self.sparkSession, f"{path}/data")
        return stage
