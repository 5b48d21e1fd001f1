"""End-to-end monthly pipeline: training set, model, features, scores and validation."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from propensa.functions.months import require_month_start, shift_month
from propensa.jobs.boosted_model import publish_scores, train_boosted_model
from propensa.jobs.feature_table import build_feature_table
from propensa.jobs.training_set import build_training_set
from propensa.jobs.validation import validate_last_month
from propensa.ml.boosting import Boosting
from propensa.ml.spec import MONTHLY_FEATURES_SPEC, FeatureSpec
from propensa.plans.rules import Campaign
from propensa.reporting import JobResult, Reports
from propensa.sources import files
from propensa.sources.catalog import Table, get_property, set_property
from propensa.sources.warehouse import Warehouse

# Completion markers are stored as a table property, or as a file in the output directory.
MARKER_PROPERTY = "propensa.cycle"
MARKER_FILE = "_CYCLE"


class _Stage(NamedTuple):
    name: str
    output: str | Table
    run: Callable[[], JobResult]


@dataclass(frozen=True)
class MonthlyCycle:
    """Trains on the month before ``run_date``, scores the run month, and validates after it ends.

    The training set and model are stored per run date under ``folder``. The three tables in
    ``output_database`` are overwritten every month.
    """

    run_date: date
    model_id: str
    source_database: str
    output_database: str
    folder: str
    settings: Boosting = Boosting()
    campaign: Campaign = Campaign()
    spec: FeatureSpec = MONTHLY_FEATURES_SPEC

    def path(self, name: str) -> str:
        """Return the path of this cycle's 'training_set' or 'model' artifact."""
        return f"{self.folder}/{self.model_id}/{self.run_date}/{name}"

    def table(self, name: str) -> Table:
        """Return this model's 'features', 'scores' or 'validation' table."""
        return Table(self.output_database, f"{self.model_id}_{name}")

    def run(
        self, spark: SparkSession, today: date | None = None, restart: bool = False
    ) -> Reports:
        """Resume an incomplete cycle, or rerun all stages if it is complete or ``restart`` is set.

        Each stage finishes by writing a completion marker that extends the previous stage's
        marker. The chain starts with a hash of the source names and all settings, so any output
        that is partially written or has a different lineage is rebuilt. Until the month ends, the
        cycle stops after scoring. The first run after month end validates those same scores.
        """
        require_month_start(self.run_date)
        stages = self._stages(spark)
        if (today or date.today()) < shift_month(self.run_date, 1):
            stages.pop()

        markers = [hashlib.sha256(repr(self).encode()).hexdigest()]
        for stage in stages:
            marker = _read_marker(spark, stage.output) or ""
            if marker.rpartition("/")[0] != markers[-1]:
                break
            markers.append(marker)
        n_skipped = 0 if restart or len(markers) > len(stages) else len(markers) - 1

        reports, marker = Reports(), markers[n_skipped]
        for stage in stages[:n_skipped]:
            reports.add("stages", stage=stage.name, action="kept")
        for stage in stages[n_skipped:]:
            reports.update(stage.run().reports)
            marker = f"{marker}/{uuid.uuid4().hex}"
            _write_marker(spark, stage.output, marker)
            reports.add("stages", stage=stage.name, action="ran")
        return reports

    def _stages(self, spark: SparkSession) -> list[_Stage]:
        training_path = self.path("training_set")
        model_path = self.path("model")
        feature_table, score_table, validation_table = map(
            self.table, ("features", "scores", "validation")
        )
        source_db = self.source_database
        run_date = self.run_date
        campaign = self.campaign

        def build_training_data() -> JobResult:
            warehouse = Warehouse.in_database(spark, source_db)
            previous_month = shift_month(run_date, -1)
            return build_training_set(
                warehouse,
                previous_month,
                training_path,
                overwrite=True,
                campaign=campaign,
            )

        def train() -> JobResult:
            training_df = files.read_parquet(spark, training_path)
            return train_boosted_model(
                training_df, model_path, self.spec, self.settings
            )

        def build_features() -> JobResult:
            return build_feature_table(
                spark, source_db, feature_table, run_date, self.model_id, campaign
            )

        def publish() -> JobResult:
            return publish_scores(spark, feature_table, score_table, model_path)

        def validate() -> JobResult:
            tables = score_table, Table(source_db, "equip_txn"), validation_table
            run_args = shift_month(run_date, 1), self.model_id
            return validate_last_month(spark, *tables, *run_args, campaign=campaign)

        return [
            _Stage("training set", training_path, build_training_data),
            _Stage("model", model_path, train),
            _Stage("features", feature_table, build_features),
            _Stage("scores", score_table, publish),
            _Stage("validation", validation_table, validate),
        ]


def _read_marker(spark: SparkSession, output: str | Table) -> str | None:
    if isinstance(output, Table):
        return get_property(spark, output, MARKER_PROPERTY)
    return files.read_text(spark, f"{output}/{MARKER_FILE}")


def _write_marker(spark: SparkSession, output: str | Table, marker: str) -> None:
    if isinstance(output, Table):
        set_property(spark, output, MARKER_PROPERTY, marker)
    else:
        files.write_text(spark, f"{output}/{MARKER_FILE}", marker)
