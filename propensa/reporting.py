"""Summary reports that jobs log and return to their caller."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class Reports(dict[str, list[dict[str, Any]]]):
    """Reports keyed by title. Each is a list of records, which are logged as they are added."""

    def add(self, title: str, **metrics: Any) -> None:
        """Append one record of metrics to a report and log it."""
        self.setdefault(title, []).append(metrics)
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )

    def add_summary(self, title: str, summary: DataFrame) -> None:
        """Collect a small aggregate, such as one by class or decile, and add a record per row."""
        self.setdefault(title, [])
        for row in summary.collect():
            self.add(title, **row.asDict())


@dataclass(frozen=True)
class JobResult:
    """A job's output, read back from storage, and its reports."""

    data: DataFrame
    reports: Reports = field(default_factory=Reports)
