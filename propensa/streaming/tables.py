"""Parquet streaming sinks with exactly-once semantics.

Each micro-batch writes one new partition, ``batch=<id>``. Nothing is modified in place, so an
interruption never corrupts a table, and a batch that Spark replays is detected by its partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensa.sources import files

# Number of partitions of equal span that are compacted into one.
FAN_IN = 8


@dataclass(frozen=True)
class OverwriteTable:
    """A small table that is fully replaced by each micro-batch."""

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._rows(self.live_batches())

    def live_batches(self) -> list[int]:
        """Return the batch IDs in the current snapshot. Older batches outside it can be deleted."""
        batch_ids = sorted(
            map(int, files.partition_values(self.spark, self.folder, "batch"))
        )
        completed_ids = (
            n
            for n in reversed(batch_ids)
            if files.is_complete(self.spark, self._path(n))
        )
        return self._through(next(completed_ids, -1))

    def store(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless it has already been committed."""
        if not files.is_complete(self.spark, self._path(batch_id)):
            files.write_parquet(rows, self._path(batch_id), "overwrite")

    def _through(self, batch_id: int) -> list[int]:
        return [batch_id] if batch_id >= 0 else []

    def _rows(self, batch_ids: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path, batch_ids))

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"


@dataclass(frozen=True)
class UpsertTable(OverwriteTable):
    """A table that each micro-batch upserts into. ``combine`` reduces each key's rows to one.

    Every 8th batch also compacts the previous 7, every 64th the previous 63, and so on. Rewrites
    per row and partitions per read therefore grow logarithmically with the number of batches.
    """

    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.combine(super().read())

    def store(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert a batch unless it has already been committed."""
        ids_to_compact = [
            n
            for n in self._through(batch_id - 1)
            if n > batch_id - _compaction_span(batch_id)
        ]
        if ids_to_compact:
            rows = rows.unionByName(self._rows(ids_to_compact).select(*rows.columns))
        super().store(batch_id, self.combine(rows))

    def _through(self, batch_id: int) -> list[int]:
        return (
            [*self._through(batch_id - _compaction_span(batch_id)), batch_id]
            if batch_id >= 0
            else []
        )


def _compaction_span(batch_id: int) -> int:
    """Return how many batches, up to and including this one, its partition covers."""
    span = 1
    while (batch_id + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span
