"""Spatial partitioning of feature space, so nearby rows are processed in tasks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from propensa.functions.draws import deterministic_uniform
from propensa.operators.joins import LookupTable, join_lookup
from propensa.session import shuffle_parallelism

FEATURES = "features"
CELL = "cell"

# Split thresholds are estimated from a sample, like Spark's range partition boundaries.
SAMPLE_PER_CELL = 64
MAX_SAMPLE = 2_000_000

# A split is considered balanced if each side has at least this fraction of the points.
MIN_SPLIT_BALANCE = 0.25


class KDTree(NamedTuple):
    """A k-d tree (Bentley 1975) whose leaves are the cells, identified by node index.

    An internal node routes points whose ``feature`` is at most the split threshold ``wall`` to
    child ``low``, and the rest to child ``low + 1``. Leaves have ``low`` set to 0.
    """

    feature: np.ndarray
    wall: np.ndarray
    low: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree whose cells have at most ``leaf_size`` points, or only identical ones."""
        nodes, queue = [], [np.arange(len(points))]
        for indexes in queue:
            split = _choose_split(points[indexes]) if len(indexes) > leaf_size else None
            nodes.append((*split, len(queue)) if split else (0, 0.0, 0))
            if split:
                is_above = points[indexes, split[0]] > split[1]
                queue += [indexes[~is_above], indexes[is_above]]
        return cls(*map(np.array, zip(*nodes)))

    @classmethod
    def of_frame(
        cls, df: DataFrame, keys: Sequence[str], n_rows: int, leaf_size: int
    ) -> KDTree:
        """Build cells of up to about ``leaf_size`` rows from a sample. The cells cover all rows."""
        if n_rows <= leaf_size:
            return cls.around(np.empty((0, 0)), leaf_size)
        fraction = min(SAMPLE_PER_CELL / leaf_size, MAX_SAMPLE / n_rows, 1.0)
        sample = (
            df.where(deterministic_uniform(keys, 0, "cells") < fraction)
            .select(FEATURES)
            .toArrow()
        )
        return cls.around(
            arrow_to_matrix(sample[FEATURES]), math.ceil(leaf_size * fraction)
        )

    @property
    def n_cells(self) -> int:
        """The number of leaves."""
        return (len(self.low) + 1) // 2

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cell and its distance to that cell's nearest boundary."""
        node = np.zeros(len(points), np.int64)
        boundary_distance = np.full(len(points), np.inf)
        active = np.flatnonzero(self.low[node])
        while len(active):
            parent = node[active]
            offset = points[active, self.feature[parent]] - self.wall[parent]
            boundary_distance[active] = np.minimum(
                boundary_distance[active], np.abs(offset)
            )
            node[active] = self.low[parent] + (offset > 0)
            active = active[self.low[node[active]] > 0]
        return node, boundary_distance

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) arrays for all cells that may be within a point's radius."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        while (is_internal := self.low[node] > 0).any():
            active = point_idx[is_internal]
            parent = node[is_internal]
            offset = points[active, self.feature[parent]] - self.wall[parent]
            left = offset <= radius[active]
            right = -offset <= radius[active]
            point_idx = np.concatenate(
                [point_idx[~is_internal], active[left], active[right]]
            )
            node = np.concatenate(
                [
                    node[~is_internal],
                    self.low[parent][left],
                    self.low[parent][right] + 1,
                ]
            )
        return point_idx, node

    def column(self, features: Column | str = FEATURES) -> Column:
        """Return a column that maps each row's feature array to its cell ID."""
        if self.n_cells == 1:
            return F.lit(0).cast("long")

        @F.arrow_udf("long")
        def assign_cell(values: pa.Array) -> pa.Array:
            return pa.array(self.locate(arrow_to_matrix(values))[0])

        return assign_cell(features)


def arrow_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def cogroup_by_cell(
    query_df: DataFrame,
    reference_df: DataFrame,
    tree: KDTree,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply ``func(query_rows, reference_rows)`` to each cell that has query rows.

    Reference rows per cell are bounded, but query rows are not. Query rows, which must be distinct,
    are therefore hashed into batches, and the cell's reference rows are replicated to each batch.
    """
    n_batches = F.ceil(F.count("*") / batch_size).alias("_parties")
    batch_counts = LookupTable.of_at_most(
        query_df.groupBy(CELL).agg(n_batches), tree.n_cells
    )
    query_batch_id = F.pmod(F.xxhash64(*query_df.columns), F.col("_parties"))
    all_batch_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parties") - 1))

    def group_by_batch(df: DataFrame, batch_id: Column) -> GroupedData:
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        columns = (F.col(name).alias(name) for name in df.columns)
        batched = join_lookup(df, batch_counts, [CELL], "inner")
        batched = batched.select(*columns, batch_id.alias("_party"))
        # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
        repartitioned = batched.repartition(
            shuffle_parallelism(df.sparkSession), CELL, "_party"
        )
        return repartitioned.groupBy(CELL, "_party")

    cogrouped = group_by_batch(query_df, query_batch_id).cogroup(
        group_by_batch(reference_df, all_batch_ids)
    )
    return cogrouped.applyInArrow(func, schema)


def _choose_split(points: np.ndarray) -> tuple[int, float] | None:
    """Choose a near-median split, preferring the widest-range feature that splits evenly enough."""
    best_split, best_balance = None, 0.0
    for feature in np.argsort(-np.ptp(points, axis=0), kind="stable"):
        values = np.sort(points[:, feature])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        if not len(candidates):
            break
        split_idx = candidates[np.abs(candidates - len(values) / 2).argmin()]
        balance = min(split_idx, len(values) - split_idx) / len(values)
        if balance > best_balance:
            threshold = _midpoint(
                float(values[split_idx - 1]), float(values[split_idx])
            )
            best_split = (int(feature), threshold)
            best_balance = balance
        if balance >= MIN_SPLIT_BALANCE:
            break
    return best_split


def _midpoint(lower: float, upper: float) -> float:
    """Return a midpoint in ``[lower, upper)``, even if the bounds are adjacent floats."""
    middle = lower / 2 + upper / 2
    return middle if lower <= middle < upper else lower
