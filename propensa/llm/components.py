"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.batches import Batches
from propensa.llm.frames import Materializer

# Approximate number of edges each task holds in memory.
TASK_EDGES = 1_000_000


def connected_components(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute a materialized (node, root) table from links (a, b) between numeric node ids.

    The root is the smallest id in its component and has no row of its own. Each iteration rewires
    every edge to the smallest neighbours of its endpoints, halving all paths (Liu and Tarjan 2019).
    The edge count never grows, and partitions stay balanced even with high-degree nodes.
    """
    while True:
        links = materialize(links)
        n_tasks = max(1, math.ceil(links.count() / TASK_EDGES))
        # Deduplicate: several tasks can emit the same edge, which would prevent convergence to stars.
        edges = materialize(_merge_local_components(links, n_tasks).distinct())
        if n_tasks == 1 or _is_star_forest(edges):
            return edges
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.select(
            F.col("node").alias("root"), F.col("parent").alias("above")
        )
        joined = edges.join(parents, "node").join(root_parents, "root", "left")
        is_parent_edge = F.col("root") == F.col("parent")
        links = joined.select(
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("above", "root").alias("b"),
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0


def _merge_local_components(links: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition edges evenly and collapse each partition into stars, saving most iterations."""
    edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    return edges.repartition(n_tasks).mapInArrow(
        _compute_star_edges, "node bigint, root bigint"
    )


def _compute_star_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    if not (partition_batches := list(batches)):
        return
    edges = pa.Table.from_batches(partition_batches)
    nodes, endpoints = np.unique(
        np.r_[edges["node"], edges["root"]], return_inverse=True
    )
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})
