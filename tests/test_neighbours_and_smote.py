from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from propensa.operators.cells import KDTree
from propensa.queries import sampling as queries
from propensa.queries.visits import PREPARE_ENCODED_SQL
from tests.builders import create_dataframe
from tests.compare import to_pandas, rows, sql_to_pandas


def make_point_datasets():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(900, 4))
    return {
        "cloud": points,
        "lattice with many ties": rng.integers(0, 6, (900, 3)).astype(float),
        "a third are copies": np.vstack([points[:600], points[[0] * 300]]),
        "outliers": np.vstack(
            [points[:500] * 1e-6, 10.0 ** rng.integers(0, 9, (20, 4))]
        ),
        "all equal": np.ones((40, 2)),
        "fewer than k": points[:4],
        "one row": points[:1],
    }


def create_points_df(spark, points, labels=None):
    labels = [1] * len(points) if labels is None else labels
    records = [
        (i, point.tolist(), label)
        for i, (point, label) in enumerate(zip(points, labels))
    ]
    return create_dataframe(
        spark, records, "id long, features array<double>, y int"
    ).repartition(3)


def pairwise_distances(points):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def brute_force_knn(points, k=5):
    distances = pairwise_distances(points)
    knn_indices = distances.argsort(axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return [
        (point_id, rank, int(neighbour_id), float(distances[point_id, neighbour_id]))
        for point_id, neighbour_ids in enumerate(knn_indices)
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]


def load_encoded_visits(data_dir):
    return sql_to_pandas(data_dir, PREPARE_ENCODED_SQL).set_index("visit_id")


def test_kdtree_cells_cover_all_points_within_capacity():
    points = make_point_datasets()["cloud"]
    tree = KDTree.around(points, 50)
    sizes = np.unique(tree.locate(points)[0], return_counts=True)[1]
    assert len(sizes) == tree.n_cells and sizes.max() <= 50 and sizes.min() >= 12


@pytest.mark.parametrize(
    ("query", "recall"),
    [(queries.minority_neighbours, 1), (queries.minority_neighbours_approx, 0.9)],
)
def test_minority_neighbours_meet_recall_target(spark, any_dir, query, recall):
    minority = (
        load_encoded_visits(any_dir)
        .query("flag == 1")
        .drop(columns="flag")
        .sort_index()
    )
    result = to_pandas(query(spark, any_dir)).sort_values(
        ["visit_id", "neighbour_rank"]
    )
    assert list(result.visit_id) == list(minority.index.repeat(5))
    assert not result.duplicated(["visit_id", "neighbour_id"]).any()

    distances = pairwise_distances(minority.to_numpy())
    pair_indices = tuple(
        map(minority.index.get_indexer, (result.visit_id, result.neighbour_id))
    )
    np.testing.assert_allclose(result.distance, distances[pair_indices], atol=1e-12)
    ranked_distances = result.distance.to_numpy().reshape(-1, 5)
    assert (np.diff(ranked_distances) >= 0).all()
    assert (ranked_distances <= np.sort(distances)[:, 4:5] + 1e-12).mean() >= recall


def test_smote_balances_classes_by_interpolating_nearest_neighbours(spark, any_dir):
    visits = load_encoded_visits(any_dir)
    result = to_pandas(queries.smote_rebalance(spark, any_dir))
    originals = result[result.copy_no == 0]
    synthetic = result[result.copy_no > 0]
    assert result.flag.mean() == 0.5 and set(synthetic.flag) == {1}
    assert sorted(originals.visit_id) == sorted(visits.index)
    assert originals.neighbour_id.isna().all() and originals.gap.isna().all()
    assert all(
        sorted(n) == list(range(1, len(n) + 1))
        for _, n in synthetic.groupby("visit_id").copy_no
    )
    assert synthetic.gap.between(0, 1, inclusive="left").all()
    assert synthetic.gap.mean() == pytest.approx(0.5, abs=1 / np.sqrt(len(synthetic)))

    minority = visits.query("flag == 1").drop(columns="flag")
    base_idx, neighbour_idx = (
        minority.index.get_indexer(ids)
        for ids in (synthetic.visit_id, synthetic.neighbour_id)
    )
    points = minority.to_numpy()
    gap = synthetic.gap.to_numpy()[:, None]
    interpolated = points[base_idx] + gap * (points[neighbour_idx] - points[base_idx])
    np.testing.assert_allclose(np.stack(synthetic.features), interpolated, atol=1e-9)
    distances = pairwise_distances(points)
    assert (
        distances[base_idx, neighbour_idx] <= np.sort(distances)[base_idx, 4] + 1e-12
    ).all()


def test_smote_limits_checkpoint_count(spark, data_dir):
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        queries.smote_rebalance(spark, data_dir)
    assert checkpoint_spy.call_count <= 6
