from __future__ import annotations

from itertools import count

import pytest

from propensa.llm import components
from propensa.llm.frames import workspace
from tests.builders import create_dataframe
from tests.compare import assert_same_rows, rows

GRAPHS = {
    "triangles": (
        [(n + a, n + b) for n in range(0, 150, 3) for a, b in ((0, 1), (1, 2), (2, 0))],
        [(node, node - node % 3) for node in range(150) if node % 3],
    ),
    "repeated links": (
        [(n, n + 1) for n in range(0, 200, 2)] * 3,
        [(n + 1, n) for n in range(0, 200, 2)],
    ),
}


@pytest.mark.parametrize(("links", "roots"), GRAPHS.values(), ids=list(GRAPHS))
def test_assigns_one_root_per_node_across_partitions(
    spark, no_broadcast, monkeypatch, links, roots
):
    monkeypatch.setattr(components, "TASK_EDGES", 40)
    store_counter = count()
    with workspace(spark) as store:

        def store_with_limit(df):
            assert next(store_counter) < 15, "The components do not settle."
            return store(df)

        edges_df = create_dataframe(spark, links, "a bigint, b bigint").coalesce(1)
        assert_same_rows(
            rows(components.connected_components(edges_df, store_with_limit)), roots
        )
