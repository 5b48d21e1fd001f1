from __future__ import annotations

import random

import numpy as np
import pytest

from propensa.llm import components
from propensa.llm.frames import workspace
from propensa.llm.sketches import Banding, fast_sketch, minhash
from propensa.llm.word_hashes import shingle_hashes, word_hashes
from propensa.sources.files import entries
from propensa.sources.scratch import shared_folder
from tests.builders import create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, shingles


@pytest.mark.parametrize("sketch", [fast_sketch, minhash])
@pytest.mark.parametrize("size", [9, 90, 2700])
def test_sketches_estimate_jaccard_similarity(sketch, size):
    rng = np.random.default_rng(0)

    def estimate_jaccard() -> float:
        union = rng.integers(0, 2**64, size * 10 // 9, np.uint64)
        return np.mean(sketch(union[:size], 256) == sketch(union[-size:], 256))

    estimates = [estimate_jaccard() for _ in range(200)]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.2 * (0.8 * 0.2 / 256) ** 0.5


def test_single_shingle_fills_every_bin():
    sketch_a, sketch_b = (
        fast_sketch(np.array([value], np.uint64), 256) for value in (1, 2)
    )
    assert not (sketch_a == sketch_b).any()


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS[1:], "a b a b A B", "a b c d e f"])
def test_hashed_shingle_count_matches_reference(text):
    for length in (1, 2, 5):
        (hashes,) = shingle_hashes(word_hashes([text.encode()]), length)
        assert len(hashes) == len(shingles(text, length))


def test_banding_maximizes_rows_per_band_at_target_recall():
    assert Banding.tuned(0.8, 0.99999, 256) == Banding(bands=42, rows=6)
    assert Banding(bands=36, rows=7).collision_chance(0.8) < 0.99999
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.99999, 8)


def test_connected_components_resolves_chain_and_star_graphs_across_tasks(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(components, "TASK_EDGES", 100)
    nodes = random.Random(0).sample(range(10_000), 600)
    chain, star = nodes[:60], nodes[60:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    entries_before = entries(spark, shared_folder(spark))
    with workspace(spark) as store:
        components_df = components.connected_components(
            create_dataframe(spark, edges, "a bigint, b bigint"), store
        )
        roots = sorted(map(tuple, components_df.collect()))
    expected = [
        (node, min(component)) for component in (chain, star) for node in component
    ]
    assert roots == sorted((node, root) for node, root in expected if node != root)
    assert set(entries(spark, shared_folder(spark))) <= set(entries_before)
