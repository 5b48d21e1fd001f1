from __future__ import annotations

import random
from dataclasses import replace

from propensa.llm import linking, queries
from propensa.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_config,
)
from propensa.llm.sketches import Banding
from tests.compare import assert_same_rows, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    components_by_all_pairs,
    documents,
    replace_words,
    preserves_input_columns,
    generate_text,
    shingles,
)


def compute_expected_rows(
    texts_by_id: dict[int, str | None], shingle_words: int
) -> list[tuple]:
    roots = components_by_all_pairs(texts_by_id, shingle_words)
    return [
        (
            doc_id,
            len(shingles(text, shingle_words)),
            roots[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id, text in sorted(texts_by_id.items())
    ]


def test_near_dedup_matches_brute_force(spark, tiny_dir, sample_texts):
    assert rows(queries.near_dedup(spark, tiny_dir)) == compute_expected_rows(
        sample_texts, 2
    )


def test_large_clusters_near_threshold_match_brute_force(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_SHINGLES", 3000)
    rng = random.Random(0)
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        "a b c d e f",
        "g h i j",
        "g h i j k",
        # Unique edits, shared edits, and a transitive chain whose endpoints do not overlap.
        *(
            replace_words(base_text, *rng.sample(range(100), rng.randint(2, 8)), mark=n)
            for n in range(100)
        ),
        *(
            replace_words(base_text, *rng.sample(range(0, 100, 5), rng.randint(4, 12)))
            for _ in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        generate_text(3, 100_000),
        f"{generate_text(4, 5000)} {generate_text(3, 100_000)}",
        f"{generate_text(3, 60_000)} {generate_text(5, 40_000)}",
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, texts_by_id.items()), near_duplicate_config(shingle_words=2)
    )
    assert rows(result_df) == compute_expected_rows(texts_by_id, 2)


def test_finds_all_duplicates_when_all_texts_hash_to_one_bucket(spark):
    texts_by_id = dict(
        enumerate(
            replace_words(generate_text(n % 20, 80), n % 3, mark=n) for n in range(50)
        )
    )
    single_bucket_config = replace(
        near_duplicate_config(),
        banding=Banding(1, 1),
        sketch=lambda hashes, _: hashes[:1] * 0,
    )
    result_df = find_near_duplicates(
        documents(spark, texts_by_id.items()), single_bucket_config
    )
    assert rows(result_df) == compute_expected_rows(texts_by_id, 5)


def test_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    expected = [
        (3, text_a),
        (3, text_b),
        (None, "alone"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(
        spark, [(None, text_a), (7, replace_words(text_a, 50)), (3, text_b), *expected]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(rows(deduplicated_df.select("doc_id", "text")), expected)
    assert preserves_input_columns(deduplicated_df, docs_df)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
