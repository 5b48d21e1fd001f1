"""Detect near-duplicate documents with fast similarity sketches, LSH and exact verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.frames import select_one_per_key, place, row_key, clean_text_col
from propensa.llm.linking import SimilarityConfig, group_similar
from propensa.llm.sketches import Banding, fast_sketch


def near_duplicate_config(
    shingle_words: int = 5,
    min_percent: int = 80,
    recall: float = 0.99999,
    sketch_size: int = 256,
) -> SimilarityConfig:
    """Build a config matching texts with a shingle Jaccard similarity of at least ``min_percent``.

    Pairs exactly at the threshold are found with probability ``recall``, and more similar pairs
    with higher probability. Matches are verified on the full sets, so there are no false positives.
    """
    banding = Banding.tuned(min_percent / 100, recall, sketch_size)
    return SimilarityConfig(shingle_words, min_percent, fast_sketch, banding)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = near_duplicate_config(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the connected component, and that document is the one
    kept. Text is tokenized on ASCII whitespace, and only A-Z is lowercased.

    A null, empty or blank text has no shingles and forms its own component. A text shorter than
    a shingle counts as one shingle, and long texts are not truncated. Null ids sort last. Ties
    between linked rows with the same id are broken by text hash, and duplicate rows get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    return _group_near_duplicates(docs, similarity, id_col, text_col).select(
        F.col("place.key.id").alias(id_col),
        "n_shingles",
        F.col("first.key.id").alias("component_id"),
        (F.col("place") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = near_duplicate_config(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each component's canonical row with all columns, dropping exact duplicates too."""
    grouped_df = _group_near_duplicates(docs, similarity, id_col, text_col)
    canonical_keys_df = grouped_df.where(F.col("place") == F.col("first")).select(
        "place.key"
    )
    return select_one_per_key(
        docs, row_key(id_col, clean_text_col(text_col)), canonical_keys_df
    )


def _group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    text = clean_text_col(text_col)
    texts_df = docs.select(
        place(row_key(id_col, text)).alias("place"), text.alias("text")
    )
    return group_similar(texts_df, similarity)
