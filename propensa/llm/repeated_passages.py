"""Substring deduplication: keep each shared passage only in the first document containing it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.batches import Batches, split_batches
from propensa.llm.frames import (
    annotate_docs,
    broadcast_if_small,
    quoted_col,
    place,
    row_key,
    materialize,
    clean_text_col,
    remove_at_positions,
    workspace,
)
from propensa.llm.linking import SimilarityConfig, group_similar
from propensa.llm.sketches import Banding, minhash
from propensa.llm.word_hashes import (
    HASH_BATCH_BYTES,
    HashLists,
    window_hashes,
    word_hashes,
)

MIN_WORDS = 50


def paragraph_similarity_config(
    shingle_words: int = 5,
    min_percent: int = 80,
    recall: float = 0.999,
    sketch_size: int = 90,
) -> SimilarityConfig:
    """Build a MinHash LSH config that reaches ``recall`` at the given Jaccard threshold."""
    banding = Banding.tuned(min_percent / 100, recall, sketch_size)
    return SimilarityConfig(shingle_words, min_percent, minhash, banding)


def remove_repeated_passages(
    docs: DataFrame,
    similarity: SimilarityConfig = paragraph_similarity_config(),
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in an earlier document.

    The first pass removes exact and near-duplicate paragraphs. The second removes exact copies
    embedded in a paragraph, which barely affect its similarity. The document with the lowest id
    keeps all its occurrences of a passage. All rows and columns are returned, plus
    ``n_paragraphs_removed`` and ``n_words_removed``, which overwrite any columns of those names.

    Null, empty and short texts are unchanged, long texts are processed in full, and a complete
    duplicate becomes empty. Null ids sort last, and ties on id are broken by a hash of the text.
    Duplicate rows count as one document and are not deduplicated against each other. Empty input
    gives an empty result.
    """
    if min_words < 1:
        raise ValueError(f"A passage needs at least one word, not {min_words}.")
    text = clean_text_col(text_col)
    key = row_key(id_col, text)

    def select_texts(df: DataFrame) -> DataFrame:
        return df.select(key.alias("key"), text.alias("text"))

    def remove_paragraphs(findings: Column) -> dict[str, Column]:
        deduped = F.array_join(
            remove_at_positions(F.split(text, "\n"), findings["positions"]), "\n"
        )
        return {
            text_col: F.when(findings.isNull(), quoted_col(text_col)).otherwise(
                deduped
            ),
            "n_paragraphs_removed": _count_positions(findings["positions"]),
            "n_words_removed": F.coalesce(findings["n_words"], F.lit(0)),
        }

    def remove_words(findings: Column) -> dict[str, Column]:
        # Remove each word along with its leading whitespace, but preserve line breaks.
        words = F.regexp_extract_all(text, F.lit(r"\G(\s*+\S+|\s+)"), 0)
        deduped = F.array_join(_blank_words(words, findings["positions"]), "")
        return {
            text_col: F.when(findings.isNull(), quoted_col(text_col)).otherwise(
                deduped
            ),
            "n_words_removed": F.col("n_words_removed")
            + _count_positions(findings["positions"]),
        }

    repeated_paragraphs = _find_repeated_paragraphs(
        select_texts(docs), similarity, min_words
    )
    paragraph_deduped = materialize(
        annotate_docs(
            docs,
            key,
            _broadcast_findings_if_small(repeated_paragraphs),
            remove_paragraphs,
        )
    )
    repeated_words = _find_repeated_word_positions(
        select_texts(paragraph_deduped), min_words
    )
    return annotate_docs(
        paragraph_deduped,
        key,
        _broadcast_findings_if_small(repeated_words),
        remove_words,
    )


def _find_repeated_paragraphs(
    texts: DataFrame, similarity: SimilarityConfig, min_words: int
) -> DataFrame:
    """Find each document's lines whose similarity group first appears in an earlier document.

    A line shorter than ``min_words`` is flagged only within a long enough run of exact or
    near-duplicate lines, so headings and stock phrases are preserved.
    """
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "text")
    )
    paragraphs = lines.select(
        place(F.col("key"), F.col("position")).alias("place"), "text"
    )
    is_blank = F.col("n_words") == 0
    duplicates = (
        group_similar(paragraphs, similarity)
        .where(is_blank | (F.col("place.key") != F.col("first.key")))
        .select("place.key", "place.position", "n_words")
    )
    run_id = F.col("position") - F.dense_rank().over(
        Window.partitionBy("key").orderBy("position")
    )
    run_words = F.sum("n_words").over(Window.partitionBy("key", "run"))
    return materialize(
        duplicates.distinct()
        .withColumn("run", run_id)
        .withColumn("run_words", run_words)
        .where(~is_blank & (F.col("run_words") >= min_words))
        .groupBy("key")
        .agg(
            F.collect_list("position").alias("positions"),
            F.sum("n_words").alias("n_words"),
        )
    )


def _find_repeated_word_positions(texts: DataFrame, min_words: int) -> DataFrame:
    """Find each document's word positions in ``min_words`` windows seen in an earlier document.

    A window's anchor is the MinHash of its n-grams of half the window length. Identical windows
    have identical anchors and adjacent windows usually share one, so a small set of anchors finds
    all candidate duplicates (winnowing; Schleimer, Wilkerson and Aiken 2003). Only candidate
    windows are then compared, using a second hash.
    """
    keyed_texts = texts.select(
        place(F.col("key")).alias("place"), F.col("text").cast("binary")
    )
    place_ddl = f"place {keyed_texts.schema['place'].dataType.simpleString()}"
    with workspace(texts.sparkSession) as store:
        anchors = store(
            keyed_texts.mapInArrow(
                partial(_hash_anchor_batches, min_words),
                f"{place_ddl}, anchors array<bigint>",
            )
        ).select("place", F.explode("anchors").alias("anchor"))
        shared_anchors = store(
            anchors.groupBy("anchor").count().where(F.col("count") > 1).drop("count")
        )
        candidates = store(
            anchors.join(broadcast_if_small(shared_anchors), "anchor", "left_semi")
            .groupBy("place")
            .agg(F.collect_set("anchor").alias("anchors"))
        )
        windows = store(
            keyed_texts.join(
                broadcast_if_small(candidates, 8 * F.size("anchors")), "place"
            ).mapInArrow(
                partial(_hash_window_batches, min_words),
                f"{place_ddl}, start int, anchor bigint, hash bigint",
            )
        )
        first_seen = store(
            windows.groupBy("anchor", "hash").agg(F.min("place").alias("first"))
        )
        duplicates = windows.join(first_seen, ["anchor", "hash"]).where(
            F.col("place") != F.col("first")
        )
        starts = duplicates.groupBy("place.key").agg(
            F.sort_array(F.collect_set("start")).alias("at")
        )
        return materialize(
            starts.select(
                "key", _covered_positions(F.col("at"), min_words).alias("positions")
            )
        )


def _covered_positions(starts: Column, length: int) -> Column:
    """Return the distinct positions covered by windows of ``length`` at the sorted ``starts``."""

    def expand_window(start: Column, next_start: Column) -> Column:
        return F.sequence(start, F.least(start + length, next_start) - 1)

    return F.flatten(
        F.zip_with(starts, F.slice(starts, 2, F.size(starts)), expand_window)
    )


def _blank_words(words: Column, positions: Column) -> Column:
    """Blank out the words at the given positions, keeping only their leading line breaks."""

    def rebuild_words(word_array: Column) -> Column:
        def with_index(index: Column, word: Column) -> Column:
            return F.struct(index.alias("at"), word.alias("word"))

        remaining = remove_at_positions(
            F.transform(word_array, lambda word, i: with_index(i, word)), positions
        )
        line_breaks = F.transform(
            positions,
            lambda i: with_index(
                i, F.regexp_replace(F.get(word_array, i), r"[^\n]", "")
            ),
        )
        return F.sort_array(F.concat(remaining, line_breaks))["word"]

    return F.transform(F.array(words), rebuild_words)[0]


def _count_positions(positions: Column) -> Column:
    return F.coalesce(F.array_size(positions), F.lit(0)).cast("long")


def _broadcast_findings_if_small(findings: DataFrame) -> DataFrame:
    return broadcast_if_small(findings, 4 * F.size("positions"))


def _window_anchors(words: HashLists, length: int) -> HashLists:
    return window_hashes(words, length, run_length=(length + 1) // 2)


def _hash_anchor_batches(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, HASH_BATCH_BYTES):
        anchors = _window_anchors(word_hashes(batch["text"].to_pylist()), length)
        yield pa.record_batch(
            {"place": batch["place"], "anchors": anchors.distinct().to_arrow()}
        )


def _hash_window_batches(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, HASH_BATCH_BYTES):
        words = word_hashes(batch["text"].to_pylist())
        windows = window_hashes(words, length)
        anchors = _window_anchors(words, length).values.view(np.int64)
        # Whether an anchor is shared is the same for all texts, so the lists can be flattened.
        is_shared = pc.is_in(anchors, batch["anchors"].flatten())
        indices = np.flatnonzero(is_shared.to_numpy(zero_copy_only=False))
        row_indices = np.searchsorted(windows.bounds, indices, side="right") - 1
        yield pa.record_batch(
            {
                "place": batch["place"].take(row_indices),
                "start": (indices - windows.bounds[row_indices]).astype(np.int32),
                "anchor": anchors[indices],
                "hash": windows.values[indices].view(np.int64),
            }
        )
