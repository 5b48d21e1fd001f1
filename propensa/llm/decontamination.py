"""Benchmark decontamination of training text using word n-gram matching."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.frames import (
    annotate_docs,
    broadcast_if_small,
    quoted_col,
    row_key,
    materialize,
    clean_text_col,
    remove_at_positions,
    exclude_by_key,
    workspace,
)
from propensa.operators.joins import union_all

# Word characters are ASCII letters and digits, plus all non-ASCII characters.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

WINDOW_WORDS = 10

# Number of 8-byte hashes broadcast per scan. Larger benchmarks require multiple scans.
HASHES_PER_SCAN = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report which items of ``benchmark`` (item_id, text) each document overlaps, and where.

    Texts are compared word by word, with A-Z lowercased and ASCII punctuation ignored. Each item
    is split into sliding windows of ``window_words`` words; a shorter item is a single window. The
    result contains the id, ``n_words``, ``hit_words`` (zero-based positions of all words in a
    matching window) and ``item_ids`` (distinct, sorted as strings).

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    An item without an id contributes to ``hit_words`` but not ``item_ids``. Texts are never
    truncated. Duplicate rows and rows with null or duplicate ids each get the result for their own
    text. Other columns are ignored. Empty input produces empty output, and an empty benchmark
    leaves every document clean.
    """
    texts = _select_keyed_texts(docs, id_col, text_col)
    matches = _find_benchmark_matches(texts, benchmark, window_words, hashes_per_scan)
    n_words = F.regexp_count("text", F.lit(f"{WORD_CHARACTER}+")).cast("long")
    return (
        texts.select("key", n_words.alias("n_words"))
        .join(matches, "key", "left")
        .select(
            F.col("key.id").alias(id_col),
            "n_words",
            F.coalesce("hit_words", F.array()).alias("hit_words"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the ``"documents"``, or only the ``"spans"``, flagged by ``find_contamination``.

    A span runs from its first matched word up to the next unmatched word. Clean rows, including
    those with null text, and all columns other than the text are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}.")
    text = clean_text_col(text_col)
    key = row_key(id_col, text)
    matches = _find_benchmark_matches(
        _select_keyed_texts(docs, id_col, text_col),
        benchmark,
        window_words,
        hashes_per_scan,
    )
    if remove == "documents":
        return exclude_by_key(docs, key, matches)

    separator = WORD_CHARACTER.replace("^", "")
    prefix = F.regexp_extract(text, f"^{separator}*", 0)
    words = F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+{separator}*"), 0)

    def build_columns(annotation: Column) -> dict[str, Column]:
        cleaned_text = F.concat(
            prefix,
            F.array_join(remove_at_positions(words, annotation["hit_words"]), ""),
        )
        return {
            text_col: F.when(annotation.isNull(), quoted_col(text_col)).otherwise(
                cleaned_text
            )
        }

    spans = broadcast_if_small(matches.drop("item_ids"), 4 * F.size("hit_words"))
    return annotate_docs(docs, key, spans, build_columns)


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = clean_text_col(text_col)
    return docs.select(row_key(id_col, text).alias("key"), text.alias("text"))


def _find_benchmark_matches(
    texts: DataFrame, benchmark: DataFrame, window_words: int, hashes_per_scan: int
) -> DataFrame:
    """Materialize one row per contaminated text, verifying hash matches by exact comparison."""
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}.")
    with workspace(texts.sparkSession) as materialize_temp:
        benchmark_windows = materialize_temp(
            _build_benchmark_windows(benchmark, window_words)
        )
        n_hashes, lengths = benchmark_windows.agg(
            F.count("*"), F.collect_set("length")
        ).first()
        n_scans = max(1, math.ceil(n_hashes / hashes_per_scan))
        shards = (
            benchmark_windows.where(F.pmod("hash", F.lit(n_scans)) == scan)
            for scan in range(n_scans)
        )
        candidates = union_all(
            materialize_temp(_find_candidate_windows(texts, shard, sorted(lengths)))
            for shard in shards
        )
        matched_positions = F.array_distinct(F.flatten(F.collect_set("covered")))
        return materialize(
            candidates.join(benchmark_windows, "phrase")
            .groupBy("key")
            .agg(
                F.sort_array(matched_positions).alias("hit_words"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        _tokenize(clean_text_col("text")).alias("words"),
    )
    length = F.greatest(F.least(F.size("words"), F.lit(window_words)), F.lit(1))
    windows = _explode_windows(items.withColumn("length", length))
    phrase = F.array_join("window", " ")
    window_hash = F.xxhash64("window")
    hashed_windows = windows.select(
        "item_id", "length", phrase.alias("phrase"), window_hash.alias("hash")
    )
    return hashed_windows.distinct()


def _find_candidate_windows(
    texts: DataFrame, benchmark_windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Generate sliding windows map-side and shuffle only those that match a benchmark hash."""
    words = texts.select("key", _tokenize(F.col("text")).alias("words"))
    windows = _explode_windows(
        words.withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
    )
    hashes = F.broadcast(benchmark_windows.select("hash").distinct())
    span = F.sequence("start", F.col("start") + F.col("length") - 1)
    return (
        windows.join(hashes, F.xxhash64("window") == F.col("hash"), "left_semi")
        .groupBy("key", F.array_join("window", " ").alias("phrase"))
        .agg(F.array_distinct(F.flatten(F.collect_set(span))).alias("covered"))
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams of size ``length``, adding ``start`` and ``window`` columns."""
    last_start = F.size("words") - F.col("length")
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    window = F.slice("words", F.col("start") + 1, F.col("length"))
    return (
        df.withColumn("start", F.explode(starts))
        .withColumn("window", window)
        .drop("words")
    )


def _tokenize(text: Column) -> Column:
    # ``lower`` is much faster but also lowercases non-ASCII letters, so use it only on ASCII text.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(f"{WORD_CHARACTER}+"), 0)
