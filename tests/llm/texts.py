"""Synthetic documents and reference implementations for the corpus tests."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key place first host lines line position positions words votes kept blob size item "
    "hash window start id block offset shard content a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "one",
    "  two  spaces   and\ttabs \n\n end ",
    "ÉCOLE école Straße 漢字 😀 ﬁ\xa0x\u2003 y\x85 z",
    "nul\0byte\r\nand\x0bfeeds\x0c it's we'll 12 345",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, so texts from different seeds share no phrases."""
    rng = random.Random(seed)
    lengths = [rng.randint(3, 8) for _ in range(n_words)]
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=length)) for length in lengths
    )


def article(seed: int, n_sentences: int = 12) -> str:
    """Generate prose-like text from random words and stop words, four sentences per line."""
    sentences = (
        "The {} {} of the {} is {} {} and {} {}.".format(
            *generate_text(seed * 1000 + i, 7).split()
        )
        for i in range(n_sentences)
    )
    return "".join(
        sentence + " \n"[i % 4 == 3] for i, sentence in enumerate(sentences)
    ).strip()


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = enumerate(text.split(" "))
    return " ".join(f"new{mark}at{i}" if i in positions else word for i, word in words)


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows and add ``CONFLICTING_COLUMNS``."""
    docs_df = create_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(n_partitions)
    return docs_df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def preserves_input_columns(result_df: DataFrame, docs_df: DataFrame) -> bool:
    """Return whether the input columns come first and the conflicting columns are unchanged."""
    extra_values = result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).first()
    return result_df.columns[: len(docs_df.columns)] == docs_df.columns and set(
        extra_values
    ) == {"own"}


def shingles(text: str | None, length: int) -> set[tuple[bytes, ...]]:
    """Return the set of word shingles in a text (naive reference)."""
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length + 1, 1 if words else 0))
    return {tuple(words[start : start + length]) for start in starts}


def components_by_all_pairs(
    texts: dict[int, str | None], length: int
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component (Jaccard similarity >= 0.8)."""
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted((len(shingles_a), len(shingles_b)))
        if min_size and 100 * min_size >= 80 * max_size:
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= 80 * (min_size + max_size - overlap):
                min_root, max_root = sorted((find_root(id_a), find_root(id_b)))
                parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in texts}
