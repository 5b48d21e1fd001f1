"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.boilerplate import remove_boilerplate
from propensa.llm.decontamination import decontaminate
from propensa.llm.frames import materialize
from propensa.llm.near_duplicates import drop_near_duplicates
from propensa.llm.quality_rules import drop_low_quality
from propensa.llm.queries import read_corpus, get_tokenizer_path
from propensa.llm.sentence_pieces import encode_pieces


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a weighted vote of the quality rules."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the first per group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, ending with the EOS id."""
    encoded_df = encode_pieces(docs, get_tokenizer_path("piece_bpe_32k.model"))
    return encoded_df.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each output as Parquet.

    Handling of nulls, empty and long texts, duplicate ids, duplicate rows and empty tables is
    defined by each stage's operator. All stages but the last preserve extra columns. In a full
    run, the first stage drops texts that are null or under 50 words, and the third drops
    duplicate rows.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
