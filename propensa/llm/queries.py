"""Run each corpus operator with production settings on a directory of ``<table>.parquet`` data.

Where a result can be expressed in SQL, the equivalent DuckDB statement follows the query.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.boilerplate import remove_boilerplate
from propensa.llm.decontamination import find_contamination
from propensa.llm.html_text import extract_text
from propensa.llm.licenses import scan_licenses
from propensa.llm.near_duplicates import find_near_duplicates, near_duplicate_config
from propensa.llm.quality_rules import score_quality
from propensa.llm.repeated_passages import remove_repeated_passages
from propensa.llm.secret_ledger import BASE_RULES, scan_secrets
from propensa.llm.sentence_pieces import encode_pieces
from propensa.llm.token_store import read_token_store, write_token_store
from propensa.sources.files import read_parquet
from propensa.sources.scratch import scratch_folder


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a full Parquet table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Resolve a tokenizer file's path using the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back and checksum each one's token ids."""
    store_dir = scratch_folder(spark, "tokens")
    vocab_path = get_tokenizer_path("byte_bpe_50k.json")
    write_token_store(read_corpus(spark, data_dir), store_dir, vocab_path, end_id=0)

    @F.arrow_udf("bigint")
    def crc32(token_id_lists: pa.Array) -> pa.Array:
        packed = (
            ids.values.to_numpy().astype("<u4").tobytes() for ids in token_id_lists
        )
        return pa.array(map(zlib.crc32, packed), pa.int64())

    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the supporting findings."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.size("licenses").cast("long").alias("n_findings"),
        F.col("licenses").alias("findings"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document."""
    cleaned_df = remove_boilerplate(
        read_corpus(spark, data_dir), count_col="n_lines_removed"
    )
    return cleaned_df.select("doc_id", "source", "n_lines_removed", "text")


LINE_DEDUP_SQL = r"""
WITH parts AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM parts
),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM numbered
),
sites AS (SELECT source, count(*) AS n_pages FROM documents GROUP BY source),
counted AS (
    SELECT lines.*, n_pages, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, bare) AS n_with
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
),
judged AS (SELECT *, bare <> '' AND n_with >= 2 AND n_with / n_pages > 0.02 AS goes FROM counted)
SELECT d.doc_id, d.source, count(*) FILTER (goes) AS n_lines_removed,
    CASE WHEN any_value(d.text) IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text
FROM documents d LEFT JOIN judged USING (doc_id) GROUP BY d.doc_id, d.source
"""


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality probability and ``kept`` flag."""
    scores_df, _ = score_quality(read_corpus(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scores_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and decoded text."""
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_pieces(read_corpus(spark, data_dir), model_path, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger."""
    findings_df = scan_secrets(
        read_corpus(spark, data_dir), scratch_folder(spark, "ledger")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    cleaned_df = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_words_removed", "n_paragraphs_removed", "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: overlapping words and matched items."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


_OVERLAP_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_OVERLAP_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_OVERLAP_WORDS_SQL} AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS n FROM items WHERE len(words) > 0),
known AS (
    SELECT item, array_to_string(words[first:first + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS first FROM sized)
),
seen AS (
    SELECT doc_id, first, n, array_to_string(words[first:first + n - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - n + 2)) AS first
        FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM sized)) AS n FROM docs)
    )
),
hits AS (
    SELECT doc_id, item, unnest(range(first, first + n)) AS word FROM seen JOIN known USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text from each web page."""
    pages_df = extract_text(read_corpus(spark, data_dir, "pages"))
    return pages_df.select("page_id", "url", "title", "text")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), near_duplicate_config(shingle_words=2)
    )
