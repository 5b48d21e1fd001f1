"""Parquet storage for training token ids, laid out for selective reads.

A store is a directory with two tables. ``tokens`` has one row per document, range-partitioned and
sorted by id: doc_id, shard, offset (token offset within the shard), n_tokens, and the token_ids
array. ``shards`` has one row per shard with its global start offset. It is written last, so a
store without it is incomplete.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from propensa.llm.batches import (
    TOKEN_DTYPE,
    Batches,
    ChunkTokenCache,
    split_batches,
    split_distinct_chunks,
    assemble_token_ids,
)
from propensa.llm.frames import MIB, broadcast_if_small, quoted_col, clean_text_col
from propensa.session import shuffle_parallelism
from propensa.sources.files import is_complete, mark_complete

BATCH_BYTES = 8 * MIB
CHUNKS_PER_CALL = 500


@dataclass(frozen=True)
class FileLayout:
    """Parquet row group and page sizes, which set the granularity of data skipping."""

    row_group_bytes: int = 32 * MIB
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def options(self) -> dict[str, str | int]:
        return {
            "compression": "zstd",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            # Dictionary-encode token ids. The v2 writer delta-encodes the increasing integers.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": "true",
            "parquet.dictionary.page.size": 4 * MIB,
        }


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    n_shards: int | None = None,
    layout: FileLayout = FileLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text, append ``end_id``, and write a store to the new directory ``store_dir``.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library and only needs to exist on the
    driver. No special tokens are added, and nothing is truncated or padded. ``n_shards`` defaults
    to the number of shuffle partitions.

    Null or empty texts are stored as just ``end_id``, and long texts in full. Null ids sort first,
    ties on id are broken by a hash of the text, and duplicate rows are preserved. Other columns
    are ignored, and empty input gives an empty store.
    """
    spark = docs.sparkSession
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), clean_text_col(text_col).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    (
        # The content hash lets rows with a heavily duplicated id be split across shards.
        texts.withColumn("content", F.xxhash64("text"))
        .repartitionByRange(n_shards or shuffle_parallelism(spark), "doc_id", "content")
        .sortWithinPartitions("doc_id", "content")
        .mapInArrow(
            partial(_encode_shard, shared, end_id),
            f"doc_id {id_type}, offset bigint, n_tokens bigint, token_ids array<int>",
        )
        .select(
            "doc_id",
            F.spark_partition_id().alias("shard"),
            "offset",
            "n_tokens",
            "token_ids",
        )
        .write.options(**layout.options())
        .parquet(f"{store_dir}/tokens")
    )

    by_shard = spark.read.parquet(f"{store_dir}/tokens").groupBy("shard")
    totals = by_shard.agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    totals.withColumn("start", start).write.parquet(f"{store_dir}/shards")
    mark_complete(spark, f"{store_dir}/shards")


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all documents as doc_id, start (global token offset), n_tokens and token_ids.

    Column pruning skips ``token_ids`` unless it is selected, and a filter on ``doc_id`` reads only
    the pages that can match.
    """
    if not is_complete(spark, f"{store_dir}/shards"):
        raise LookupError(f"There is no finished token store in {store_dir}.")
    shards = spark.read.parquet(f"{store_dir}/shards").select("shard", "start")
    docs = spark.read.parquet(f"{store_dir}/tokens").join(
        broadcast_if_small(shards), "shard"
    )
    start = (F.col("start") + F.col("offset")).alias("start")
    return docs.select("doc_id", start, "n_tokens", "token_ids")


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at global offsets ``[start, stop)``, as one slice per document."""
    docs = read_token_store(spark, store_dir)
    slice_start = F.greatest("start", F.lit(start))
    slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    overlapping = docs.where(slice_start < slice_end)
    # Find the doc_id bounds without reading token ids, so the second scan can skip pages.
    min_id, max_id = overlapping.agg(F.min("doc_id"), F.max("doc_id")).first()
    token_slice = F.slice(
        "token_ids",
        (slice_start - F.col("start") + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    return overlapping.where(
        F.col("doc_id").between(min_id, max_id) | F.col("doc_id").isNull()
    ).select("doc_id", slice_start.alias("start"), token_slice.alias("token_ids"))


def _encode_shard(
    shared: Broadcast, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    # Python workers reuse broadcast values across tasks, so the encoder's cache is reused too.
    worker_state, shard_offset = shared.value, 0
    for batch in split_batches(batches, BATCH_BYTES):
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        ids = worker_state["encoder"].encode(batch["text"], end_id)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array(shard_offset + offsets[:-1]),
                pa.array(np.diff(offsets)),
                ids,
            ],
            names=["doc_id", "offset", "n_tokens", "token_ids"],
        )
        shard_offset += offsets[-1]


class _Encoder:
    """Tokenizer wrapper that splits texts into cacheable chunks without changing their token ids.

    Plain byte-level BPE starts a token at whitespace after a visible character, and at a comma or
    period after a letter. Texts can therefore be split into words, most of which repeat. All other
    tokenizers receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and not any(
                re.search(r"[^!-~]|[,.]", token.content) for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        # In a byte-level vocabulary, each character represents one byte.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        chunks, positions, lengths = split_distinct_chunks(texts, self._cuts)
        return assemble_token_ids(self._table.ids(chunks), positions, lengths, end_id)

    @cached_property
    def _table(self) -> ChunkTokenCache:
        return ChunkTokenCache(self._encode_chunks)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        if not self._by_word:
            return np.empty(0, np.int64)
        candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
        byte = data[candidates]
        prev = data[candidates - 1]
        lead = data[candidates - 2]
        # Printable ASCII and two-byte characters from U+00C0 upward are never whitespace.
        after_visible = ((prev > 0x20) & (prev < 0x7F)) | (
            (lead >= 0xC3) & (lead <= 0xDF)
        )
        after_letter = (prev >= ord("a")) & (prev <= ord("z"))
        is_whitespace = np.isin(byte, list(b" \n"))
        is_punctuation = np.isin(byte, list(b",."))
        return candidates[
            (is_whitespace & after_visible) | (is_punctuation & after_letter)
        ]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        texts = [chunk.decode() for chunk in chunks]
        if not self._by_word:
            return [
                np.array(self._ids([text]), TOKEN_DTYPE).tobytes() for text in texts
            ]
        groups = (
            texts[i : i + CHUNKS_PER_CALL]
            for i in range(0, len(texts), CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, groups)), TOKEN_DTYPE)
        chunk_ends = np.cumsum(list(map(len, chunks)))
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), chunk_ends, side="right"
        )
        packed = ids.tobytes()
        bounds = [0, *(TOKEN_DTYPE.itemsize * token_ends).tolist()]
        return [packed[start:stop] for start, stop in pairwise(bounds)]

    def _ids(self, texts: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([texts], **options)[0].ids
