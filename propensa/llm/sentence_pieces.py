"""SentencePiece encoding that tokenizes each distinct word in the corpus once.

Pieces never cross a word boundary marker, so a text's token ids are the concatenation of its
words' ids. Exploding to one row per word would make the shuffle many times larger than the text,
so documents are packed into dictionary-encoded blocks (distinct words plus an index per position):

1. Each block hash-partitions its words into buckets. Even the most frequent word is shuffled only
   once per block.
2. Each bucket, one partition of the distinct-word table, encodes its words into token ids.
3. The results are joined back to their blocks, which reassemble the token ids by position.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from propensa.llm.batches import (
    TOKEN_DTYPE,
    Batches,
    ChunkTokenCache,
    split_batches,
    split_distinct_chunks,
    split_ranges_by_size,
    assemble_token_ids,
)
from propensa.llm.frames import MIB, quoted_col, clean_text_col
from propensa.session import shuffle_parallelism

WORD_BOUNDARY_MARKER = "▁"
BLOCK_BYTES = 16 * MIB

# Intermediate arrays are several times larger than the text, so blocks are processed in parts.
PART_BYTES = MIB
PART_WORDS = 250_000

# Appending these fields to a serialized model disables normalization: no character map, dummy
# prefix or whitespace trimming. Words split from normalized text must not be normalized again.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``token_ids``, matching SentencePiece output with EOS appended.

    If ``decode`` is set, a ``decoded`` column holds the text decoded from those ids. ``model_file``
    only needs to exist on the driver. Models with pieces that span words are rejected.

    Null or empty texts encode to just the EOS id, and long texts are not truncated. Rows with null
    or duplicate ids and duplicate rows are all preserved. Other columns are ignored, and empty
    input gives an empty result.
    """
    model = Path(model_file).read_bytes()
    _validate_model(SentencePieceProcessor(model_proto=model))
    n_partitions = shuffle_parallelism(docs.sparkSession)
    texts = docs.select(
        quoted_col(id_col).alias("id"), clean_text_col(text_col).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()

    # Sort so that a retried task builds the same blocks. Both consumers reuse this shuffle.
    blocks = (
        texts.sortWithinPartitions("id", "text")
        .mapInArrow(
            partial(_build_word_blocks, model, block_bytes),
            f"block bigint, ids array<{id_type}>, lengths binary, positions binary, words binary",
        )
        .repartition(n_partitions, "block")
    )
    encoded_words = (
        blocks.mapInArrow(
            partial(_build_encode_requests, n_partitions),
            "block bigint, bucket bigint, words binary",
        )
        .repartitionById(n_partitions, F.col("bucket").cast("int"))
        .mapInArrow(
            partial(_encode_requests, model),
            "block bigint, bucket bigint, sizes binary, pieces binary",
        )
    )
    schema = f"id {id_type}, token_ids array<int>" + (
        ", decoded string" if decode else ""
    )
    cogrouped = blocks.groupBy("block").cogroup(encoded_words.groupBy("block"))
    encoded_docs = cogrouped.applyInArrow(
        lambda block, responses: _assemble_token_table(
            model, n_partitions, decode, block, responses
        ),
        schema,
    )
    return encoded_docs.withColumnRenamed("id", id_col)


def decode_pieces(token_ids: Column, model_file: str) -> Column:
    """Decode arrays of token ids to text. Nulls are preserved, and control ids produce no text."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode_token_lists(processor, token_lists) for token_lists in batches)

    return decoded(token_ids)


def _validate_model(processor: SentencePieceProcessor) -> None:
    if processor.eos_id() < 0 or " " in processor.normalize("a b"):
        raise ValueError(
            "The model needs an end id, and must turn spaces into markers."
        )
    for piece in processor.id_to_piece(list(range(processor.vocab_size()))):
        if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER):
            raise ValueError(
                f"The piece {piece!r} spans words, so they cannot be encoded apart."
            )


def _build_word_blocks(
    model: bytes, block_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for index, batch in enumerate(split_batches(batches, block_bytes)):
        words, positions, lengths = _split_distinct_words(model, batch)
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | index],
                "ids": pa.ListArray.from_arrays([0, batch.num_rows], batch["id"]),
                "lengths": [_pack_numbers(lengths)],
                "positions": [_pack_numbers(positions)],
                "words": [_pack_words(words)],
            }
        )


def _split_distinct_words(
    model: bytes, block: pa.RecordBatch
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return a block's distinct words, the word index at each position, and per-text word counts."""
    normalize = SentencePieceProcessor(model_proto=model).normalize
    word_to_index: dict[bytes, int] = defaultdict(partial(next, count()))
    positions, lengths = [], []
    for part in split_batches([block], PART_BYTES):
        normalized = pa.array(
            [normalize(text.as_py()).encode() for text in part["text"]]
        )
        words, local_indices, n_words = split_distinct_chunks(normalized, _word_starts)
        positions.append(
            np.array([word_to_index[word] for word in words], np.int32)[local_indices]
        )
        lengths.append(n_words)
    return list(word_to_index), np.concatenate(positions), np.concatenate(lengths)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each marker run. Runs stay whole to allow indentation pieces."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    candidates = np.flatnonzero(data[:-2] == first)
    markers = candidates[
        (data[candidates + 1] == second) & (data[candidates + 2] == third)
    ]
    return markers[np.diff(markers, prepend=-1000) != 3]


def _build_encode_requests(
    n_buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["words"]):
            words = _unpack_words(packed.as_py())
            if rows := [
                {
                    "block": block_id,
                    "bucket": bucket,
                    "words": _pack_words([words[i] for i in indices]),
                }
                for bucket, indices in _group_indices_by_bucket(
                    words, n_buckets
                ).items()
            ]:
                yield pa.RecordBatch.from_pylist(rows)


def _encode_requests(model: bytes, batches: Batches) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model + _IDENTITY_NORMALIZER_SPEC)

    def encode_words(words: list[bytes]) -> list[bytes]:
        return [
            np.array(ids, TOKEN_DTYPE).tobytes()
            for ids in processor.encode(words, num_threads=1)
        ]

    cache = ChunkTokenCache(encode_words)
    for batch in split_batches(batches, MIB, "words"):
        sizes, pieces = [], []
        for packed in batch["words"].to_pylist():
            word_token_ids = cache.ids(_unpack_words(packed))
            sizes.append(_pack_numbers(np.fromiter(map(len, word_token_ids), np.int32)))
            pieces.append(zstandard.compress(b"".join(word_token_ids)))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "sizes": sizes,
                "pieces": pieces,
            }
        )


def _assemble_token_table(
    model: bytes, n_buckets: int, decode: bool, blocks: pa.Table, responses: pa.Table
) -> pa.Table:
    (block,) = blocks.drop_columns("ids").to_pylist()
    words = _unpack_words(block["words"])
    by_bucket = {response["bucket"]: response for response in responses.to_pylist()}
    word_token_ids = [b""] * len(words)
    for bucket, indices in _group_indices_by_bucket(words, n_buckets).items():
        pieces = zstandard.decompress(by_bucket[bucket]["pieces"])
        bounds = [0, *np.cumsum(_unpack_numbers(by_bucket[bucket]["sizes"])).tolist()]
        for index, (start, stop) in zip(indices, pairwise(bounds), strict=True):
            word_token_ids[index] = pieces[start:stop]

    processor = SentencePieceProcessor(model_proto=model)
    positions = _unpack_numbers(block["positions"])
    lengths = _unpack_numbers(block["lengths"])
    starts = np.r_[0, np.cumsum(lengths)]
    end_id = processor.eos_id()
    parts = [
        assemble_token_ids(
            word_token_ids,
            positions[starts[low] : starts[high]],
            lengths[low:high],
            end_id,
        )
        for low, high in split_ranges_by_size(lengths, PART_WORDS)
    ]
    columns = {"id": blocks["ids"][0].values, "token_ids": pa.chunked_array(parts)}
    if decode:
        columns["decoded"] = pa.chunked_array(
            [_decode_token_lists(processor, part) for part in parts]
        )
    return pa.table(columns)


def _decode_token_lists(
    processor: SentencePieceProcessor, token_lists: pa.ListArray
) -> pa.Array:
    rows = token_lists.to_numpy(zero_copy_only=False)
    texts = [None if ids is None else processor.decode(ids.tolist()) for ids in rows]
    return pa.array(texts, pa.string())


def _group_indices_by_bucket(
    words: list[bytes], n_buckets: int
) -> dict[int, list[int]]:
    indices_by_bucket: dict[int, list[int]] = {}
    for index, word in enumerate(words):
        indices_by_bucket.setdefault(zlib.crc32(word) % n_buckets, []).append(index)
    return indices_by_bucket


def _pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(b" ".join(words))


def _unpack_words(packed: bytes) -> list[bytes]:
    joined = zstandard.decompress(packed)
    return joined.split(b" ") if joined else []


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress integers as byte planes, lowest first. The mostly zero high planes compress well."""
    return zstandard.compress(
        numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<i4")
