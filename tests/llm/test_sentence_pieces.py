from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from propensa.llm import queries
from propensa.llm.batches import ChunkTokenCache
from propensa.llm.sentence_pieces import (
    PART_BYTES,
    PART_WORDS,
    decode_pieces,
    encode_pieces,
)
from tests.builders import create_dataframe
from tests.compare import assert_same_rows, get_physical_plan, rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

MODEL = queries.get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL)


def round_trip(text: str | None) -> tuple[list[int], str]:
    ids = REFERENCE_TOKENIZER.encode(text or "", add_eos=True)
    return ids, REFERENCE_TOKENIZER.decode(ids)


def test_edge_case_encoding_matches_reference_tokenizer(spark):
    rng = random.Random(0)
    fragments = [*" \n\ta1.é▁漢𒀀\0", " ", " " * 7, "the", "<s>", "</s>", "<0x0A>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 100_000),
        "x" * 20_000,
        " " * 1000,
    ]
    input_rows = [*enumerate(texts), (None, "no id"), (4, "same"), (4, "same")]
    encoded_df = encode_pieces(
        documents(spark, input_rows), MODEL, decode=True, block_bytes=30_000
    )
    assert_same_rows(
        rows(encoded_df), [(doc_id, *round_trip(text)) for doc_id, text in input_rows]
    )
    assert "ReusedExchange" in get_physical_plan(encoded_df)


def test_large_block_split_into_parts_matches_reference_tokenizer(spark):
    texts = [
        None,
        *(generate_text(seed, PART_WORDS // 2) for seed in range(3)),
        "",
        *EDGE_CASE_TEXTS,
    ]
    assert sum(len(text or "") for text in texts) > PART_BYTES
    input_rows = list(enumerate(texts))
    encoded_df = encode_pieces(
        documents(spark, input_rows).coalesce(1), MODEL, decode=True
    )
    assert sorted(map(tuple, encoded_df.collect())) == [
        (doc_id, *round_trip(text)) for doc_id, text in input_rows
    ]


def test_query_hashes_token_ids_and_decoded_text(spark, tiny_dir, sample_texts):
    def compute_count_and_digests(text: str) -> tuple:
        ids, decoded = round_trip(text)
        serialized_ids = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, decoded)
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert rows(queries.sentence_pieces(spark, tiny_dir)) == expected


def test_handles_empty_texts_and_empty_input(spark):
    empty_texts_df = documents(spark, [(1, None), (2, "")])
    assert rows(encode_pieces(empty_texts_df, MODEL)) == [(1, [2]), (2, [2])]
    assert encode_pieces(documents(spark, []), MODEL).count() == 0


def test_decodes_stored_token_ids(spark):
    input_rows = [(round_trip("  a 😀\nb")[0],), ([],), (None,)]
    decoded_df = create_dataframe(spark, input_rows, "ids array<int>").select(
        decode_pieces(F.col("ids"), MODEL)
    )
    assert [text for (text,) in decoded_df.collect()] == ["  a 😀\nb", "", None]


def test_cache_tokenizes_each_word_once():
    cache_misses = []
    cache = ChunkTokenCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words]
    )
    assert cache.ids([b"a", b"b"]) + cache.ids([b"b", b"c"]) == [b"A", b"B", b"B", b"C"]
    assert cache_misses == [b"a", b"b", b"c"]


def test_rejects_model_with_pieces_spanning_words(spark, tmp_path):
    # Deliberately corrupt the model by moving one piece's word-boundary marker to the middle.
    corrupt_model_path = tmp_path / "spanning.model"
    proto = Path(MODEL).read_bytes()
    corrupt_model_path.write_bytes(
        proto.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="spans words"):
        encode_pieces(documents(spark, []), str(corrupt_model_path))
