from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from propensa.llm import queries
from propensa.llm.token_store import (
    FileLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.compare import assert_same_rows, get_physical_plan, rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

BYTE_LEVEL_TOKENIZER_FILE = queries.get_tokenizer_path("byte_bpe_50k.json")


def encode_with_reference_tokenizer(tokenizer_path: str, texts) -> list[list[int]]:
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [[*encode(text or "", add_special_tokens=False).ids, 0] for text in texts]


def test_query_matches_reference_tokenizer(spark, tiny_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    token_ids = encode_with_reference_tokenizer(
        BYTE_LEVEL_TOKENIZER_FILE, map(sample_texts.get, doc_ids)
    )
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert rows(queries.token_store(spark, tiny_dir)) == list(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name):
    rng = random.Random(0)
    fragments = [*" \n\ta1.,é\xa0\x85\u3000漢😀", " ", "  ", "'s", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 50_000)]),
        (None, "x"),
        (4, "y"),
        (4, "y"),
    ]
    rng.shuffle(input_rows)
    tokenizer_path = queries.get_tokenizer_path(name)
    store_dir = str(tmp_path)
    write_token_store(
        documents(spark, input_rows), store_dir, tokenizer_path, end_id=0, n_shards=3
    )

    actual = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*input_rows)
    expected = zip(doc_ids, encode_with_reference_tokenizer(tokenizer_path, texts))
    assert_same_rows([(row.doc_id, row.token_ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_store_supports_column_pruning_predicate_pushdown_and_range_reads(
    spark, tmp_path
):
    texts = [generate_text(seed, 200) for seed in range(400)]
    store_dir = str(tmp_path)
    layout = FileLayout(row_group_bytes=100_000, page_bytes=10_000)
    write_token_store(
        documents(spark, enumerate(texts)),
        store_dir,
        BYTE_LEVEL_TOKENIZER_FILE,
        0,
        2,
        layout,
    )

    footer = pq.read_metadata(min((tmp_path / "tokens").glob("*.parquet")))
    doc_id_chunk, *_, token_chunk = map(
        footer.row_group(0).column, range(footer.num_columns)
    )
    assert footer.num_row_groups > 1
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and doc_id_chunk.has_column_index
    )
    assert "RLE_DICTIONARY" in token_chunk.encodings and token_chunk.has_offset_index

    sizes_df = (
        read_token_store(spark, store_dir)
        .where("doc_id = 7")
        .select("start", "n_tokens")
    )
    assert "token_ids" not in get_physical_plan(
        sizes_df
    ) and "EqualTo(doc_id,7)" in get_physical_plan(sizes_df)
    token_stream = [
        token
        for ids in encode_with_reference_tokenizer(BYTE_LEVEL_TOKENIZER_FILE, texts)
        for token in ids
    ]
    range_rows = rows(read_token_range(spark, store_dir, 100_000, 103_000))
    assert [token for *_, ids in range_rows for token in ids] == token_stream[
        100_000:103_000
    ]


def test_distinguishes_empty_store_from_incomplete_store(spark, tmp_path):
    with pytest.raises(LookupError):
        read_token_store(spark, str(tmp_path))
    write_token_store(
        documents(spark, []), str(tmp_path), BYTE_LEVEL_TOKENIZER_FILE, end_id=0
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0
