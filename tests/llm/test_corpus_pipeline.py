from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from propensa.llm.frames import materialize
from propensa.llm.queries import get_tokenizer_path
from tests.builders import create_dataframe
from tests.compare import assert_same_rows, rows
from tests.llm.texts import article, documents, replace_words, preserves_input_columns

QUESTION = article(99, 2)
MODEL = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_dataframe(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def corpus(spark, input_rows):
    return documents(spark, input_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def test_pipeline_applies_all_stages(spark, folder):
    input_rows = [
        *(
            (doc_id, f"Subscribe now\n{article(doc_id)}", "site")
            for doc_id in range(1, 7)
        ),
        # Synthetic low-quality text, generated by corrupting a clean article.
        (7, article(7).replace(" ", "$$$ "), "site"),
        (8, None, "site"),
        (9, replace_words(article(1), 30), "other"),
        (10, f"{article(10)} {QUESTION}", None),
    ]
    corpus(spark, [*input_rows, input_rows[1]]).write.parquet(
        f"{folder}/documents.parquet"
    )
    encoded = [
        (doc_id, MODEL.encode(article(doc_id), add_eos=True)) for doc_id in range(1, 7)
    ]
    expected = [(doc_id, len(token_ids), token_ids) for doc_id, token_ids in encoded]
    assert rows(corpus_pipeline.run(spark, folder)) == expected


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.quality_rules, [None, 3, 3, 3]),
        (corpus_pipeline.line_dedup, [None, 1, 2, 3, 3, 3]),
        (corpus_pipeline.near_dedup, [None, 1, 2, 3, 3]),
        (corpus_pipeline.decontamination, [None, 1, 2, 3, 3, 3]),
        (corpus_pipeline.sentence_pieces, [None, 1, 2, 3, 3, 3]),
    ],
)
def test_stage_handles_edge_cases(spark, folder, stage, survivors):
    input_rows = [
        (None, article(1)),
        (1, None),
        (2, ""),
        (3, article(2, 3000)),
        *[(3, article(9))] * 2,
    ]
    docs_df = corpus(spark, input_rows)
    result_df = materialize(stage(spark, docs_df, folder))
    assert_same_rows(
        rows(result_df.select("doc_id")), [(doc_id,) for doc_id in survivors]
    )
    if stage is not corpus_pipeline.sentence_pieces:
        assert result_df.dtypes == docs_df.dtypes and preserves_input_columns(
            result_df, docs_df
        )


def test_pipeline_handles_empty_input(spark, folder):
    corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
