from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from propensa.llm import queries
from propensa.llm.label_model import BAD, fit_label_model
from propensa.llm.quality_rules import drop_low_quality, score_quality
from tests.builders import create_dataframe
from tests.compare import assert_same_rows, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    article,
    documents,
    preserves_input_columns,
    generate_text,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    repeated_phrase = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b 1 a b 10 a b 1\x01 a b 1",
        "x\n \n \nx\nx \nX\n<#> 5%",
        generate_text(2, 49),
        generate_text(2, 50),
        f"{repeated_phrase} {generate_text(3, 30)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(3, 29)} {repeated_phrase}",
        generate_text(4, 100_000) + " spam" * 50_000,
    ]
    input_rows = [*enumerate(texts), (None, "no id"), (4, "same id"), (4, "same id")]
    scored_df, _ = score_quality(documents(spark, input_rows))
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in input_rows
    ]
    assert_same_rows(rows(scored_df.select("doc_id", *METRIC_COLUMNS)), expected)
    assert scored_df.where("base_failed AND kept").count() == 0


def test_predictions_match_held_out_labels(spark, data_dir):
    scored_df = queries.quality_votes(spark, data_dir)
    texts = rows(queries.read_corpus(spark, data_dir).select("doc_id", "text"))
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in texts]
    assert rows(scored_df.select("doc_id", *METRIC_COLUMNS)) == expected

    labelled_df = scored_df.join(
        queries.read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    retention_rate = F.avg(F.col("kept").cast("int"))
    retention_by_label = dict(
        labelled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(retention_rate)
        .collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark, no_broadcast):
    # Synthetic low-quality texts, generated by corrupting clean articles.
    corrupted_texts = [
        article(1).replace(" ", " | "),
        article(2).upper().replace(" ", "!! "),
    ]
    non_english_text = (
        article(3)
        .replace(" the ", " zhe ")
        .replace(" of ", " ov ")
        .replace(" is ", " iz ")
    )
    non_english_text = non_english_text.replace(" and ", " ant ")
    docs_df = documents(
        spark,
        enumerate(
            [*corrupted_texts, None, non_english_text, *map(article, range(10, 40))]
        ),
    )
    scored_df, model = score_quality(docs_df)
    assert scored_df.where("doc_id = 3").first().votes.count(BAD) == 1

    filtered_df = drop_low_quality(docs_df, model=model)
    assert rows(filtered_df.select("doc_id")) == [(doc_id,) for doc_id in range(3, 34)]
    assert preserves_input_columns(filtered_df, docs_df)


def test_label_model_recovers_true_accuracies(spark):
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.55)

    def simulate_votes(true_label: int) -> list[int]:
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return [vote if rng.random() < 0.7 else 0 for vote in votes]

    vote_rows = [
        (simulate_votes(1 if rng.random() < 0.75 else -1),) for _ in range(30_000)
    ]
    model = fit_label_model(
        create_dataframe(spark, vote_rows, "votes array<int>"), F.col("votes"), 4
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0
