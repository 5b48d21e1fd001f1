from __future__ import annotations

from propensa.llm import queries
from propensa.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_same_rows, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    preserves_input_columns,
    generate_text,
)


def find_docs_with_repeated_passages(texts: dict[int, str], length: int) -> set[int]:
    """Return IDs of documents sharing a word n-gram with an earlier document (naive reference)."""
    first_seen_in, duplicate_ids = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        for start in range(len(words) - length + 1):
            if (
                first_seen_in.setdefault(
                    hash(tuple(words[start : start + length])), doc_id
                )
                != doc_id
            ):
                duplicate_ids.add(doc_id)
    return duplicate_ids


def test_keeps_repeated_passage_only_in_first_document(spark, no_broadcast):
    paragraph = generate_text(1, 80)
    passage = generate_text(2, 50)
    short_passage = generate_text(3, 49)
    multiline = "\n".join(generate_text(seed, 20) for seed in (4, 5, 6))
    near_duplicate = replace_words(paragraph, 40)
    reformatted = passage.upper().replace(" ", "\n", 1)
    original = f"{paragraph}\n{multiline}\nsee {passage} and {short_passage}\nHome\n{paragraph}"
    long_text = generate_text(7, 100_000)
    cases = [
        (1, original, original, 0, 0),
        (1, original, original, 0, 0),
        (2, f"before\n{near_duplicate}\nafter", "before\nafter", 1, 80),
        # Not similar enough to the original, but linked transitively through the near-duplicate.
        (3, replace_words(near_duplicate, 20), "", 1, 80),
        (
            4,
            f"x\n{multiline}\ny\nHome\nz\n{short_passage}",
            f"x\ny\nHome\nz\n{short_passage}",
            3,
            60,
        ),
        (5, f" é  {reformatted} 😀 \n", " é\n 😀 \n", 0, 50),
        (6, f"{long_text} {passage} end", f"{long_text} end", 0, 50),
        (None, paragraph, "", 1, 80),
        *((doc_id, text, text, 0, 0) for doc_id in (7, 8) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    cleaned_df = remove_repeated_passages(docs_df)
    actual = rows(
        cleaned_df.select("doc_id", "text", "n_paragraphs_removed", "n_words_removed")
    )
    assert_same_rows(actual, [(case[0], *case[2:]) for case in cases])
    assert preserves_input_columns(cleaned_df, docs_df)


def test_removes_edited_short_line_only_within_repeated_passage(spark):
    lines = [generate_text(seed, 20) for seed in (1, 2, 3)]
    edited_line = replace_words(lines[1], 19)
    original = "\n".join(lines)
    standalone = f"x\n{edited_line}\ny"
    cases = [
        (1, original, original, 0, 0),
        (
            2,
            f"before\n{lines[0]}\n{edited_line}\n{lines[2]}\nafter",
            "before\nafter",
            3,
            60,
        ),
        (3, standalone, standalone, 0, 0),
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, [case[:2] for case in cases])
    )
    actual = rows(
        cleaned_df.select("doc_id", "text", "n_paragraphs_removed", "n_words_removed")
    )
    assert_same_rows(actual, [(case[0], *case[2:]) for case in cases])


def test_passage_dedup_removes_all_repeats_and_preserves_unique_text(
    spark, tiny_dir, sample_texts
):
    actual = queries.passage_dedup(spark, tiny_dir).collect()
    changed_ids = {row.doc_id for row in actual if row.text != sample_texts[row.doc_id]}
    assert (
        set()
        < find_docs_with_repeated_passages(sample_texts, 50)
        <= changed_ids
        <= find_docs_with_repeated_passages(sample_texts, 15)
    )
    assert not find_docs_with_repeated_passages(
        {row.doc_id: row.text for row in actual}, 50
    )
    for row in actual:
        assert row.n_words_removed == len(sample_texts[row.doc_id].split()) - len(
            row.text.split()
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
