from __future__ import annotations

from propensa.llm import queries
from propensa.llm.decontamination import decontaminate, find_contamination
from tests.builders import create_dataframe
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.texts import documents, preserves_input_columns, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "one two three four five six seven eight nine ten eleven"


def test_benchmark_overlap_matches_reference_sql(spark, tiny_dir):
    result_df = queries.benchmark_overlap(spark, tiny_dir)
    assert_matches_sql(result_df, tiny_dir, queries.BENCHMARK_OVERLAP_SQL)
    assert result_df.where("contaminated").count() > 0


def test_handles_edge_cases_across_multiple_scans(spark, no_broadcast):
    items = [
        (9, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (2, "École 42"),
        (None, "nameless"),
    ]
    benchmark_df = create_dataframe(spark, [*items, (3, None), (4, "?!")], ITEMS_SCHEMA)
    first_ten_words = QUESTION.rpartition(" ")[0]
    cases = [
        (
            1,
            f"so: {QUESTION.upper().replace(' ', '_, ')}!",
            12,
            [*range(1, 12)],
            ["10", "9"],
        ),
        (2, first_ten_words.rpartition(" ")[0] + " other", 10, [], []),
        (3, "ÉCOLE-42 école 42 École 42", 6, [0, 1, 4, 5], ["2"]),
        (4, None, 0, [], []),
        (5, "", 0, [], []),
        (None, "a nameless one", 3, [1], []),
        (3, "clean twin", 2, [], []),
        (3, "clean twin", 2, [], []),
        (
            6,
            f"{generate_text(0, 200_000)} {first_ten_words}",
            200_010,
            [*range(200_000, 200_010)],
            ["10", "9"],
        ),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    result_df = find_contamination(docs_df, benchmark_df, hashes_per_scan=3)
    assert_same_rows(rows(result_df), [(case[0], *case[2:]) for case in cases])


def test_removes_contaminated_documents_or_spans(spark):
    benchmark_df = create_dataframe(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    docs_df = documents(
        spark, [(1, f"(Intro) {QUESTION.title()}? The end."), (2, "ok"), (3, None)]
    )

    docs_removed_df = decontaminate(docs_df, benchmark_df)
    assert rows(docs_removed_df.select("doc_id", "text")) == [(2, "ok"), (3, None)]
    spans_removed_df = decontaminate(docs_df, benchmark_df, remove="spans")
    assert rows(spans_removed_df.select("doc_id", "text")) == [
        (1, "(Intro) The end."),
        (2, "ok"),
        (3, None),
    ]
    assert preserves_input_columns(
        docs_removed_df, docs_df
    ) and preserves_input_columns(spans_removed_df, docs_df)


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, QUESTION)])
    benchmark_df = create_dataframe(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert rows(
        find_contamination(docs_df, create_dataframe(spark, [], ITEMS_SCHEMA))
    ) == [(1, 11, [], [])]
    assert find_contamination(documents(spark, []), benchmark_df).count() == 0
