from __future__ import annotations

from pyspark.sql import functions as F

from propensa.llm import queries
from propensa.llm.boilerplate import remove_boilerplate, url_host
from tests.builders import create_dataframe
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.texts import documents, preserves_input_columns


def test_line_dedup_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.line_dedup(spark, data_dir), data_dir, queries.LINE_DEDUP_SQL
    )


def test_removes_lines_by_per_site_document_frequency(spark, no_broadcast):
    long_body = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        # "menu" appears on three of four pages, and "note" on exactly half.
        (1, "menu\nalpha\n\n menu \r\nnote", "a", "alpha\n\nnote", 2),
        (2, "note\n\nmenu", "a", "note\n", 1),
        (3, "menu", "a", "", 1),
        (4, "echo\necho\necho\n\n", "a", "echo\necho\necho\n\n", 0),
        # Null and empty pages count toward the total, so "menu" does not exceed the threshold here.
        (5, "menu\nbeta", "b", "menu\nbeta", 0),
        (6, "menu", "b", "menu", 0),
        (7, None, "b", None, 0),
        (8, "", "b", "", 0),
        # A single-page site never has boilerplate.
        (9, "menu", "c", "menu", 0),
        # Null hosts are grouped as one site. Null IDs and duplicate IDs or rows are allowed.
        (None, "top\nx", None, "x", 1),
        (1, "y\ntop", None, "y", 1),
        (1, "y\ntop", None, "y", 1),
        (1, f"{long_body}\ntop", None, long_body, 1),
    ]
    docs_df = documents(spark, [case[:3] for case in cases])
    cleaned_df = remove_boilerplate(docs_df, max_ratio=0.5, min_pages=2, count_col="n")
    actual = rows(cleaned_df.select("doc_id", "source", "text", "n"))
    assert_same_rows(actual, [(case[0], *case[2:]) for case in cases])
    assert preserves_input_columns(cleaned_df, docs_df)


def test_removes_only_repeated_lines_on_small_sites(spark):
    sites = {"two of two": (2, 2), "four of four": (4, 4), "two of fifty": (2, 50)}
    pages = [
        (n, f"menu\nbody {n}" if n < n_with_menu else f"body {n}", site)
        for site, (n_with_menu, n_pages) in sites.items()
        for n in range(n_pages)
    ]
    cleaned_df = remove_boilerplate(documents(spark, pages)).select(
        "doc_id", "text", "source"
    )
    assert_same_rows(rows(cleaned_df), [(n, f"body {n}", site) for n, _, site in pages])


def test_handles_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org/a?b#c",
        "http://blog.example.org:80",
        "not a url",
        None,
    ]
    hosts_df = create_dataframe(spark, [(url,) for url in urls], "url string").select(
        url_host(F.col("url"))
    )
    assert [host for (host,) in hosts_df.collect()] == [
        "example.org",
        "blog.example.org",
        None,
        None,
    ]
