from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensa.llm import queries
from propensa.llm.html_text import extract_text, render_page
from tests.builders import create_dataframe
from tests.compare import assert_same_rows, rows

LAYOUTS = {
    "inline text": ("<b>a</b><i>b</i> \n c&amp;d&nbsp;&#233;", "ab c&d é"),
    "blocks": ("<h1>T</h1><div>a</div><div>b<p>c</p></div>d", "T\n\na\nb\n\nc\n\nd"),
    "breaks": ("a<br>b<br><br><br>c</br>d", "a\nb\n\nc\nd"),
    "implied paragraph ends": (
        "<p><b>a<br><p>b<div>c</div>d</p>e",
        "a\n\nb\n\nc\nd\n\ne",
    ),
    "implied head end": ("<head><title>t</title><meta charset=x>body", "body"),
    "lists": (
        "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li>e</ol>",
        "9. a\n   * b\n   * c\n     d\n10. e",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl>", "a\n  b\nc"),
    "preformatted": (
        "x<pre>\n if a:\r\n   <b>b</b>\n\n c</pre>",
        "x\n\n if a:\n   b\n\n c",
    ),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tbody><td>漢字漢<td>1<br>2<tr><td>a<td>3</table>",
        "T\nname    n\n漢字漢  1\n        2\na       3",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>",
        "a  bb  c\n   d   e\nf      g",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<tr><td>c</table></table>",
        "a  b\n   c",
    ),
    "never shown": (
        'a<script>"</p>"</script><!-- x --><style>p{}</style><template><p>x</template>b',
        "ab",
    ),
    "hidden": (
        '<p hidden>x<p style="color:red; DISPLAY: none">x<b>x</b><p>a<dialog>x</dialog>',
        "a",
    ),
    "visibility": (
        '<i style="visibility:hidden">x<b style="visibility:visible">a</b></i>',
        "a",
    ),
    "details": (
        "<details><summary>a</summary>x<p>x</details><details open>b</details>",
        "a\nb",
    ),
    "stray tags": ("a</div></table><td>b<svg/>c < d", "abc < d"),
    "deep nesting": ("<div>" * 5000 + "a<p hidden>x</p><p>b", "a\nb"),
    "deep tables": ("<table><td>" * 2000 + "a", "a"),
    "unclosed tags when hidden": (
        "a<div hidden>" + "<font>" * 5000 + "x</div><p>b",
        "a\n\nb",
    ),
    "unclosed tags in noscript": ("<noscript>" + "<b>" * 128 + "x</noscript>a", "a"),
    "unclosed tags in a cell": (
        "<table><tr><td>" + "<span>" * 200 + "a<td>b<tr><td>c<td>d</table>",
        "a  b\nc  d",
    ),
    "deep block ends": ("<b>" * 200 + "<div>a</div>b<div hidden>x</div>c", "a\nbc"),
}


@pytest.mark.parametrize(("page", "text"), LAYOUTS.values(), ids=list(LAYOUTS))
def test_renders_expected_layout(page, text):
    assert render_page(page)[1] == text


TAGS = "p div b a ul ol li dl dd table caption tbody tr td th pre br h1 form option".split()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])
    )
)
def test_arbitrary_visible_tags_never_drop_or_duplicate_words(tags):
    page = "".join(f"{tag} w{i}w " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render_page(page)[1]))) == [
        *range(len(tags))
    ]


def test_handles_edge_cases(spark):
    schema = "page_id bigint, html string, text string, key string"
    cases = [
        (1, None, "", ""),
        (2, "", "", ""),
        (None, "\ufeff<title> A \n b</title>c\0", "A b", "c"),
        (3, "<p>x" * 30_000, "", "\n\n".join("x" * 30_000)),
        (4, "twin", "", "twin"),
        (4, "twin", "", "twin"),
    ]
    result_df = extract_text(
        create_dataframe(spark, [(*case[:2], "old", "own") for case in cases], schema)
    )
    expected = [(page_id, text, "own", title) for page_id, _, title, text in cases]
    assert_same_rows(rows(result_df), expected)
    assert extract_text(create_dataframe(spark, [], schema)).count() == 0


def test_page_text_preserves_visible_words_in_sample_data(spark, tiny_dir):
    html_by_id = dict(
        queries.read_corpus(spark, tiny_dir, "pages")
        .select("page_id", "html")
        .collect()
    )
    actual = queries.page_text(spark, tiny_dir).collect()
    assert len(actual) == len(html_by_id)
    for row in actual:
        body = html.unescape(
            re.sub("<[^>]*>", " ", html_by_id[row.page_id].partition("</head>")[2])
        )
        assert re.sub(r"(?m)^\* ", "", row.text).split() == body.split()
