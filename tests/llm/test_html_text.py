"""Test main text extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, table
from tests.support import row_multiset, rows
from tillstar.llm import queries
from tillstar.llm.html_text import (
    find_dense_regions,
    extract_main_text,
    extract_page_text,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 80)
OTHER = generate_text(3, 90)
MENU_HTML = "<ul>" + '<li><a href="/?a>b">Somewhere else</a></li>' * 30 + "</ul>"
HTML_FRAGMENTS = [*"<>/\"'=& x", "<p", "</p>", "<nav>", "</article>", "<article>", "&#"]


def test_dense_regions_span_from_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 20, 0, 0, 500, 7, 0, 0, 0, 30, 0, 0, 0, 0, 250]
    assert list(find_dense_regions(lengths)) == [(4, 9), (17, 18)]
    assert list(find_dense_regions([0, 0])) == list(find_dense_regions([])) == []


def test_uses_text_density_when_page_has_no_semantic_markup():
    page = f"""<div><div>My site</div><div>{MENU_HTML}</div></div>
        <div><div><h1>Title</h1></div><div><p>{FIRST}<p>Short.<p>{SECOND}</div></div>
        <div><div>All rights reserved.</div></div>"""
    assert (
        extract_page_text(page)
        == extract_page_text(page.replace("\n", ""))
        == f"Title {FIRST} Short. {SECOND}"
    )


def test_separates_paragraph_container_from_siblings():
    page = f"<div>We use cookies.</div><div><p>{FIRST}<p>End.</div><div>Imprint</div>"
    assert (
        extract_page_text(page)
        == extract_page_text(f"<div>{FIRST}</div><div>End.</div>")
        == f"{FIRST} End."
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input></form>",
        '<div class="box ad"><div>{}</div></div>',
        "<div id=cookieNotice>{}</div>",
        '<section class="comments"><article><p>{}</p></article></section>',
        '<div role="navigation">{}</div>',
        '<p style="display: none">{}',
        '<SCRIPT>var end = "</p>{}";</SCRIPT>',
        "<style>{}</style>",
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_at_any_position(wrapper, furniture):
    boilerplate = furniture.format(OTHER)
    page = f"<header>{OTHER}</header>{boilerplate}<{wrapper}><p>{FIRST}</p>{boilerplate}<p>End.</{wrapper}>{boilerplate}"
    assert extract_page_text(page) == f"{FIRST} End."


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "thread",
    [
        "<h2>Comments</h2><div><b>Ann</b><p>{0}</div><div><b>Bo</b><p>{0}</div>",
        "<section><h3>2 replies</h3><ol><li>{0}<li>{0}</ol></section>",
        "<div><h4>Kommentare (1)</h4><article><h5>Ann</h5><p>{0}</article></div>",
    ],
)
def test_detects_comments_by_heading_without_class_or_id(wrapper, thread):
    content = f"<{wrapper}><p>{FIRST}<p>End.</p>"
    comments = thread.format(OTHER)
    assert extract_page_text(f"{content}{comments}</{wrapper}>") == f"{FIRST} End."
    assert extract_page_text(f"{content}</{wrapper}>{comments}") == f"{FIRST} End."


def test_comments_heading_keeps_sibling_paragraphs_and_text_outside_container():
    article = f"<p>{FIRST}<h2>Comments</h2><p>{SECOND}<ul><li>End.</ul>"
    assert extract_page_text(article) == f"{FIRST} Comments {SECOND} End."
    widget = f"<div><p>Latest<h3>Comments</h3><ul><li>{OTHER}</ul></div>"
    assert (
        extract_page_text(f"{widget}<div><div><p>{FIRST}<p>End.</div></div>")
        == f"{FIRST} End."
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1D11E; &amp;amp; 1 < 2",
            "a&b <p> é𝄞 &amp; 1 < 2",
        ),
        (
            "<p> in<b>line</b>\n\t text<br>next</p><table><tr><td>1<td>2",
            "inline text next 1 2",
        ),
        (
            "<article><header><h1>Title</h1></header>Body<p><a href=x>Link</a>",
            "Title Body Link",
        ),
        (
            '<body class="sidebar"><div class="has-sidebar"><h2 id="search">Search',
            "Search",
        ),
        ("<title>Only a title</title><script>never closed <p>text", ""),
        (
            '<form><div class="siteNav">Home</div><main>Body</main>Imprint</form>',
            "Body",
        ),
        ("plain text", "plain text"),
        (MENU_HTML, ""),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(page, text):
    assert extract_page_text(page) == text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>", "<a href='", "<script ", "<!--", "</b>", '<p a="', "&#9"]
)
def test_pathological_markup_does_not_hang(unit):
    assert "<" not in extract_page_text(unit * 50_000 + "9" * 5000)


def test_handles_edge_case_rows(spark):
    long_page = "<p>word</p>" * 100_000
    records = [
        (1, None, "old"),
        (1, None, "old"),
        (None, "", None),
        (2, long_page, "old"),
    ]
    schema = "page_id long, html string, text string"
    lengths_df = extract_main_text(table(spark, records, schema)).selectExpr(
        "page_id", "length(text)"
    )
    assert row_multiset(lengths_df) == {(1, 0): 2, (None, 0): 1, (2, 499_999): 1}
    assert extract_main_text(table(spark, [], schema)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    expected = {}
    for page_id, page in rows(
        spark.read.parquet(f"{sf_dir}/pages.parquet"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert dict(rows(queries.page_texts(spark, sf_dir), "page_id", "text")) == expected
