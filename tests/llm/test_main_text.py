"""Tests for main text extraction. The pages and reader comments here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, prose
from tests.support import DIRTY_DATA_DIR, read_exported_rows, collect_sorted_tuples
from wardloom.llm import queries
from wardloom.llm.main_text import cluster_threshold, extract_article, main_text, smooth

BLOCKS = ["A title", prose(1, 60), "Yes.", prose(2, 80), prose(3, 40)]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(8))
    + "</ul>"
)
VIEW_COUNTERS = "".join(
    f"<div><span><b>{n}</b></span> <i>views</i></div>" for n in range(6)
)
UNRELATED_PARAGRAPH = f"<p>{prose(4, 300)}</p>"
TEASERS = "".join(
    f"<article><h3>Read on</h3><p>{prose(n, 12)}</p></article>" for n in (5, 6)
)
INLINE_BOILERPLATE = f"<div class=ad>{UNRELATED_PARAGRAPH}</div><form>Mail</form>"
FRAGMENTS = [
    "<",
    ">",
    "</",
    "p",
    "div",
    "article",
    "li",
    "a href",
    "<![",
    "<!--",
    "&#",
    " x ",
    "/>",
]
LAYOUTS = {
    "semantic": f"<header>{MENU}</header><main><article>{BODY}</article></main><aside>{UNRELATED_PARAGRAPH}</aside><footer>x",
    "named": f"<div id=cookieNotice>{UNRELATED_PARAGRAPH}</div><div class=post>{BODY}</div><div class='comments'>{UNRELATED_PARAGRAPH}</div>",
    "unmarked": f"<div>{MENU}</div><div>{VIEW_COUNTERS}</div><div>{BODY}</div><div>{VIEW_COUNTERS}<p>Est. 1999</p></div>",
    "table": f"<table><tr><td>{MENU}{VIEW_COUNTERS}<td>{BODY}<tr><td>Last changed today</table>",
    "sections": f"<div>{BODY.replace('</p><p>', '</p></div><div><p>')}</div><div>{VIEW_COUNTERS}</div>",
    "beside marked teasers": f"<div>{MENU}</div><div>{BODY}</div><div>{TEASERS}</div>",
    "above marked teasers": f"<main>{BODY}<section>{TEASERS}</section></main>",
    "inside a form": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "interrupted": f"<article>{BODY.replace('<p>Yes', INLINE_BOILERPLATE + '<p>Yes')}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Site</title><script>let p = '<p>no</p>'</script></head><body>{LAYOUTS[layout]}"
    assert extract_article(page).split("\n\n") == BLOCKS


def test_prefers_short_titled_article_over_long_unmarked_comments():
    assert (
        extract_article(
            f"<article><h1>Hi</h1><p>Yes.</article>{MENU}<div>{UNRELATED_PARAGRAPH * 3}</div>"
        )
        == "Hi\n\nYes."
    )


def test_strips_markup_decodes_entities_and_normalises_whitespace():
    page = "<article><p> a&amp;b&#33;\n\t<b>c</b>d<br>&lt;e&gt;<!-- f --><p hidden>g<p><i>h<p>i<style>p{}</style>"
    assert extract_article(page) == "a&b! cd <e>\n\nh\n\ni"


def test_smoothing_puts_short_line_between_long_lines_above_threshold():
    smoothed = smooth(np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 0.0]), 1)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_article("".join(fragments)), str)


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark):
    paragraphs = [prose(n, 20) for n in range(8000)]
    cases = [
        (None, ""),
        ("", ""),
        (MENU, ""),
        ("bare text", "bare text"),
        ("bare text", "bare text"),
    ]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>".join(["", *paragraphs]), "\n\n".join(paragraphs)),
    ]
    rows = (
        documents(spark, cases, "html string, wanted string")
        .withColumn("text", main_text("html"))
        .collect()
    )
    assert [row.text for row in rows] == [expected for _, expected in cases]
    assert (
        collect_sorted_tuples(
            documents(spark, [], "html string").withColumn("text", main_text("html"))
        )
        == []
    )


def extract_marked_text(page):
    article = "".join(re.findall("(?s)<article>(.*)</article>", page))
    blocks = (
        " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
        for part in article.split("<p>")
    )
    return "\n\n".join(filter(None, blocks))


def test_text_to_tag_ratios_find_most_articles_without_semantic_hints():
    pages = [page["html"] or "" for page in read_exported_rows(DIRTY_DATA_DIR, "pages")]
    hint_pattern = re.compile(r"<(/?)(?:article|nav|footer|div)\b[^>]*>")
    assert (
        np.mean(
            [
                extract_article(hint_pattern.sub(r"<\1div>", page))
                == extract_marked_text(page)
                for page in pages
            ]
        )
        > 0.95
    )


def test_query_returns_text_blocks_of_article_elements(spark):
    expected = []
    for page in read_exported_rows(DIRTY_DATA_DIR, "pages"):
        text = extract_marked_text(page["html"] or "")
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.page_articles(spark, DIRTY_DATA_DIR)
    ) == sorted(expected)
