"""Tests for HTML main-content extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import create_df_with_conflicting_columns
from wardcast.llm.html_blocks import extract_text_blocks
from wardcast.llm.html_examples import generate_example_pages
from wardcast.llm.html_text import TextExtractor

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields lay under a sheet of brown and silent water."
SECOND_PARAGRAPH = "Nobody in the village could remember a spring like it, although the miller said his father had seen two."
ARTICLE = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}<h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>It fell.</p>"
EXPECTED_TEXT = f"High water\n{FIRST_PARAGRAPH}\nLater\n{SECOND_PARAGRAPH}\nIt fell."
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
USER_COMMENT = "<p>I have lived here for thirty years and I can tell you that this report gets nearly everything wrong.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>The Post</h1></header><nav>{NAV_LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<aside>{USER_COMMENT}</aside></main><footer>{USER_COMMENT}</footer>",
    "class names": f'<div class="cookie-bar">{USER_COMMENT}</div><div id="page" class="has-sidebar">{NAV_LINKS}'
    f'<div class="postBody">{ARTICLE}</div><div id="comments"><div class="content">{USER_COMMENT * 9}</div></div></div>',
    "nested furniture": f'<article>{ARTICLE}<div class="ad">{USER_COMMENT}</div><form>Your name <input></form>'
    f'<section class="comments"><article>{USER_COMMENT}</article></section></article>',
    "article header": f"<article><header><h1>High water</h1><p>By a reporter</p></header>{ARTICLE[19:]}</article>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE}<td><p>Buy our boots today.</p></table><div>© The Post</div>",
    "inside a form": f'<form><div class="a1">{NAV_LINKS}</div><div class="a2">{ARTICLE}</div></form>',
    "unnamed comments": f"<div>{NAV_LINKS}</div><div>{ARTICLE}</div><div>{USER_COMMENT * 5}</div><div>{USER_COMMENT}</div>",
    "wrapped blocks": f"<div>{NAV_LINKS}</div><div><div>{ARTICLE.replace('<p>', '</div><div><p>')}</div></div>{USER_COMMENT}",
    "sections": f"{USER_COMMENT}<section>{ARTICLE.replace('<h2>', '</section><section><h2>')}</section>{USER_COMMENT}",
    "flat": f"{NAV_LINKS}{ARTICLE}{NAV_LINKS}<p>© The Post</p>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return TextExtractor.fit(generate_example_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extractor, layout):
    head = '<head><title>The Post</title><style>p{}</style><script>write("<p>no</p>")</script></head>'
    assert (
        extractor.main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == EXPECTED_TEXT
    )


def test_block_accuracy_on_held_out_pages(spark, extractor):
    blocks = [
        (block, text)
        for html, text in generate_example_pages(spark, seed=1).collect()
        for block in extract_text_blocks(html)
    ]
    is_correct = [
        extractor.keeps(block.features) == (block.text in text.split("\n"))
        for block, text in blocks
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_extracts_block_text_and_neighbor_features():
    html = '<p> a&amp;<b>b</b>\n&#233;&lt;p&gt;<br>c<!-- no --><br> <br>d <a href="/">efg</a><p hidden>no</p><hr>h'
    first, second, third = extract_text_blocks(html)
    assert (first.text, second.text, third.text) == ("a&b é<p> c", "d efg", "h")
    assert second.features[:6] == (2, 0.6, 3, 0, 1, 0)


@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/&#;="![]- x',
                "<p>",
                "</p>",
                "<a href>",
                "<nav>",
                "<svg>",
                "</b>",
                "<main>",
            ]
        )
    )
)
@settings(database=None, deadline=None)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_text_blocks("".join(fragments))
    )


def test_edge_case_pages(spark, extractor):
    pages = [
        (None, ""),
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS}", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (f"<article>{FIRST_PARAGRAPH} &#{'9' * 5000};", f"{FIRST_PARAGRAPH} \ufffd"),
        ("<div>" * 20_000 + ARTICLE, EXPECTED_TEXT),
        (
            "<article>" + f"<p><b>{FIRST_PARAGRAPH}" * 5000,
            "\n".join([FIRST_PARAGRAPH] * 5000),
        ),
    ]
    pages_df = create_df_with_conflicting_columns(
        spark, pages, "html string, text string"
    )
    assert pages_df.select("html", extractor.extract(col("html"))).collect() == pages
    assert pages_df.limit(0).select(extractor.extract(col("html"))).count() == 0
    assert TextExtractor.fit(pages_df.limit(0)).main_text("<nav>kept") == "kept"
