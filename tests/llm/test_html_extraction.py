"""Tests for HTML block extraction and for the trained decision tree on unseen pages.

The pages defined here are synthetic.
"""

import html
import re

import pyarrow.parquet as pq
import pytest

from cardloom.llm.html_blocks import FEATURES, extract_blocks
from cardloom.llm.html_extraction import extract_main_text, train_block_tree
from cardloom.llm.labelled_pages import generate_labelled_pages
from cardloom.llm.queries import read_table
from tests.llm.support import pages, generate_text
from tests.support import values

ARTICLE_PARAGRAPHS = [
    generate_text(num_words, num_words) for num_words in (7, 64, 2, 38, 90, 11)
]
_MENU_HTML = "".join(
    f"<li><a href='/{n}'>{generate_text(1 + n % 2, n)}</a>" for n in range(6)
)
_FULL_PAGE_HTML = f"""<!DOCTYPE html><html><head><title>Tab</title></head><body class="has-sidebar">
    <header><h2>{generate_text(3, "site")}</h2></header><nav><ul>{_MENU_HTML}</ul></nav>
    <div class="cookieNotice"><p>{generate_text(22, "notice")}</p></div>
    <div class="page"><article><h1>{ARTICLE_PARAGRAPHS[0]}</h1><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}<p>{ARTICLE_PARAGRAPHS[3]}
    <div class="ad-slot">{generate_text(9, "advert")}</div><p>{ARTICLE_PARAGRAPHS[4]}<p>{ARTICLE_PARAGRAPHS[5]}</article>
    <section id="comments"><div><p>{generate_text(31, "first")}</div><div><p>{generate_text(8, "second")}</div>
    <form><label>{generate_text(3, "label")}</label><textarea>{generate_text(9, "draft")}</textarea></form>
    </section></div><aside><p>{generate_text(18, "about")}</p><ul>{_MENU_HTML}</ul></aside>
    <footer>{generate_text(14, "legal")}</footer><script>document.write("<p>not text</p>")</script>"""


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P>a <B>b</B>c\n\t d<p>e<br>f<br> <br/>g", ["a bc d", "e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1D518;&nbsp;&copy 1 < 2",
            ["<p> &amp; é𝔘 © 1 < 2"],
        ),
        ("<p title='a>b'>x<!-- <p>y -->z</nothing><style>p{}</STYLE>", ["xz"]),
        (
            "a<script>if (a</b) '</p>'</script>b<svg><text>c</text></svg><script>d",
            ["ab"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button>",
            ["b"],
        ),
        (f"&#{'9' * 5000}; a<p b='", ["\ufffd a"]),
        ("<div>" * 30_000 + "deep" + "</b>" * 30_000 + "<a " * 30_000, ["deep"]),
    ],
    ids=["breaks", "references", "comments", "scripts", "hidden", "cut", "deep"],
)
def test_blocks_contain_visible_text(page, texts):
    assert [text for text, _ in extract_blocks(page)] == texts


def test_block_features_include_adjacent_blocks():
    _, (_, features), _ = extract_blocks(
        "<li><a href=/>a b<li>c d e <a href=/>f</a><li>g"
    )
    assert dict(zip(FEATURES[:6], features)) == {
        "words": 4,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 1,
        "next_link_density": 0,
    }


def test_extracts_unseen_layout_with_and_without_semantic_markup(spark, tree):
    div_layout = re.sub(
        r"\b(article|aside|footer|form|header|nav|section)\b", "div", _FULL_PAGE_HTML
    )
    variants = [
        _FULL_PAGE_HTML,
        div_layout,
        re.sub(r' (class|id)="[^"]*"', "", div_layout),
    ]
    result_df = extract_main_text(
        pages(spark, [(1, None, page) for page in variants]), tree
    )
    assert values(result_df, "text") == ["\n".join(ARTICLE_PARAGRAPHS)] * 3


def test_extracts_article_wrapped_in_boilerplate_markup(spark, tree):
    wrappers = [
        '<form id="site">',
        '<div class="sidebar-left">',
        "<form><div id=ad-layout>",
    ]
    variants = [
        _FULL_PAGE_HTML.replace("<header>", f"{wrapper}<header>")
        for wrapper in wrappers
    ]
    variants.append(
        _FULL_PAGE_HTML.replace("<article>", '<article class="post comments-open">')
    )
    result_df = extract_main_text(
        pages(spark, [(1, None, page) for page in variants]), tree
    )
    assert values(result_df, "text") == ["\n".join(ARTICLE_PARAGRAPHS)] * 4


def test_boilerplate_only_page_has_no_main_text(spark, tree):
    page = f"""<form><header><h1>{generate_text(3, "site")}</h1></header><nav><ul>{_MENU_HTML}</ul></nav>
        <div id=comments><p>{generate_text(80, "comment")}</div><footer>{generate_text(40, "legal")}</footer>"""
    assert values(extract_main_text(pages(spark, [(1, None, page)]), tree), "text") == [
        ""
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, large_sample, tree):
    def extract_article(page):
        parts = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        return "\n".join(filter(None, blocks))

    input_rows = values(
        pq.read_table(f"{large_sample}/pages.parquet"), "page_id", "html"
    )
    result_df = extract_main_text(read_table(spark, large_sample, "pages"), tree)
    assert values(result_df, "page_id", "text") == [
        (page_id, extract_article(page)) for page_id, page in input_rows
    ]


def test_handles_edge_case_rows(spark, tree):
    paragraphs = [generate_text(50, n) for n in range(3000)]
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "v", "<p>".join(["", *paragraphs])),
    ]
    expected = [
        (None, None, ""),
        (1, "u", ""),
        (1, "u", ""),
        (2, "v", "\n".join(paragraphs)),
    ]
    assert (
        values(extract_main_text(pages(spark, rows), tree), "page_id", "url", "text")
        == expected
    )
    assert extract_main_text(pages(spark, []), tree).isEmpty()
