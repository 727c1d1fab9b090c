"""A small synthetic training set of labelled pages for the block classifier.

The classifier uses word counts rather than the words themselves, so pages are generated from
hand-written layouts: ``{40}`` expands to about forty filler words, and ``¶`` marks a main-text
block. Each layout is rendered at several text lengths, with and without semantic markup.
"""

from __future__ import annotations

import random
import re
from itertools import count, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardloom.llm.html_blocks import extract_blocks

_MAIN_TEXT_MARKER = "¶"
_RENDERS_PER_LAYOUT = 8
_MENU = "<ul>" + "<li><a href=/>{2}</a></li>" * 3 + "</ul>"

_LAYOUTS = (
    # A news story with a consent notice, a sidebar and comments.
    """<div class=cookie>{25} <a href=/>{2}</a></div><header>{3}</header><nav>MENU</nav>
    <article><h1>¶{8}</h1><p>¶{60}<p>¶{35} <a href=/>{3}</a><p>¶{3}<h2>¶{4}</h2><p>¶{80}<p>¶{9}
    </article><aside><h3>{2}</h3>MENU<p>{15}</aside><section id=comments><h3>{2}</h3>
    <div><a href=/>{1}</a><p>{25}</div><div><a href=/>{1}</a><p>{12}</div></section>
    <footer>{12} <a href=/>{2}</a></footer>""",
    # A short article between an advert and a footer.
    """<nav>MENU</nav><div class=advert>{10}</div><article><h1>¶{6}</h1><p>¶{30}<p>¶{2}</article>
    <footer>{10}</footer>""",
    # A guide with lists, a quotation and code, interrupted by an advert.
    """<header><h1><a href=/>{2}</a></h1><p>{6}</header><div class=breadcrumbs><a href=/>{3}</a> {2}
    </div><article><h1>¶{5}</h1><p>¶{45}<ul><li>¶{6}<li>¶{2}<li>¶{12} <a href=/>{2}</a></ul>
    <div class=promo>{14}</div><blockquote>¶{20}</blockquote><pre>¶{8}</pre><p>¶{50}<p>¶{1}
    <div class=share>MENU</div></article><form><label>{4}</label><p>{14}</form>
    <footer><p>{20}<p>{6}</footer>""",
    # A post whose sidebar comes first, with teasers of other posts below.
    """<div class=notice><p>{14}</div><nav><a href=/>{1}</a> | <a href=/>{2}</a> | <a href=/>{1}</a>
    </nav><div class=sidebar><h4>{2}</h4><p>{20}</p>MENU</div><article><h2>¶{7}</h2><p>¶{5}
    <p>¶{110}<p>¶{6} <a href=/>{4}</a><p>¶{2}<p>¶{4}<p>¶{70}</article><div class=related>
    <h3>{2}</h3><p><a href=/>{8}</a> {6}<p><a href=/>{6}</a> {8}</div><footer>MENU{5}</footer>""",
    # A legacy table-based layout, with line breaks separating paragraphs.
    """<table><tr><td class=menu>MENU<td><b>¶{5}</b><br><br>¶{70}<br><br>¶{6}<br><br>¶{40}
    <td class=ads>{12}<br><br><a href=/>{4}</a></tr><tr><td class=footer>{9}</table>""",
    # Text-only pages.
    """<h1>¶{4}</h1><p>¶{40}<p>¶{3}<p>¶{25}""",
    """¶{12}""",
    # A list of links, without an article.
    """<nav>MENU</nav><div><p><a href=/>{9}</a><p><a href=/>{14}</a></div><footer>MENU</footer>""",
    # A long article with links and adverts between its paragraphs, and long comments.
    """<div class=notice>{18}</div><nav>MENU</nav><article><p>¶{110}<div>MENU</div><p>¶{90}
    <div class=ad>{8}</div><p>¶{130}<div><a href=/>{7}</a></div><p>¶{100}<aside>{16}</aside>
    <p>¶{120}</article><section id=comments><div><p>{55}</div><div>{2}<p>{70}</div></section>
    <footer>{40}</footer>""",
    # Menus in the same container as the main text.
    """<article>MENU<h1>¶{6}</h1><p>¶{55}<p>¶{4}<p>¶{30}<p><a href=/>{2}</a></p>MENU</article>""",
)
# Layouts in which only semantic markup distinguishes the article from boilerplate.
_NAMED_LAYOUTS = (
    # An article in sections, with a caption and a table.
    """<nav>MENU</nav><div>{20}</div><article><header><h1>¶{7}</h1></header><section><p>¶{150}
    </section><section><h2>¶{2}</h2><p>¶{4}</section><div>¶{9}</div><table><tr><td>¶{1}<td>¶{3}
    </table><p class=ad>{20}<p>¶{2} <a href=/>{3}</a> {1}<figure><figcaption>¶{7}</figure>
    <aside><p>{40}</aside><footer>{8}</footer></article><div><h3>{3}</h3><p>{45}<p>{25}</div>""",
    # A one-line article among long notices and comments.
    """<div class=consent><p>{70}</div><h2>{4}</h2><div><p>{60}</div><nav>MENU</nav>
    <div class=ad>{30}</div><article><h1>¶{2}</h1><p>¶{2}</article><div class=comments>
    <article><h4>{2}</h4><p>{120}<p>{60}</article></div><p>{30}<footer><p>{50}</footer>""",
    # Main text and boilerplate interleaved in one container.
    """<p class=notice>{30}<h1>¶{6}</h1><p>¶{50}<p class=sponsored>{40}<p>¶{30}
    <h3 class=comments>{2}</h3><p class=comment>{60}<ul class=replies><li>{30}<li>{4}</ul>""",
    # Each paragraph in its own container.
    """<nav>MENU</nav><h1>¶{7}</h1><div>¶{120}</div><div>¶{90}</div><div><p>¶{200}</div>
    <div><p>¶{80}</div><footer>{10}</footer>""",
)


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Generate training pages with ``html`` and ``main_text`` (one block per line)."""
    layouts = [*_LAYOUTS, *map(_strip_semantic_markup, _LAYOUTS), *_NAMED_LAYOUTS]
    rng, pages = random.Random(0), []
    for layout, _ in product(layouts, range(_RENDERS_PER_LAYOUT)):
        marked_html = _render(layout, rng)
        main_blocks = [
            text[1:]
            for text, _ in extract_blocks(marked_html)
            if text.startswith(_MAIN_TEXT_MARKER)
        ]
        pages.append(
            {
                "html": marked_html.replace(_MAIN_TEXT_MARKER, ""),
                "main_text": "\n".join(main_blocks),
            }
        )
    # Use a single partition so the trained tree does not depend on the cluster size.
    return spark.createDataFrame(pa.Table.from_pylist(pages)).coalesce(1)


def _strip_semantic_markup(layout: str) -> str:
    generic_layout = re.sub(
        r"\b(article|aside|footer|form|header|nav|section)(?=[ >])", "div", layout
    )
    return re.sub(r" (class|id)=\w+", "", generic_layout)


def _render(layout: str, rng: random.Random) -> str:
    word_ids = count()

    def generate_filler(match: re.Match[str]) -> str:
        num_words = max(1, round(int(match[1]) * rng.lognormvariate(0, 0.4)))
        return " ".join(f"w{next(word_ids)}" for _ in range(num_words))

    return re.sub(r"\{(\d+)\}", generate_filler, layout.replace("MENU", _MENU))
