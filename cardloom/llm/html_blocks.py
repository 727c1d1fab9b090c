"""Parse a web page into a flat list of text blocks with shallow features for classification."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that do not end a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed nor rendered, and those skipped as non-prose.
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Prose elements, and those that group prose within an article.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_GROUPING_TAGS = frozenset(
    "caption dd dl dt figcaption figure li ol table tbody thead tr ul".split()
)
# Elements implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Tags and class, id or role keywords that mark boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
# Minimum unlinked words for a block to indicate an article. Shorter ones may be site taglines.
_PROSE_WORDS = 30

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Truncate to eight digits: no valid code point is longer, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """A block's page region according to the markup, from least to most likely to be main text."""

    FURNITURE, BESIDE_ARTICLE, UNMARKED, ARTICLE = range(4)


FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "container_share",
    "is_heading",
    "is_paragraph",
    "zone",
)


@dataclass(slots=True)
class _Element:
    """An HTML element and its inherited state.

    ``place`` is the source offset that serves as the element's id. ``container`` is the id of the
    layout container that holds its text.
    """

    place: int
    parent: _Element | None
    tag: str
    block_tag: str
    container: int
    zone: Zone
    is_link: bool
    is_unread: bool

    def lineage(self) -> Iterator[int]:
        """Yield the ids of this element and its ancestors."""
        element: _Element | None = self
        while element:
            yield element.place
            element = element.parent


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


def extract_blocks(html: str) -> list[tuple[str, list[float]]]:
    """Return the text and ``FEATURES`` of each block, in document order.

    ``container_share`` is the unlinked word count of the block's container divided by the largest
    such count on the page.
    """
    blocks = _BlockParser(html).blocks
    if wrapper_ids := _frames(blocks):
        blocks = _BlockParser(html, wrapper_ids).blocks
    container_words: Counter[int] = Counter()
    for block in blocks:
        if block.element.zone != Zone.FURNITURE:
            container_words[block.element.container] += block.unlinked_words
    max_container_words = max([1, *container_words.values()])
    has_article = any(element.zone == Zone.ARTICLE for *_, element in blocks)
    text_features = [
        (0, 0.0),
        *((words, density) for _, words, density, _ in blocks),
        (0, 0.0),
    ]
    results = []
    for i, (text, _, _, element) in enumerate(blocks):
        is_outside_article = has_article and element.zone == Zone.UNMARKED
        markup_features = (
            container_words[element.container] / max_container_words,
            element.block_tag in _HEADING_TAGS,
            element.block_tag in _PARAGRAPH_TAGS,
            Zone.BESIDE_ARTICLE if is_outside_article else element.zone,
        )
        context_features = (
            *text_features[i + 1],
            *text_features[i],
            *text_features[i + 2],
        )
        results.append((text, [*context_features, *markup_features]))
    return results


def _frames(blocks: list[_Block]) -> set[int]:
    """Return the ids of wrapper elements that would misclassify the article as boilerplate.

    Some pages are entirely wrapped in a ``<form>`` or a container named "sidebar-left". If every
    headline and prose block is marked as boilerplate, the markers on the common ancestors of the
    last headline and the longest block are treated as false positives.
    """
    headlines = [block for block in blocks if block.element.block_tag == "h1"]
    prose_blocks = [block for block in blocks if block.unlinked_words >= _PROSE_WORDS]
    has_content = any(
        block.element.zone != Zone.FURNITURE for block in headlines + prose_blocks
    )
    if has_content or not (headlines and prose_blocks):
        return set()
    longest = max(prose_blocks, key=lambda block: block.unlinked_words)
    return set(headlines[-1].element.lineage()).intersection(longest.element.lineage())


class _BlockParser:
    """A single-pass HTML parser that tolerates unclosed tags and unmatched end tags."""

    def __init__(self, html: str, wrapper_ids: Container[int] = ()):
        self.blocks: list[_Block] = []
        self._frames = wrapper_ids
        self._stack = [_Element(0, None, "", "", 0, Zone.UNMARKED, False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False
        offset = 0
        while match := _MARKUP_PATTERN.search(html, offset):
            if match.start() > offset:
                self._text(html[offset : match.start()])
            offset = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                offset = _RAW_TEXT_END_PATTERNS[tag].search(html, offset).end()
            elif tag and tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes, offset)
        self._text(html[offset:])
        self._flush()

    def _text(self, text: str) -> None:
        element = self._stack[-1]
        if element.is_unread:
            return
        if "&" in text:
            text = unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._parts.append(text)
        self._after_break &= text.isspace()
        if element.is_link:
            self._linked += len(text.split())

    def _start(self, tag: str, attributes: str, offset: int) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        is_inline = tag in _INLINE_TAGS or tag in _SKIPPED_TAGS
        if not is_inline and tag not in _VOID_TAGS and self._stack[-1].block_tag == "p":
            self._end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._stack[-1].tag,
            self._stack[-1].block_tag,
        ):
            self._end(tag)
        parent = self._stack[-1]
        if not (is_inline or parent.is_unread):
            self._flush()
        if tag in _VOID_TAGS or (is_inline and tag != "a" and attributes.endswith("/")):
            return
        keywords, is_hidden = _parse_attributes(attributes)
        markers = (
            frozenset()
            if offset in self._frames
            else _find_boilerplate_markers(tag, keywords)
        )
        is_prose = (
            is_inline
            or tag in _HEADING_TAGS
            or tag in _PARAGRAPH_TAGS
            or tag in _GROUPING_TAGS
        )
        self._open[tag] += 1
        self._stack.append(
            _Element(
                offset,
                parent,
                tag,
                parent.block_tag if is_inline else tag,
                parent.container if is_prose else offset,
                parent.zone if is_inline else _classify_zone(tag, markers, parent.zone),
                parent.is_link or (tag == "a" and "href" in attributes.lower()),
                parent.is_unread or is_hidden or tag in _SKIPPED_TAGS,
            )
        )

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._stack[-1].is_unread:
            self._flush()
        while self._open[tag]:
            element = self._stack[-1]
            if tag in _INLINE_TAGS and element.tag == element.block_tag:
                return
            self._open[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def _flush(self) -> None:
        if words := "".join(self._parts).split():
            density = min(self._linked / len(words), 1.0)
            self.blocks.append(
                _Block(" ".join(words), len(words), density, self._stack[-1])
            )
        self._parts.clear()
        self._linked, self._after_break = 0, False


def _find_boilerplate_markers(tag: str, keywords: frozenset[str]) -> frozenset[str]:
    return keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS


def _classify_zone(tag: str, markers: frozenset[str], parent_zone: Zone) -> Zone:
    if tag in ("html", "body", "main"):
        return Zone.UNMARKED if parent_zone == Zone.FURNITURE else parent_zone
    is_article_header = parent_zone == Zone.ARTICLE and markers == {"header"}
    if parent_zone == Zone.FURNITURE or (markers and not is_article_header):
        return Zone.FURNITURE
    return Zone.ARTICLE if tag == "article" else parent_zone


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden.

    Names such as "has-sidebar" are ignored because they describe the element's content rather
    than the element itself.
    """
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    keywords: set[str] = set()
    for token in " ".join(
        values.get(name, "") for name in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", token)}
        if words.isdisjoint(("has", "no", "with", "without", "tag", "category")):
            keywords |= words
    style = values.get("style", "").replace(" ", "").lower()
    return frozenset(keywords), "hidden" in values or "display:none" in style
