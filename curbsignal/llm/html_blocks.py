"""Parse a web page into leaf blocks: runs of visible text, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_END_TAGS["tr"] = {"td", "th", "tr"}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{20,}")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass(eq=False)
class Element:
    """A block-level or hidden element; ``names`` concatenates its class, id, role and itemprop attributes."""

    tag: str
    names: str
    parent: Element | None
    hidden: bool = False


class Block(NamedTuple):
    """Text between two block boundaries, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and blocks in document order. Malformed HTML is tolerated."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("html", "", None)
        self.elements = [self.current]
        self.blocks = []
        self.open_tags = Counter()
        self.pieces, self.owner, self.link_chars, self.in_link = (
            [],
            self.current,
            0,
            False,
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if tag == "a":
            self.in_link = "href" in attributes
        while is_block and self.current.tag in (
            "p",
            "head",
            *_IMPLICIT_END_TAGS.get(tag, ()),
        ):
            self._close()
        if is_block and not self.current.hidden:
            self.end_block()
        hidden_by_attr = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
        )
        is_hidden = (
            self.current.hidden
            or tag in _HIDDEN_TAGS
            or bool(hidden_by_attr)
            and tag not in ("html", "body")
        )
        if (is_block or is_hidden) and tag not in _VOID_TAGS:
            # A heading's id is generated from its text, so it does not indicate the heading's role in the page.
            naming_attrs = ["class"] if tag in HEADING_TAGS else _NAMING_ATTRIBUTES
            names = " ".join(filter(None, map(attributes.get, naming_attrs)))
            self.current = Element(tag, names, self.current, is_hidden)
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        while self.open_tags[tag] and self._close() != tag:
            pass
        if (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self.current.hidden
        ):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.current.hidden:
            self.pieces.append(data)
            self.owner = self.current
            self.link_chars += len(data.strip()) if self.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class raises on unrecognized forms."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(Block(text, min(self.link_chars, len(text)), self.owner))
        self.pieces, self.link_chars = [], 0

    def _close(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        return tag
