"""Lenient parsing of possibly malformed HTML into block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level tags: page layout containers, and tags that structure the text within them.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav search "
    "section".split()
)
TEXT_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend "
    "li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# No valid code point is this long, and Python's int() raises on thousands of digits.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Closes any tag, quote or comment left open by a truncated page; otherwise parses as a comment.
CLOSING_SENTINEL = "<!--\"'-->"


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its classes, id and role, separated by spaces."""

    tag: str
    names: str
    parent: "Element | None"


@dataclass
class TextBlock:
    """A contiguous run of text between block element boundaries."""

    element: Element
    pieces: list[str] = field(default_factory=list)
    n_link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_block: bool
    is_unread: bool


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", "", None)]
        self.blocks: list[TextBlock] = []
        self._open = [_OpenElement("", self.elements[0], True, False)]
        self._n_open = Counter()
        self._block: TextBlock | None = None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class raises on most of these."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._block = None
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in tags_to_close:
                if self._open[-1].is_unread and not self._open[-1].is_block:
                    break
                self.handle_endtag(current_tag)
        elif tag == "a":
            self.handle_endtag(tag)

        attributes, parent = dict(attrs), self._open[-1]
        element = parent.element
        is_skipped = parent.is_unread or tag in SKIPPED_TAGS
        if is_block and not is_skipped:
            names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            element, self._block = Element(tag, names, element), None
            self.elements.append(element)
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if tag != "a" or "href" in attributes:
            is_new_block = element is not parent.element
            self._open.append(
                _OpenElement(tag, element, is_new_block, is_skipped or is_hidden)
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self._open[-1].element.tag in HEADINGS:
            tag = self._open[-1].element.tag
        is_inline = tag not in TEXT_TAGS and tag not in LAYOUT_TAGS
        while self._n_open[tag]:
            if is_inline and self._open[-1].is_block:
                # A misnested inline end tag deactivates that tag without closing any block.
                self._n_open[tag] -= 1
                return
            closed = self._open.pop()
            self._n_open[closed.tag] = max(0, self._n_open[closed.tag] - 1)
            if closed.is_block:
                self._block = None
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.is_unread or (self._block is None and not data.strip()):
            return
        if self._block is None:
            self._block = TextBlock(current.element)
            self.blocks.append(self._block)
        self._block.pieces.append(data)
        if self._n_open["a"]:
            self._block.n_link_chars += len(data.strip())


def parse_blocks(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the block elements (parents first) and visible text blocks, in document order."""
    parser = _BlockParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("\ufffd", html) + CLOSING_SENTINEL)
    parser.close()
    return parser.elements, parser.blocks
