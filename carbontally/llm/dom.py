"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

import re
from collections import Counter
from html.parser import HTMLParser

from carbontally.llm.element_hints import CLUTTER_HINT, classify_element

TEXT_NODE = "#text"

# Inline elements, which do not start a new text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is never rendered as text.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noframes noscript object script style svg template title video".split()
)
# Void elements and document-level wrappers.
_EMPTY_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Every block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_DESCRIPTOR_ATTRIBUTES = frozenset(("id", "class", "role", "itemprop", "aria-label"))
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises when parsing an integer with thousands of digits, and the parser would propagate that error.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


def _extract_descriptors(attributes: list[tuple[str, str | None]]) -> str:
    """Join an element's descriptor attribute values (id, class, etc.), adding 'hidden' if it is not displayed."""
    descriptors = []
    for attribute, value in attributes:
        if attribute in _DESCRIPTOR_ATTRIBUTES:
            descriptors.append(value or "")
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            descriptors.append("hidden")
    return " ".join(descriptors)


class ParsedPage(HTMLParser):
    """A page's nodes in document order, stored as parallel lists. Node 0 is the body and has parent -1.

    A :data:`TEXT_NODE` holds text with character references decoded and whitespace collapsed; ``linked`` counts
    its characters inside links. Any input yields a tree: unmatched end tags are ignored and missing ones are implied.
    """

    def __init__(self, html: str):
        super().__init__()
        self.tags = ["body"]
        self.parents = [-1]
        self.depths = [0]
        self.names = [""]
        self.texts = [""]
        self.linked = [0]
        self._open, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._link_length, self._in_link = 0, False
        self._unseen: list[str] = []
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _NON_RENDERED_TAGS:
            self._unseen.append(tag)
        elif self._unseen:
            return
        elif tag in _INLINE_TAGS:
            # An inline ad or hidden element gets its own node so it is classified separately from the enclosing block.
            if (
                tag != "img"
                and (descriptors := _extract_descriptors(attrs))
                and classify_element("", descriptors) == CLUTTER_HINT
            ):
                self._end_block()
                self._open_element(tag, descriptors)
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._pieces.append(" ")
        else:
            self._end_block()
            if tag not in _EMPTY_TAGS:
                while (
                    innermost := self.tags[self._open[-1]]
                ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close_innermost()
                self._open_element(tag, _extract_descriptors(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag in self._unseen:
                while self._unseen.pop() != tag:
                    pass
        elif self._open_tags[tag]:
            self._end_block()
            self._in_link = False
            while self._close_innermost() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._in_link:
                self._link_length += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is not needed and takes a significant share of parse time."""
        return j

    def _add(self, tag: str, descriptors: str, text: str, link_length: int) -> int:
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.depths.append(len(self._open))
        self.names.append(descriptors)
        self.texts.append(text)
        self.linked.append(link_length)
        return len(self.tags) - 1

    def _open_element(self, tag: str, descriptors: str) -> None:
        self._open.append(self._add(tag, descriptors, "", 0))
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(TEXT_NODE, "", text, min(self._link_length, len(text)))
            self._pieces, self._link_length = [], 0
