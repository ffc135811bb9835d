"""Parse a page into visible text blocks, each linked to an element of the DOM tree.

Malformed HTML is expected. Unmatched end tags are ignored, missing ones are implied, and parsing
time is linear in the page length regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from tablewright.llm.html import markup

_TOKEN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | !\[CDATA\[.*?(?:\]\]>|\Z)
           | [!?][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in markup.RAW_TEXT
}
# Python rejects integers with thousands of digits, so keep nine; valid code points have fewer.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,9})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: str = ""
    parent: "Element | None" = None
    role: markup.Role = markup.Role.PLAIN
    is_hidden: bool = False
    is_link: bool = False
    is_inline_boilerplate: bool = False


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_share: float
    is_boilerplate: bool


@dataclass
class Page:
    """A parsed page: block-level elements (parents first) and text blocks in reading order."""

    elements: list[Element] = field(default_factory=lambda: [Element("page")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    parser, position = _PageParser(), 0
    while token := _TOKEN.search(html, position):
        if token.start() > position:
            parser.add_text(html[position : token.start()])
        position = token.end()
        is_end_tag, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag not in markup.RAW_TEXT:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    """Builds a page using a stack of (open element, nearest block-level ancestor or self) pairs."""

    def __init__(self) -> None:
        self.page = Page()
        self._stack = [(self.page.elements[0], self.page.elements[0])]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._length = self._linked = self._marked = 0
        self._after_break = False

    def add_text(self, raw: str) -> None:
        element = self._stack[-1][0]
        if element.is_hidden:
            return
        text = unescape(
            _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw) if "&#" in raw else raw
        )
        self._pieces.append(text)
        if length := len(text.strip()):
            self._length += length
            self._linked += length * element.is_link
            self._marked += length * element.is_inline_boilerplate
            self._after_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in markup.VOID:
            self._separate(tag)
            return
        is_block = tag in markup.BLOCK
        if is_block:
            self._close_implied(tag)
        elif attributes.endswith("/") and tag != "a":
            return
        parent, container = self._stack[-1]
        role = markup.get_role(tag, attributes)
        is_hidden = parent.is_hidden or role is markup.Role.HIDDEN
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        inherited_flags = is_hidden, is_link, parent.is_inline_boilerplate
        element = Element(tag, attributes, container, role, *inherited_flags)
        if is_block and not is_hidden:
            self.end_block()
            self.page.elements.append(container := element)
        elif role is markup.Role.BOILERPLATE:
            element.is_inline_boilerplate = not (
                self._open["pre"] or self._open["code"]
            )
        self._stack.append((element, container))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "p" and not self._open[tag]:
            self.end_block()
        while self._open[tag]:
            element, container = self._stack[-1]
            if element is container:
                self.end_block()
            self._stack.pop()
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def end_block(self) -> None:
        if self._length:
            text = " ".join("".join(self._pieces).split())
            block_stats = self._linked / self._length, 2 * self._marked > self._length
            self.page.blocks.append(Block(text, self._stack[-1][1], *block_stats))
            self._length = self._linked = self._marked = 0
        self._pieces.clear()

    def _separate(self, tag: str) -> None:
        """Treat one ``<br>`` as a space; end the block on two in a row or on ``<hr>``."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _close_implied(self, tag: str) -> None:
        if self._open["p"]:
            self.close("p")
        while self._stack[-1][1].tag in markup.CLOSED_BY.get(tag, ()):
            self.close(self._stack[-1][1].tag)
