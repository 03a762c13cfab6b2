"""Lenient HTML parser that builds an element tree with blocks of visible text and tolerates unclosed tags."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from halfstar.llm.html_names import HIDDEN, NameTokens, is_advert, parse_element_names

# Elements that start a new text block. All others are inline and do not appear in a tag path.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary
    table tbody td tfoot th thead tr ul""".split()
)
# Tags that end the current text block without opening a new element.
BREAK_TAGS = frozenset("body head hr html".split())
# Inline elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as text.
NON_TEXT_TAGS = "audio canvas iframe noscript object script style svg template textarea title video".split()
# The open elements that each start tag implicitly closes. Any other block tag closes only a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "button": set(),
    "select": set(),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in NON_TEXT_TAGS
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with its subtree's total (``chars``) and non-link (``plain_chars``) character counts."""

    parent: "Element | None"
    tag: str
    names: frozenset[NameTokens] = frozenset()
    is_hidden: bool = False
    chars: int = 0
    plain_chars: int = 0

    @property
    def plain_share(self) -> float:
        """The fraction of the text that is outside links."""
        return self.plain_chars / self.chars


@dataclass(slots=True)
class TextBlock:
    """The text between two block-level tags, with its non-link character count."""

    element: Element
    text: str
    plain_chars: int


@dataclass
class ParsedPage:
    """A page's non-empty elements, starting with the body, and its text blocks. Both are in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element(None, "body")])
    blocks: list[TextBlock] = field(default_factory=list)


def parse_page(source: str) -> ParsedPage:
    """Parse a page in a single pass, skipping hidden content and inline adverts.

    Character references are decoded, and each run of whitespace is collapsed to one space.
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(source, position):
        parser.add_text(source[position : markup.start()])
        position = markup.end()
        closing_slash, name, attributes = markup.groups("")
        tag = name.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _NON_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _NON_TEXT_END_PATTERNS[tag].search(source, position).end()
        else:
            parser.start(tag, attributes)
    parser.add_text(source[position:])
    return parser.finish_page()


class _PageParser:
    """Tracks the open elements and the current text block. ``muted`` is the nesting depth of a skipped inline tag."""

    def __init__(self) -> None:
        self.page = ParsedPage()
        self.element = self.page.elements[0]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.muted, self.muted_tag, self.muted_in = 0, "", self.element

    def add_text(self, text: str) -> None:
        if text and not self.muted and not self.element.is_hidden:
            self.pieces.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self.in_link:
                self.link_chars += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        names = parse_element_names(attributes)
        if tag in BLOCK_TAGS:
            self._finish_block()
            while self.element.tag in IMPLIED_END_TAGS.get(tag, {"p"}):
                self._leave()
            self.element = Element(
                self.element, tag, names, self.element.is_hidden or HIDDEN in names
            )
            self.page.elements.append(self.element)
            self.open_tags[tag] += 1
        elif tag in VOID_TAGS or tag in BREAK_TAGS:
            self._separate(tag)
        elif self.muted:
            self.muted += tag == self.muted_tag
        elif HIDDEN in names or any(map(is_advert, names)):
            self.muted, self.muted_tag, self.muted_in = (
                int(not attributes.endswith("/")),
                tag,
                self.element,
            )
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
            target_depth = max(self.open_tags[tag] - 1, 0)
            while self.open_tags[tag] > target_depth:
                self._leave()
        elif self.muted:
            self.muted -= tag == self.muted_tag
        elif tag == "a":
            self.in_link = False
        else:
            self._separate(tag)

    def finish_page(self) -> ParsedPage:
        self._finish_block()
        while self.element.parent:
            self._leave()
        return ParsedPage(
            [element for element in self.page.elements if element.chars],
            self.page.blocks,
        )

    def _finish_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                block = TextBlock(
                    self.element, text, max(len(text) - self.link_chars, 0)
                )
                self.page.blocks.append(block)
                self.element.chars += len(text)
                self.element.plain_chars += block.plain_chars
            self.pieces, self.link_chars = [], 0

    def _separate(self, tag: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag in BREAK_TAGS:
            self._finish_block()

    def _leave(self) -> None:
        closed, self.element, self.in_link = self.element, self.element.parent, False
        self.open_tags[closed.tag] -= 1
        self.element.chars += closed.chars
        self.element.plain_chars += closed.plain_chars
        if closed is self.muted_in:
            self.muted = 0
