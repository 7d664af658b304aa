"""Parse an HTML page into leaf text blocks, each with its enclosing element."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is not rendered as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Tags, and keywords in class, id and role attributes, that commonly indicate article content or boilerplate.
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion "
    "rail recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

HINT_ATTRIBUTES = ("class", "id", "role")
ATTRIBUTE_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ContentHint(Enum):
    NONE = auto()
    ARTICLE = auto()
    FURNITURE = auto()


@dataclass(slots=True, eq=False)
class Element:
    """An element that delimits blocks. ``prose`` counts the non-link characters in its subtree."""

    tag: str
    names: tuple[str, ...]
    hint: ContentHint
    parent: "Element | None"
    depth: int
    prose: int = 0
    has_title: bool = False


class Block(NamedTuple):
    """A leaf text block. ``shared_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_share: float
    element: Element
    shared_depth: int


class Page(NamedTuple):
    """A parsed page's elements and blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


@lru_cache(maxsize=4096)
def _classify_element(tag: str, naming: str) -> tuple[tuple[str, ...], ContentHint]:
    tokens = (
        tuple(word.lower() for word in ATTRIBUTE_TOKEN_PATTERN.findall(naming))
        if tag not in ("html", "body")
        else ()
    )
    if tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(tokens):
        return tokens, ContentHint.FURNITURE
    return tokens, (
        ContentHint.ARTICLE
        if tag in ARTICLE_TAGS or not ARTICLE_KEYWORDS.isdisjoint(tokens)
        else ContentHint.NONE
    )


class _BlockParser(HTMLParser):
    """Splits HTML into blocks, tracking open tags on a stack of (tag, enclosing element, is hidden, is in link)."""

    def __init__(self):
        super().__init__()
        root = Element("", (), ContentHint.NONE, None, 0)
        self.page = Page([root], [])
        self._stack = [("", root, False, False)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = self._shared_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            return self.handle_data(" ")
        hint_text = ""
        is_hidden = tag in NON_RENDERED_TAGS
        for name, value in attrs:
            if name in HINT_ATTRIBUTES:
                hint_text += f" {value or ''}"
            elif name == "hidden" or (
                name == "style" and HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
        tokens, hint = _classify_element(tag, hint_text)
        is_boundary = (
            not is_hidden
            and not self._stack[-1][2]
            and (tag not in INLINE_TAGS or hint is ContentHint.FURNITURE)
        )
        if is_boundary:
            self.end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while tag not in INLINE_TAGS and (
                (open_tag := self._stack[-1][1].tag) == "p" or open_tag in tags_to_close
            ):
                self.handle_endtag(open_tag)
        if tag not in VOID_TAGS:
            _, element, parent_hidden, in_link = self._stack[-1]
            if is_boundary:
                self.page.elements.append(
                    element := Element(tag, tokens, hint, element, element.depth + 1)
                )
            self._stack.append(
                (tag, element, parent_hidden or is_hidden, in_link or tag == "a")
            )
            self._open[tag] += 1

    def handle_endtag(self, tag):
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            parent = self._stack[-2][1]
            if self._stack[-1][1] is not parent:
                self.end_block()
                self._shared_depth = min(self._shared_depth, parent.depth)
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1

    def handle_data(self, data):
        _, _, is_hidden, in_link = self._stack[-1]
        if not is_hidden:
            self._pieces.append(data)
            if in_link:
                self._linked += len(data.strip())

    def parse_marked_section(self, i, report=True):
        """Parse ``<![`` as a comment up to the next ``>``, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1][1]
            link_chars = min(self._linked, len(text))
            self.page.blocks.append(
                Block(text, link_chars / len(text), element, self._shared_depth)
            )
            element.prose += len(text) - link_chars
            element.has_title |= element.tag == "h1"
            self._shared_depth = element.depth
        self._pieces, self._linked = [], 0


def parse_page(html: str) -> Page:
    """Parse a page's visible text into blocks, decoding character references and collapsing whitespace.

    Unclosed and unmatched tags are tolerated. Scripts, styles, comments and hidden elements are skipped.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    for element in reversed(parser.page.elements[1:]):
        element.parent.prose += element.prose
        element.parent.has_title |= element.has_title
    return parser.page
