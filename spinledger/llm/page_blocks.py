"""Parse an HTML page into text blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from spinledger.llm.markup import BLOCK_TAGS, parse_attributes, plain, tokenize_html

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SECTION_TAGS = HEADINGS | {"section"}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Form controls and embedded media, whose content is not page text.
_SKIPPED_TAGS = frozenset("audio button canvas object select svg video".split())
# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_ASIDE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts aside banner breadcrumb breadcrumbs byline
    comment commentlist comments cookie crumbs footer gdpr header login masthead menu modal nav
    navbar navigation newsletter pager pagination popup promo replies reply respond sidebar signup
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Ambiguous tokens that may indicate boilerplate or just name a section's topic.
_TOPIC_WORDS = frozenset(
    """advertising alert announcement bio consent cookies copyright disclaimer discussion feedback
    foot legal meta notice popular rail reactions recommended related responses share sharing side
    social tags trending""".split()
)
# Generic class/id tokens that carry no topic information.
_FILLER_WORDS = frozenset(
    """area article block box container heading list page post reader section site title user wrap
    wrapper""".split()
)
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_WORD = re.compile(r"[A-Z]?[a-z]++(?!\d+[A-Za-z])|[A-Z]+(?![a-z])|[A-Za-z0-9]+")
# Modifier classes such as "has-sidebar" and "tag-social" do not identify an element's role.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with flags derived from its tag and attributes."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    says_aside: bool = False
    says_article: bool = False
    hints_aside: bool = False
    is_anchored: bool = False
    is_link: bool = False
    is_marked_text: bool = False
    is_hidden: bool = False


class Block(NamedTuple):
    """Text between two block tags, with its link and boilerplate densities and block element."""

    text: str
    link_share: float
    marked_share: float
    element: Element


class Page(NamedTuple):
    """A parsed page: title, blocks in document order, and block elements in pre-order."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML leniently, ignoring unmatched end tags and skipping hidden text and controls."""
    title, tokens = tokenize_html(html)
    builder = _PageBuilder()
    for tag, attributes, text in tokens:
        if tag and tag[0] == "/":
            builder.end(tag[1:].lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add(text)
    builder.end_block()
    return Page(title, builder.blocks, builder.elements)


class _PageBuilder:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("html")]
        self._open = self.elements[:]
        self._open_blocks = self.elements[:]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._n_linked = self._n_marked = 0
        self._is_line_empty = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._open_blocks[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.end(self._open_blocks[-1].tag)
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            self.end("a")
        if (
            tag in _VOID_TAGS
            or tag == "head"
            or attributes[-2:] in ("/", " /", '"/', "'/")
        ):
            return
        parent = self._open[-1]
        element = Element(
            tag, self._open_blocks[-1], "", tag in _ASIDE_TAGS, tag == "article"
        )
        element.is_link, element.is_hidden = (
            parent.is_link,
            parent.is_hidden or tag in _SKIPPED_TAGS,
        )
        if attributes:
            _apply_attributes(element, parse_attributes(attributes))
        if tag in BLOCK_TAGS:
            self.elements.append(element)
            self._open_blocks.append(element)
        else:
            is_aside = element.says_aside or element.hints_aside
            element.is_marked_text = (
                parent.is_marked_text or is_aside and not self._n_open["pre"]
            )
        self._open.append(element)
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._n_open[tag]:
            if tag not in BLOCK_TAGS and self._open[-1] is self._open_blocks[-1]:
                return
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed is self._open_blocks[-1]:
                self._open_blocks.pop()
            if closed.tag == tag:
                return

    def add(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._texts.append(text)
            self._is_line_empty &= text.isspace()
            self._n_linked += len(plain(text)) if self._open[-1].is_link else 0
            self._n_marked += len(plain(text)) if self._open[-1].is_marked_text else 0

    def end_block(self) -> None:
        if self._texts:
            if text := plain("".join(self._texts)):
                densities = (
                    min(n / len(text), 1) for n in (self._n_linked, self._n_marked)
                )
                self.blocks.append(Block(text, *densities, self._open_blocks[-1]))
            self._texts, self._n_linked, self._n_marked = [], 0, 0

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and an empty line as a paragraph break."""
        if self._is_line_empty:
            self.end_block()
        self.add(" ")
        self._is_line_empty = True


def _apply_attributes(element: Element, attributes: dict[str, str]) -> None:
    element.is_link |= element.tag == "a" and "href" in attributes
    if element.tag in ("html", "body") or attributes.keys() <= {"href"}:
        return
    element.classes = attributes.get("class", "")
    tokens = _tokenize_names(f"{element.classes} {attributes.get('itemprop', '')}")
    id_tokens = _tokenize_names(attributes.get("id", ""))
    role = attributes.get("role", "").lower()
    # A section or heading id is often an anchor slug of its title, such as "cookie-dough".
    is_anchor = element.tag in SECTION_TAGS and bool(
        id_tokens - _ASIDE_WORDS - _FILLER_WORDS
    )
    element.hints_aside = bool(
        (tokens | id_tokens) & _TOPIC_WORDS or id_tokens & _ASIDE_WORDS
    )
    element.is_anchored = is_anchor or not id_tokens.isdisjoint(_TOPIC_WORDS)
    if not is_anchor:
        tokens |= id_tokens
    element.says_aside |= role in _ASIDE_ROLES or not tokens.isdisjoint(_ASIDE_WORDS)
    element.says_article |= role in _ARTICLE_WORDS or not tokens.isdisjoint(
        _ARTICLE_WORDS
    )
    element.is_hidden |= (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _WORD.findall(_MODIFIER.sub("", names))}
