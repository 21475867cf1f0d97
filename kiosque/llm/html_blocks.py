"""Parse an HTML page into text blocks and compute a hash for each element subtree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags grouped by their role in HTML. All other tags are treated as inline and contribute only their text.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNTRACKED_TAGS = frozenset("html head body b i u em strong font".split())
_NON_CONTENT_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript object select svg template".split()
)
_PAGE_LAYOUT_TAGS = frozenset("aside footer header nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead
    menu menubar nav navbar navigation newsletter notice pager pagination popup promo related replies respond share
    sharing sidebar signup sponsor sponsored subscribe toolbar topbar""".split()
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
# False positives: names such as "has-sidebar" that contain a keyword but do not indicate boilerplate.
_QUALIFIED_NAME = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S+|\b(?:article|entry|post|section)[-_]+header"
)

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) ) | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A paragraph of text with its link density and innermost enclosing block element."""

    text: str
    link_share: float
    element: Element


@dataclass(slots=True)
class Element:
    """An HTML element. Its subtree hash and block range are finalized when it is closed."""

    tag: str
    start: int
    attributes: str = ""
    end: int = 0
    digest: int = 0
    is_clutter: bool = False
    in_article: bool = False
    in_main: bool = False
    has_heading: bool = False
    parts: list[str] = field(default_factory=list)


def parse_page(html: str | None) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and non-empty block elements, handling malformed HTML much like a browser."""
    parser = _PageParser()
    for text, is_end_tag, tag, attributes in _tokenize_html(html or ""):
        if text:
            parser.add_text(text)
        if is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.close("")
    return parser.blocks, parser.subtrees[:-1]


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, scripts and styles get an empty tag name."""
    position = 0
    while match := _MARKUP.search(html, position):
        closing_slash, tag, attributes = match.groups("")
        text = html[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not closing_slash and not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
            tag = ""
        yield text, bool(closing_slash), tag, attributes
    yield html[position:], False, "", ""


def _has_boilerplate_attributes(
    attributes: str, attributes_to_check: tuple[str, ...]
) -> bool:
    """Return whether an element is hidden or has a boilerplate keyword in any of ``attributes_to_check``."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _INVISIBLE.search(values.get("style", "").lower()):
        return True
    names = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(values.get(name, "") for name in attributes_to_check)
    ).lower()
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z0-9]+", _QUALIFIED_NAME.sub("", names))
    )


class _PageParser:
    """Stack-based parser that tracks open elements and hashes each subtree from its tag, text and children."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Element] = []
        self._open = [Element("", 0)]
        self._open_blocks = self._open.copy()
        self._depths = Counter({"": 1})
        self._muted = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            if self._depths["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._open_blocks[-1].tag
            ) == "p" or current_tag in _CLOSED_BY.get(tag, ()):
                self.close(current_tag)
        if tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in _UNTRACKED_TAGS
            or attributes.endswith((" /", '"/'))
            or attributes == "/"
        ):
            return
        parent = self._open_blocks[-1]
        element = Element(tag, len(self.blocks), attributes)
        element.in_article, element.in_main = (
            parent.in_article or tag == "article",
            parent.in_main or tag == "main",
        )
        element.is_clutter = (
            tag in _NON_CONTENT_TAGS
            or (tag == "header" and not (parent.in_article or parent.in_main))
            or (
                tag != "main"
                and bool(attributes)
                and _has_boilerplate_attributes(
                    attributes, self._naming_attributes(tag)
                )
            )
        )
        self._open.append(element)
        self._depths[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        else:
            self._muted += element.is_clutter

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_depth = self._depths[tag] - 1
        while self._depths[tag] > target_depth >= 0:
            element = self._open.pop()
            self._depths[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._close_block()
            else:
                self._muted -= element.is_clutter

    def _naming_attributes(self, tag: str) -> tuple[str, ...]:
        """Return the attributes to check for boilerplate keywords.

        None are checked inside code, where they describe syntax. Heading ids are skipped because they
        are derived from the heading text.
        """
        if self._depths["pre"] or self._depths["code"]:
            return ()
        return ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")

    def _close_block(self) -> None:
        self._end_block()
        element = self._open_blocks.pop()
        if not element.parts:
            return
        element.end = len(self.blocks)
        element.digest = (
            xxh3_64_intdigest("\n".join([element.tag, *element.parts]).encode()) >> 1
        )
        self.subtrees.append(element)
        # A form or a misleading class may wrap the whole page, so keep it if it contains the main heading.
        element.has_heading |= element.tag in ("main", "h1")
        element.is_clutter &= (
            not element.has_heading or element.tag in _PAGE_LAYOUT_TAGS
        )
        for parent in self._open_blocks[-1:]:
            parent.parts.append(f"\t{element.digest}")
            parent.has_heading |= element.has_heading and not element.is_clutter

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._link_chars / len(text), self._open_blocks[-1])
            )
            self._open_blocks[-1].parts.append(text)
        self._pieces, self._link_chars = [], 0
