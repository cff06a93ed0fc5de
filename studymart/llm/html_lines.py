"""Extract visible text from HTML, one line per block, and classify each line by its markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in a page.
_PROSE_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "blockquote",
    "pre",
    "table",
    "li",
    "dd",
    "dt",
}
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body br caption center details dialog div dl fieldset figcaption
    figure footer form header hgroup hr html legend main menu nav ol section summary tbody td tfoot
    th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = {
    "audio",
    "button",
    "canvas",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_IMPLICITLY_CLOSED_TAGS = {"li", "dd", "dt", "td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation
    newsletter notice popup promo related share sidebar social sponsored subscribe""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
    | (script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Zone(IntEnum):
    """The page region of a line, ordered from least to most likely to be main content."""

    HIDDEN = 0
    FURNITURE = 1
    PAGE = 2
    MAIN = 3
    ARTICLE = 4


class Line(NamedTuple):
    text: str
    zone: Zone
    is_prose: bool


@lru_cache(maxsize=1024)
def _classify_zone(tag: str, attributes: str, outer: Zone) -> Zone:
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if outer == Zone.HIDDEN or tag in _SKIPPED_TAGS or is_hidden:
        return Zone.HIDDEN
    if tag == "main" or attrs.get("role") == "main":
        return max(outer, Zone.MAIN)
    if tag in ("html", "body") or (tag == "header" and outer == Zone.ARTICLE):
        return outer
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = re.findall("[a-z]+", re.sub(r"\b(?:has|no|with)[-_]\S*", "", identifiers))
    if (
        outer == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    ):
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article" or attrs.get("itemprop") == "articlebody"
        else outer
    )


class _LineParser:
    """A parser that keeps a stack of relevant open elements and tolerates unbalanced tags."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [("", Zone.PAGE, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []

    def text(self, content: str) -> None:
        self._parts.append(unescape(content))

    def end_line(self) -> None:
        if self._parts:
            text, (_, zone, is_prose) = (
                " ".join("".join(self._parts).split()),
                self._open[-1],
            )
            self._parts.clear()
            if text and zone != Zone.HIDDEN:
                self.lines.append(Line(text, zone, is_prose))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            open_tag = self._open[-1][0]
            if (open_tag == "p" and tag != "br") or (
                open_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.end(open_tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        _, parent_zone, is_prose = self._open[-1]
        zone = _classify_zone(tag, attributes, parent_zone)
        if zone != parent_zone:
            self.end_line()
        if zone != parent_zone or tag in _BLOCK_TAGS or self._n_open[tag]:
            self._open.append((tag, zone, is_prose or tag in _PROSE_TAGS))
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        initial_depth = self._n_open[tag]
        if initial_depth or tag in _BLOCK_TAGS:
            self.end_line()
        while initial_depth and self._n_open[tag] == initial_depth:
            self._n_open[self._open.pop()[0]] -= 1


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible lines in order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _LineParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_line()
    return parser.lines
