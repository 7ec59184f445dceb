"""Extract the main text of web pages using line-block text density.

Stripping a page's markup leaves lines of text, separated by blank lines at layout boundaries.
Text length summed over a sliding window of lines rises sharply where an article begins and drops to
zero where it ends, and the text between those points is kept (Chen, "General web page content
extraction based on line block distribution function", 2010). Lines come from block elements, not
from line breaks in the source, so minified pages work as well as indented ones.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.frames import make_arrow_udf, sanitize_text
from tillstar.operators.rows import with_column_computed_once

# Sliding window size in lines. This many consecutive blank lines end a region.
WINDOW = 3
# A window is dense if it reaches this fraction of the page's peak density, or this many characters.
DENSITY_THRESHOLD_RATIO = 0.5
DENSITY_THRESHOLD_CHARS = 200
# Lines with more than this fraction of their text in links do not count towards density.
LINK_DENSITY_THRESHOLD = 0.7

# HTML elements, grouped by their effect on text flow.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr"
    " li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = set(
    "article aside body center div footer form header html main nav section".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _LAYOUT_TAGS
_SUBHEADING_TAGS = set("h2 h3 h4 h5 h6".split())
_POST_CONTAINER_TAGS = set("article div ol section ul".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer form menu nav object select svg template"
    " video".split()
)
# Roles and class or id keywords that commonly mark boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog foot footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies reply search share sharing sidebar social sponsor sponsored"
    " subscribe topbar".split()
)
# Class name prefixes that describe a state or a topic rather than the element itself.
_MODIFIERS = set("category has is no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
            (?:[^<>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
            (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"""(?:\d+\ |(?:reader|user)s?['’]?\ |leave\ a\ )?
        (?:comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)
        (?:\ ?\(\d+\))?\ ?:?""",
    re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments
    are removed. Character references are decoded, and blocks are joined in page order with
    whitespace collapsed to single spaces. Pages that are null, empty or have no main content
    produce an empty string. Unclosed and unmatched tags are tolerated. An existing ``text`` column
    is overwritten; other columns are preserved.
    """
    extract_udf = make_arrow_udf(pages.sparkSession, _extract_text_batch, "string")
    return with_column_computed_once(pages, "text", extract_udf(sanitize_text("html")))


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([extract_page_text(page.as_py()) for page in pages], pa.string())


def extract_page_text(page: str) -> str:
    """Return the text in the dense regions of a single page."""
    lines = _HtmlLineParser().strip(page)
    # If the page explicitly marks its article, search only within it.
    if any(line.in_article and line.length for line in lines):
        lines = [line if line.in_article else _BLANK_LINE for line in lines]
    regions = list(find_dense_regions([line.length for line in lines]))
    content_lines = [line for start, end in regions for line in lines[start:end]]
    # A title is too short to count as dense, so include it if it directly precedes the content.
    preceding_lines = [
        line for line in lines[: regions[0][0] if regions else 0] if line.text
    ]
    title = [line for line in preceding_lines[-1:] if line.is_title]
    return " ".join(line.text for line in title + content_lines if line.text)


def find_dense_regions(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end line of each region that reaches the density threshold."""
    window_sums = [
        sum(lengths[line_idx : line_idx + WINDOW])
        for line_idx in range(len(lengths) + 1)
    ]
    threshold = min(DENSITY_THRESHOLD_CHARS, DENSITY_THRESHOLD_RATIO * max(window_sums))
    start = peak = 0
    for line_idx, total in enumerate(window_sums):
        peak = max(peak, total)
        if not total:
            if peak and peak >= threshold:
                yield start, line_idx
            start, peak = line_idx + WINDOW, 0


class _Line(NamedTuple):
    text: str
    length: int
    in_article: bool
    is_title: bool


_BLANK_LINE = _Line("", 0, False, False)


class _ElementRole(Enum):
    PLAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    FURNITURE = auto()


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attribute_text: str) -> _ElementRole:
    """Determine an element's role from its tag and attributes."""
    matches = _ATTRIBUTE_PATTERN.findall(
        _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", attribute_text).lower()
    )
    attributes = {name: value.strip("\"'") for name, value in matches}
    if tag in ("html", "body"):
        return _ElementRole.PLAIN
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS:
        return _ElementRole.FURNITURE
    # Ignore ids on non-layout elements: they are usually anchors derived from the element's text.
    name_attributes = (
        ("class", "role", "id") if tag in _LAYOUT_TAGS else ("class", "role")
    )
    names = " ".join(
        attributes.get(attribute, "") for attribute in name_attributes
    ).split()
    split_names = (re.split("[^a-z]+", name) for name in names)
    words = {word for name in split_names if name[0] not in _MODIFIERS for word in name}
    if words & _BOILERPLATE_KEYWORDS and tag != "main":
        return _ElementRole.FURNITURE
    if tag in ("article", "main") or attributes.get("role") in ("article", "main"):
        return _ElementRole.ARTICLE
    return (
        _ElementRole.HEADER
        if tag == "header" or "header" in words
        else _ElementRole.PLAIN
    )


@dataclass
class _HtmlLineParser:
    """Single-pass parser that converts an HTML page into lines of text.

    Each layout element boundary adds a blank line, or two if the element contains several lines.
    This separates multi-paragraph containers from their neighbours, while consecutive
    single-paragraph containers stay in the same region.

    Long user comments are as dense as an article. If no attribute identifies a comment section, it
    is detected by its heading, which is dropped along with the containers and lists directly after
    it. The same heading followed by paragraphs is treated as part of the content.
    """

    lines: list[_Line] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    blanks_before: Counter = field(default_factory=Counter)
    # Open elements, as (tag, role, number of preceding text lines).
    stack: list[tuple[str, _ElementRole, int]] = field(default_factory=list)
    # Number of open elements per tag and per role.
    depth: Counter = field(default_factory=Counter)
    # Nesting depth of a comment section heading, set only while that heading is the last line.
    comments_level: int | None = None

    def strip(self, page: str) -> list[_Line]:
        position = 0
        for markup in _MARKUP_PATTERN.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._open(markup["tag"].lower(), markup["attributes"])
        self._add_text(page[position:])
        self._end_line()
        padded_lines = (
            [_BLANK_LINE] * self.blanks_before[i] + [line]
            for i, line in enumerate(self.lines)
        )
        return list(chain.from_iterable(padded_lines))

    def _add_text(self, text: str) -> None:
        if text and not self.depth[_ElementRole.FURNITURE]:
            self.pieces.append(html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)))
            self.linked += len(self.pieces[-1].strip()) if self.depth["a"] else 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br" and self.depth["p"]:
            self._close("p")
        if tag in ("a", "li") and self.stack and self.stack[-1][0] == tag:
            self._close(tag)
        role = _classify_element(tag, attributes)
        if role is _ElementRole.HEADER and not self.depth[_ElementRole.ARTICLE]:
            role = _ElementRole.FURNITURE
        self._mark_edge(tag)
        if tag in _POST_CONTAINER_TAGS and self.comments_level == len(self.stack):
            role, self.lines[-1] = _ElementRole.FURNITURE, _BLANK_LINE
        if tag == "main" and role is _ElementRole.ARTICLE:
            # Ancestors of <main> are never boilerplate, even a form or a sidebar wrapper.
            self.stack.clear()
            self.depth.clear()
            self.comments_level = None
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self.stack.append((tag, role, len(self.lines)))
            self.depth[tag] += 1
            self.depth[role] += 1

    def _close(self, tag: str) -> None:
        self._mark_edge(tag)
        closed_tag = None
        while self.depth[tag] and closed_tag != tag:
            closed_tag, role, lines_before = self.stack.pop()
            if role is _ElementRole.ARTICLE:
                self._end_line()
            self.depth[closed_tag] -= 1
            self.depth[role] -= 1
            if (
                closed_tag in _LAYOUT_TAGS
                and len(self.lines) - lines_before > 1
                and self._keeps_blanks()
            ):
                self.blanks_before.update((lines_before, len(self.lines)))
            if closed_tag in _SUBHEADING_TAGS and self._heads_comments(lines_before):
                self.comments_level = len(self.stack)
            elif self.comments_level == len(self.stack) + 1:
                self.comments_level = None

    def _heads_comments(self, lines_before: int) -> bool:
        follows_text = 0 < lines_before == len(self.lines) - 1
        return follows_text and bool(
            _COMMENTS_HEADING_PATTERN.fullmatch(self.lines[-1].text)
        )

    def _mark_edge(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _LAYOUT_TAGS and self._keeps_blanks():
            self.blanks_before[len(self.lines)] += 1

    def _keeps_blanks(self) -> bool:
        return not (
            self.depth[_ElementRole.ARTICLE] or self.depth[_ElementRole.FURNITURE]
        )

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            is_menu = (
                self.linked > LINK_DENSITY_THRESHOLD * len(text)
                and not self.depth["article"]
            )
            length = 0 if is_menu else len(text)
            context_flags = (self.depth[_ElementRole.ARTICLE] > 0, self.depth["h1"] > 0)
            self.lines.append(_Line(text, length, *context_flags))
            self.comments_level = None
        self.pieces, self.linked = [], 0
