"""Main text of web pages by text-to-tag ratio.

Parser events cut a page into lines (blocks of text).  Each line gets the ratio
of its characters to its tags, and none if it belongs to boilerplate such as a
menu, an advert or a form.  Gaussian smoothing carries weight to short lines
between long ones, and a threshold at the mean of the smoothed ratios clusters
the lines into content and the rest.  The block that holds the content lines is
the main text; tags only settle its edges, so that headlines and short
paragraphs stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
#: Elements whose text is not shown as text.
UNREAD = frozenset("head script style noscript template button select textarea iframe svg object canvas audio video".split())
#: Boilerplate by element, role, and word in class or id.
OUTSIDE = frozenset("nav footer aside form menu dialog".split())
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|widget|cookies?|consent|"
    r"notices?|popup|modal|newsletter|subscribe|share|social|related|comments?|respond|disqus|footer|masthead)"
    r"(?:$|[\s_-])", re.IGNORECASE)
SECTIONS = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3"))
#: Elements that hold whole texts, not parts of one; the empty name is the page.
CONTAINERS = SECTIONS | frozenset(("div", "section", "body", "html", ""))
PAGE = frozenset(("body", "html", ""))


class Element:
    """A block with its lines ``start`` to ``end``."""

    def __init__(self, tag: str, parent: Element | None, start: int, outside: bool = False, unread: bool = False):
        self.tag, self.parent, self.start, self.end = tag, parent, start, None
        self.outside, self.unread = outside, unread or parent is not None and parent.unread
        self.in_section = tag in SECTIONS or parent is not None and parent.in_section
        self.titled = False  # holds an article's title


class Line(NamedTuple):
    text: str
    tags: int
    element: Element


class Lines(HTMLParser):
    """Collects the lines of a page from parser events, and the elements marked as boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, 0)]
        self.lines: list[Line] = []
        self.marked: list[Element] = []
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1]))
        self.parts, self.tags = [], 0

    def close_from(self, at: int) -> None:
        """Close the open elements from number ``at`` on."""
        if any(e.tag not in INLINE or e.outside or e.unread for e in self.open[at:]):
            self.end_line()
        for element in self.open[at:]:
            element.end = len(self.lines)
        del self.open[at:]

    def close_open(self, tag: str, within: frozenset[str]) -> None:
        """Close an open ``tag`` that only elements of ``within`` lie in."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self.close_from(at)
            if self.open[at].tag not in within:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            if tag not in VOID:
                self.close_open("p", INLINE)  # a block ends a paragraph
                if tag == "li":
                    self.close_open("li", INLINE)
        self.tags += 1
        if tag in VOID:
            return
        named, parent = dict(attrs), self.open[-1]
        if tag == "h1" and parent.in_section:
            for above in self.open:
                above.titled = True
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        outside = (tag in OUTSIDE or tag == "header" and not parent.in_section
                   or (named.get("role") or "").lower() in OUTSIDE_ROLES
                   or tag not in PAGE and tag not in SECTIONS and bool(OUTSIDE_NAMES.search(names)))
        unread = tag in UNREAD or "hidden" in named
        if (outside or unread) and tag in INLINE:
            self.end_line()
        element = Element(tag, parent, len(self.lines), outside, unread)
        self.open.append(element)
        if outside:
            self.marked.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self.close_from(at)
            if tag in INLINE and self.open[at].tag not in INLINE:
                return None  # a stray end tag closes no block

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self.end_line()
        self.close_from(0)


def text_ratios(lines: list[Line], marked: list[Element]) -> np.ndarray:
    """Characters per tag of each line; 0 in boilerplate, but for elements with an article's title or most of the text."""
    size = np.array([len(line.text) for line in lines])
    before = np.concatenate([[0], np.cumsum(size)])
    ratios = size / np.array([max(1, line.tags) for line in lines])
    for element in marked:
        if not element.titled and 2 * (before[element.end] - before[element.start]) <= before[-1]:
            ratios[element.start:element.end] = 0
    return ratios


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def content_range(lines: list[Line], ratios: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Lines of the block around the content lines ``first`` to ``last``, with its edges."""
    block = lines[first].element
    while block.end <= last or block.tag not in CONTAINERS:
        block = block.parent
    section = block
    while section is not None and section.tag not in SECTIONS:
        section = section.parent
    if section is not None:
        return section.start, section.end
    if block.tag not in PAGE:
        above = block.parent  # a headline often stands before the block of paragraphs
        while above.tag not in PAGE and above.tag not in CONTAINERS:
            above = above.parent
        more = [i for i in (*range(above.start, block.start), *range(block.end, above.end)) if ratios[i] > 0]
        if (above.tag not in PAGE and any(lines[i].element.tag in HEADINGS for i in more if i < block.start)
                and 4 * sum(len(lines[i].text) for i in more) <= sum(len(line.text) for line in lines[block.start:block.end])):
            block = above
        return block.start, block.end
    edge = HEADINGS | {"p"}
    while first and ratios[first - 1] > 0 and lines[first - 1].element.tag in edge:
        first -= 1
    while last + 1 < len(lines) and ratios[last + 1] > 0 and lines[last + 1].element.tag in edge:
        last += 1
    return first, last + 1


def main_text(html: str | None) -> str:
    """Blocks of the main text, in page order, joined by one space; empty for null or no text."""
    if not isinstance(html, str):
        return ""
    parser = Lines()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    if not lines:
        return ""
    ratios = text_ratios(lines, parser.marked)
    smoothed = smooth(ratios)
    content = np.flatnonzero((smoothed >= smoothed.mean() - 1e-9) & (ratios > 0))
    if not len(content):
        return ""
    start, end = content_range(lines, ratios, int(content[0]), int(content[-1]))
    return " ".join(lines[i].text for i in range(start, end) if ratios[i] > 0)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; other columns are not read.

    Null and empty html, and pages of boilerplate alone, give an empty text;
    rows that repeat a page_id are extracted each.
    """
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(h) for h in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return map_frames(pages.select(F.col("page_id").cast("long"), "url", "html"), extract,
                      "page_id long, url string, text string, n_chars long")
