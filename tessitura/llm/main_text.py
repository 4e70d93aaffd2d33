"""The article text of web pages, by the distribution of text over lines."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines whose text lengths are summed around each place.
WINDOW_LINES = 3
#: On pages that mark no article, text regions count from this share of the densest one.
DENSE_SHARE = 0.2

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>"
    r"|<[a-z/!?][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that hold no article text, and names by which pages mark such parts.
SKIPPED = {"head", "nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "object"}
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo banner sidebar menu nav navigation navbar breadcrumb "
    "breadcrumbs cookie cookies consent notice comment comments reply replies respond disqus share sharing social "
    "related newsletter subscribe popup modal login search footer masthead complementary contentinfo".split()
)
#: Names that mark such a part inside an article too when they are only a piece of a longer name, as in
#: ``ad-slot``.  Others must stand alone there: ``related-work`` can be a section of the article.
TELLING_PIECES = set(
    "ad ads advert adverts advertisement sponsored promo cookie cookies comment comments disqus newsletter subscribe "
    "share sharing sidebar navbar breadcrumb breadcrumbs popup".split()
)
#: Names that, standing alone, never describe a wrapper around the article.
FIRM_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo comment comments reply replies respond disqus cookie cookies "
    "consent related".split()
)
#: Elements that stand inside a line; every other tag ends the line.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of a block begins.
OPEN_ENDED = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
#: Elements that hold a piece of running text; any other one around them is its container.
TEXT_PIECES = INLINE | set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd".split())
ROOTS = ("article", "main")


def _is_skipped(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in SKIPPED or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", *ROOTS) and "comment" not in attributes.lower():
        return False
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower()
    pieces = re.split(r"[^a-z]+", names)
    if inside_article:
        return not SKIPPED_NAMES.isdisjoint(names.split()) or not TELLING_PIECES.isdisjoint(pieces)
    return not SKIPPED_NAMES.isdisjoint(pieces)


def _is_firm(tag: str, attributes: str) -> bool:
    """Whether a skipped element can't be a wrapper around the article, as a form or ``class="with-sidebar"`` can."""
    if tag in SKIPPED and tag != "form" or tag in ("header", *ROOTS):
        return True
    return not FIRM_NAMES.isdisjoint(" ".join("".join(m) for m in NAMES.findall(attributes)).lower().split())


@dataclass
class Line:
    """A line of text; ``plain`` counts its characters outside links, ``root`` numbers its article, 0 for none.

    ``container`` is the position of the element that holds the line's paragraph, and for lines
    in an article the one that holds the article.
    """

    text: str = ""
    plain: int = 0
    root: int = 0
    container: int = 0


@dataclass
class Skipped:
    """Characters of text in a skipped element, by article number, and the skipped element around it, 0 for none."""

    firm: bool
    around: int
    sizes: Counter[int] = field(default_factory=Counter)


def page_lines(html: str, wrappers: set[int]) -> tuple[list[Line], dict[int, Skipped]]:
    """Lines of text, and the skipped elements by position.

    Skipped parts leave a gap of empty lines.  Elements at the positions in ``wrappers`` are
    not skipped.
    """
    lines: list[Line] = []
    parts: dict[int, Skipped] = {}
    stack: list[tuple[str, int, int, int]] = []
    is_open: Counter[str] = Counter()
    line: list[str] = []
    at = linked = articles = 0
    gap = [Line()] * WINDOW_LINES

    def end_line(root: int, container: int) -> None:
        nonlocal linked
        text = " ".join(unescape("".join(line)).split())
        if text:
            lines.append(Line(text, max(0, len(text) - linked), root, container))
        line.clear()
        linked = 0

    def close(depth: int) -> None:
        is_open.subtract(entry[0] for entry in stack[depth:])
        del stack[depth:]

    def ends_before(tag: str) -> bool:
        """Whether the innermost element ends where a block begins; skipped ones go on around it."""
        name, skipped, *_ = stack[-1]
        if name in INLINE:
            return skipped == (stack[-2][1] if len(stack) > 1 else 0)
        return name == "p" or name == tag in OPEN_ENDED

    for m in [*MARKUP.finditer(html), None]:
        skipped, root, container = stack[-1][1:] if stack else (0, 0, 0)
        text = html[at : m.start() if m else len(html)]
        if skipped:
            parts[skipped].sizes[root] += len(text.strip())
        else:
            line.append(text)
            if any(s[0] == "a" for s in stack[-3:]):
                linked += len(text)
        if m is None:
            end_line(root, container)
            break
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_line(root, container)
        if m[2]:
            if is_open[tag]:
                close(next(i for i in reversed(range(len(stack))) if stack[i][0] == tag))
        elif tag not in VOID and not m[4].endswith("/"):
            if tag not in INLINE:
                while stack and ends_before(tag):
                    close(len(stack) - 1)
            skipped, root, container = stack[-1][1:] if stack else (0, 0, 0)
            doubtful = at not in wrappers and _is_skipped(tag, m[4], root > 0)
            if doubtful:
                parts[at] = Skipped(_is_firm(tag, m[4]), skipped)
                if not skipped:
                    root = 0
                    lines += gap
                skipped = at
            if tag in ROOTS and not doubtful and root == 0:
                articles += 1
                root = articles
            elif tag not in TEXT_PIECES and root == 0:
                container = at
            stack.append((tag, skipped, root, container))
            is_open[tag] += 1
    for at in sorted(parts, reverse=True):
        if parts[at].around:
            parts[parts[at].around].sizes.update(parts[at].sizes)
    return lines, parts


def article_lines(html: str) -> list[Line]:
    """Lines of :func:`page_lines`, with no wrapper skipped that holds the article.

    That is one with a longer article than stands outside it, or with most of the page's text.
    """
    wrappers: set[int] = set()
    while True:
        lines, parts = page_lines(html, wrappers)
        outside: Counter[int] = Counter()
        for line in lines:
            outside[line.root] += len(line.text)
        longest = max((n for root, n in outside.items() if root), default=0)
        total = outside.total() + sum(part.sizes.total() for part in parts.values() if not part.around)
        found = set()
        for at, part in parts.items():
            article = max((n for root, n in part.sizes.items() if root), default=0)
            if part.firm:
                holds = article > 0 and not outside.total()
            else:
                holds = article > longest or part.sizes.total() * 2 > total
            if holds:
                found.add(at)
        if not found:
            return lines
        wrappers |= found


def dense_regions(lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """``(first, end, peak)`` of each stretch between a surge and a dive of the windowed text length.

    A surge is the first line with text after a window without any, and a dive the last
    line before the next such window; ``peak`` is the largest sum between them.
    """
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return []
    sums = np.convolve(lengths, np.ones(WINDOW_LINES, dtype=np.int64))
    cuts = np.flatnonzero(np.diff(filled) > WINDOW_LINES)
    first, last = filled[np.r_[0, cuts + 1]], filled[np.r_[cuts, len(filled) - 1]]
    return [(int(a), int(b) + 1, int(sums[a : b + WINDOW_LINES].max())) for a, b in zip(first, last)]


def extract(html: str | None) -> str:
    """Main text of a page; empty for null, empty and text-free pages.

    Where a page marks articles, the one with most text is the place to look, together with
    the articles beside it that aren't mostly links, and all their lines count.  Elsewhere
    text in links has no weight.  The main text then reaches from the first to the last region
    that is about as dense as the densest, or that shares a container with such a region.
    """
    lines = article_lines(html or "")
    size: Counter[int] = Counter()
    plain: Counter[int] = Counter()
    for line in lines:
        size[line.root] += len(line.text)
        plain[line.root] += line.plain
    marked = max((r for r in size if r), key=lambda r: size[r], default=0)
    if marked:
        beside = {line.container for line in lines if line.root == marked}
        chosen = {line.root for line in lines if line.root and line.container in beside and plain[line.root] * 2 > size[line.root]}
        return " ".join(line.text for line in lines if line.text and line.root in chosen | {marked})
    regions = dense_regions(np.array([line.plain for line in lines], dtype=np.int64))
    least = DENSE_SHARE * max((peak for *_, peak in regions), default=0)
    containers = [{line.container for line in lines[a:b] if line.plain} for a, b, _ in regions]
    dense = set().union(*(c for c, (*_, peak) in zip(containers, regions) if peak >= least))
    main = [i for i, c in enumerate(containers) if c & dense]
    kept = regions[main[0] : main[-1] + 1] if main else []
    return " ".join(line.text for a, b, _ in kept for line in lines[a:b] if line.text)


def main_text(html: Column) -> Column:
    """Main text of a column of pages."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(p) for p in pages], dtype=object)

    return run(html)
