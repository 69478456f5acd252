"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of a page becomes one line with the length
of its text, where linked text counts little. Sliding windows add up the lengths of
neighbouring lines: where the sums surge there is an article, which reaches from the
rise before the surge to the dive to nothing after it.

Tags, classes and roles can mark a line as an article's or as standing beside it
(menus, adverts, forms, comments), but pages use them loosely: a teaser may be an
``<article>``, a form may hold the whole page. So marks only weigh the text. The
stretches are found once for each rank of marks, with lines of lower rank as gaps,
and the stretch with the most weighted text settles which rank the main text has.
A short stretch counts too if it stands in the same container as one with a surge.

Tags are read as browsers read them, in one pass whose time grows with the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.common import bounded

#: Lines in a window, and the characters in one that make a surge.
WINDOW, SURGE = 3, 80
#: Where all text of a page is marked as standing beside an article, so many characters make a surge.
SIDE_SURGE = 2 * SURGE
#: What a character counts in an article element, in each element that stands beside it, and in a link.
ARTICLE_WEIGHT, SIDE_WEIGHT, LINK_WEIGHT = 2, 0.05, 0.1
#: Lines in more elements that stand beside the article than this rank alike: their weight is next to nothing.
LOWEST_RANK = -6
#: An article element with less than this share of the text of the page's longest one is a teaser for another page.
TEASER_SHARE = 0.2
#: Elements that stand in a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is seldom the article's.
SIDE = frozenset("nav footer aside form select button menu dialog iframe object svg canvas noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that hold blocks; the lines of a list or a heading belong to the container around it.
CONTAINERS = ARTICLE | SIDE | {"div", "td", "header"}
#: Elements that the next of their kind closes.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: Words in a class, id or role that mark an element as standing beside the article, and words for its
#: layout that may follow them: "share-buttons" is such an element, "share-price" and "no-sidebar" aren't.
SIDE_WORDS = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|menu|modal|nav\w*|newsletter|notices?|"
    r"popup|promo\w*|related|replies|search|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-]+(?:area|articles?|bar|block|body|bottom|box|buttons?|col|column|container|content|form|group|icons?|inner|items?|left|links?|lists?|main|panel|posts?|"
    r"right|section|slot|thread|title|top|unit|wrap|wrapper|[a-z]?\d+))*[_-]*(?:$|\s)", re.I)
MARKS = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: The rest of a tag: a ``>`` ends it except in a quoted value, and only a quote after ``=`` begins one.
REST = r"""(?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+(?:>|\Z)"""
#: Comments and declarations, elements with raw text, and tags. What isn't closed runs to the end, so no place is read twice.
TOKEN = re.compile(rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z\s]))[^>]*+(?:>|\Z)|"""
                   rf"""<(script|style|textarea|title)(?=[\s/>]){REST}.*?(?:</\1(?=[\s/>]){REST}|\Z)|"""
                   rf"""<(/?)([a-z][^\s/>]*+)({REST})""", re.I | re.S)
SPACE = re.compile(r"\s+")
#: A numeric character reference; eight digits are beyond the last character already.
NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    length: float  # linked characters count ``LINK_WEIGHT``
    rank: int  # 1 in an article element, less 1 for each element around it that stands beside the article
    article: int  # number of the outermost ``article`` around it, -1 in a ``main`` alone, else 0
    container: int  # number of the container around it


class Element(NamedTuple):
    name: str
    side: bool  # stands beside the article
    block: int  # place of the innermost open element that isn't inline, itself included
    article: int
    container: int


def _is_side(name: str, attributes: str, in_article: bool) -> bool:
    if name in SIDE or name == "header" and not in_article:
        return True
    marks = " ".join("".join(m) for m in MARKS.findall(attributes)) if "=" in attributes else ""
    return bool(marks) and name not in ARTICLE and name not in ("html", "body") and bool(SIDE_WORDS.search(marks))


class OpenElements:
    """The elements around a place in a page, outermost first."""

    def __init__(self) -> None:
        self.stack = [Element("", False, 0, 0, 0)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where the open elements of each name are
        self.sides = self.numbered = 0

    def is_side(self, name: str) -> bool:
        """Whether the innermost element of this name stands beside the article."""
        return bool(self.places[name]) and self.stack[self.places[name][-1]].side

    def open(self, name: str, side: bool) -> None:
        around = self.stack[-1]
        if name in CLOSED_BY_NEXT and self.stack[around.block].name == name:
            self._cut(around.block)
            around = self.stack[-1]
        self.numbered += 1
        article = self.numbered if name == "article" and around.article <= 0 else around.article or -(name == "main")
        self.places[name].append(len(self.stack))
        self.stack.append(Element(name, side, around.block if name in INLINE else len(self.stack), article,
                                  self.numbered if name in CONTAINERS else around.container))
        self.sides += side

    def close(self, name: str) -> None:
        """Closes the innermost element of this name and all in it. Only its own tag closes an article
        element, and an inline tag closes no block but ends what its element marks."""
        places = self.places[name]
        if not places or name not in ARTICLE and any(self.places[a] and self.places[a][-1] > places[-1] for a in ARTICLE):
            return
        at = places[-1]
        if name in INLINE and self.stack[-1].block > at:
            places.pop()
            self.sides -= self.stack[at].side
            self.stack[at] = self.stack[at]._replace(name="", side=False)
        else:
            self._cut(at)

    def _cut(self, at: int) -> None:
        while len(self.stack) > at:
            gone = self.stack.pop()
            self.sides -= gone.side
            if gone.name:
                self.places[gone.name].pop()


def lines_of(html: str) -> list[Line]:
    """The blocks of a page in order, character references decoded and white space made single spaces."""
    lines: list[Line] = []
    held: list[str] = []
    links = in_link = at = 0
    around = OpenElements()

    def end_block() -> None:
        nonlocal links
        if text := SPACE.sub(" ", unescape(NUMBER.sub(r"&#\1", "".join(held)))).strip():
            linked, inner = min(links, len(text)), around.stack[-1]
            # Outside an article element, a line made of links is a menu's.
            rank = (inner.article != 0) - around.sides - (2 * linked > len(text) and not inner.article)
            lines.append(Line(text, len(text) - (1 - LINK_WEIGHT) * linked, max(rank, LOWEST_RANK), inner.article, inner.container))
        held.clear()
        links = 0

    for found in TOKEN.finditer(html):
        held.append(html[at : found.start()])
        links += in_link * (found.start() - at)
        at = found.end()
        closing, name, attributes = found[2], (found[3] or "").lower(), found[4] or ""
        if not name:
            continue
        if name == "br":
            held.append(" ")
        elif name == "a":
            in_link = not closing
        inner = around.stack[-1]
        side = name not in VOID and (around.is_side(name) if closing else _is_side(name, attributes, inner.article != 0))
        if side or name not in INLINE:
            end_block()
        if closing:
            around.close(name)
        elif name not in VOID:
            around.open(name, side)
    held.append(html[at:])
    end_block()
    return lines


class Stretch(NamedTuple):
    lines: list[Line]
    length: float
    surge: float  # the largest sum of a window


def stretches(lines: list[Line], rank: int) -> list[Stretch]:
    """The runs of text from rise to dive, with lines below ``rank`` as gaps. What stands beside
    the text inside an article element is passed over and makes no gap."""
    lines = [x for x in lines if x.rank >= rank or not x.article]
    lengths = [x.length if x.rank >= rank else 0 for x in lines]
    sums = [sum(lengths[max(0, k) : k + WINDOW]) for k in range(1 - WINDOW, len(lines))]
    found = []
    for rising, windows in groupby(range(len(sums)), key=lambda k: sums[k] > 0):
        if rising:
            # Window k ends at line k, so the last windows of a stretch hold its last line.
            run = list(windows)
            kept = [k for k in run if k < len(lines) and lengths[k]]
            found.append(Stretch([lines[k] for k in kept], sum(lengths[k] for k in kept), max(sums[k] for k in run)))
    return found


def without_teasers(lines: list[Line]) -> list[Line]:
    """``lines`` without those of article elements that are far shorter than the longest one."""
    lengths: Counter[int] = Counter()
    for x in lines:
        if x.article > 0 and x.rank > 0:
            lengths[x.article] += x.length
    least = TEASER_SHARE * max(lengths.values(), default=0)
    return [x for x in lines if x.article <= 0 or lengths[x.article] >= least]


def _weight(rank: int) -> float:
    return ARTICLE_WEIGHT if rank > 0 else SIDE_WEIGHT**-rank


def main_text(html: str) -> str:
    """The article's blocks in page order, parted by an empty line; empty if the page has none.

    A page whose text stands in an article element may have a short one: its largest surge
    counts whatever its size.
    """
    lines = without_teasers(lines_of(html))
    by_rank = {rank: stretches(lines, rank) for rank in sorted({x.rank for x in lines}, reverse=True)}
    if not by_rank:
        return ""
    rank = max(by_rank, key=lambda r: _weight(r) * max(x.length for x in by_rank[r]))
    largest = max(x.surge for x in by_rank[rank])
    surge = min(SURGE, largest) if rank > 0 else SURGE if rank == 0 else SIDE_SURGE
    homes = {line.container for x in by_rank[rank] if x.surge >= surge for line in x.lines}
    return "\n\n".join(line.text for x in by_rank[rank] for line in x.lines if x.surge >= surge or line.container in homes)


def extract(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` without ``html_column`` and with the main text of each page. A null page has an empty text."""
    if text_column in pages.columns and text_column != html_column:
        raise ValueError(f"the table already has a column {text_column}")
    place = pages.columns.index(html_column)
    others = [k for k in range(len(pages.columns)) if k != place]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            made = pa.array([main_text(h or "") for h in batch.column(place).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in others), made], [*(batch.schema.names[k] for k in others), text_column])

    return pages.mapInArrow(run, T.StructType([*(pages.schema.fields[k] for k in others), T.StructField(text_column, T.StringType())]))
