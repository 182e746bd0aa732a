"""The main text of web pages, by the distribution of text over lines.

Markup gives way to lines, one for each block of the page. Parts that are never
the article leave an empty line for each of their blocks and links, but only one
if the text of the element around them goes on. Over a sliding window of lines, text lengths are summed: where the sum surges from nothing the text begins, where it dives back
it ends. Of several such stretches the one with most text is the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Lines in a window; as many empty ones end a stretch of text.
WINDOW = 3

#: Elements that don't end a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content, which no end tag follows.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of an article.
ASIDE = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object select svg template textarea".split())
ARTICLE = frozenset(["article", "main"])
#: Elements that hold blocks together, and those that set parts of a page apart when they lie in none of them.
CONTAINERS = frozenset(["div", "section"])
BORDERS = frozenset("footer header menu nav".split())
#: Words in an element's class, id or role that mark such content too.
MARKED = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"[^"]*|'[^']*|)(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"""
    r"""comments?|replies|disqus|sidebar|side-bar|widget|related|recommended|share|social|menu|nav\w*|breadcrumbs?|pagination|footer|masthead|site-header|complementary|contentinfo)(?![a-z])""",
    re.IGNORECASE,
)
#: A tag that another one cuts off ends there. Nothing is tried twice, so time grows with the page's length.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)|"""
    r"""<(/?)([a-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|(?=<))""",
    re.IGNORECASE | re.DOTALL,
)


def page_lines(page: str) -> list[str]:
    """The page's blocks as lines of text, with empty lines where something else stood."""
    lines, parts = [], []
    within = skipped = None  # the article's element, and one that is left out, with how deep it is nested
    depth = article_depth = 0
    around, opened, bare = [0], 0, False  # the open containers, how many there were, and whether text stands in the last one without a block of its own
    written, homes = 0, set()  # where the last text ends, and the containers that it is a block of
    gap = None  # the container of all that was left out since, -1 for a border

    def end_line(empty: int = 0) -> None:
        nonlocal written, homes, gap
        if text := " ".join(html.unescape("".join(parts)).split()):
            here = set(around[-2:] if bare else around[-1:])
            if gap in homes & here:
                lines[written:] = [""]
            lines.append(text)
            written, homes, gap = len(lines), here, None
        parts.clear()
        lines.extend([""] * empty)

    at = 0
    for token in TOKEN.finditer(page):
        if skipped is None:
            parts.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closes = bool(token[2])
        if skipped is not None and not (name in ARTICLE and not closes and within is None):
            if name == skipped:
                depth += -1 if closes else 1
            if not depth:
                skipped = None
            elif within is None and not closes and (name == "a" or name not in INLINE):
                lines.append("")
            continue
        skipped = None
        if name in ARTICLE:
            if within is None and not closes:
                end_line(WINDOW)
                within, article_depth, gap = name, 1, -1
            elif within == name:
                article_depth += -1 if closes else 1
                end_line(0 if article_depth else WINDOW)
                within, gap = (within, gap) if article_depth else (None, -1)
            else:
                end_line()
            continue
        if not closes and name not in EMPTY and (name in ASIDE or (name == "header" and within is None) or (name != "body" and MARKED.search(token[4]))):
            # inside an article, what is left out doesn't end it; elsewhere, only what has as many blocks or links as a window has lines, and no text of its container after it
            end_line(0 if within else 1)
            skipped, depth = name, 1
            if within is None:
                parent = -1 if name in BORDERS and len(around) == 1 else around[-1]
                gap = parent if gap in (None, parent) else -1
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end_line()
            bare = name in CONTAINERS and not closes
            if bare:
                opened += 1
                around.append(opened)
            elif name in CONTAINERS and len(around) > 1:
                around.pop()
    if skipped is None:
        parts.append(page[at:])
    end_line()
    return lines


def densest_stretch(lines: list[str], window: int = WINDOW) -> list[str]:
    """The lines between a surge and the next dive of text that have most of it."""
    sizes = np.array([0, *map(len, lines)] + [0] * window)
    sums = np.convolve(sizes, np.ones(window, int))[: len(sizes)]  # of each line and those before it
    there = sums > 0
    surges = np.flatnonzero(there[1:] & ~there[:-1]) + 1
    if not len(surges):
        return []
    dives = np.flatnonzero(~there[1:] & there[:-1]) + 1
    totals = np.add.reduceat(sizes, surges)
    best = int(totals.argmax())
    return [x for x in lines[surges[best] - 1 : dives[best] - 1] if x]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages(html, ...)`` with ``text``, the article's blocks joined by line breaks, in place of ``html``.

    White space inside a block becomes one space. A null or empty page, and one
    without an article, gives an empty text. Of equal stretches the first
    counts. A column ``text`` is replaced, others stay.
    """
    pages = pages.drop("text")
    others = [x for x in pages.columns if x != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(densest_stretch(page_lines(page.as_py() or ""))) for page in batch["html"]]
            yield batch.select(others).append_column("text", pa.array(texts, pa.string()))

    return pages.mapInArrow(extract, StructType([*(pages.schema[x] for x in others), StructField("text", StringType())]))
