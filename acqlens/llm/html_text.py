"""Extract the main text of web pages by the distribution of text over their lines.

Markup is stripped and every block element becomes a line.  Lines of menus,
adverts and other page furniture are left out, other lines weigh their text
length without links.  The weights are summed over a sliding window: text starts where
the sums surge above a threshold and ends where they dive to nothing.
Tags are hints: an article in which text surges is text from its first line to its last,
apart from lines that are only links, and what merely looks like furniture is text after all
if no other text surges on the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

#: Comments, and elements whose content is not text; one that is never closed runs to the end.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(?:(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|[!?][^>]*>)""")
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold page furniture; a header inside the article belongs to it.
FURNITURE = frozenset("nav header footer aside menu button select dialog head".split())
#: Whole names in a class, id or role by which any element looks like furniture, as a form does.
CUES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:["'](?:[^"'>]*\s)?|(?=[^"'\s]))(?:(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|"""
    r"""cookies?|consent|notice|alert|comments?|replies|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|"""
    r"""share|sharing|social|related|newsletter|subscribe|subscription|popup|modal|paywall|login|signup|search|"""
    r"""complementary|contentinfo)(?:[-_](?:\d+|area|bar|banner|block|box|container|content|form|links?|list|menu|section|widget|wrapper))*)(?=["'\s>]|\Z)""",
    re.I,
)
ASIDE_END = re.compile("</aside", re.I)
WINDOW, SURGE = 3, 80


class Line(NamedTuple):
    text: str
    weight: int
    #: Number of the article around the line, or 0.
    article: int
    #: Numbers of the elements around it that look like furniture.
    doubtful: tuple[int, ...]


def page_lines(html: str) -> Iterator[Line]:
    """Every line with text that is not certainly furniture."""
    html = HIDDEN.sub(" ", html) if "<" in html else html
    parts: list[str] = []
    linked = 0  # characters of the line that are links
    around: list[list] = []  # open furniture: name, how deep its tag is nested, number if doubtful or 0
    link, title, depth, articles, number = False, False, 0, 0, 0
    at = 0

    def line() -> Iterator[Line]:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text and all(n for _, _, n in around):
            yield Line(text, max(0, len(text) - linked), articles if depth else 0, tuple(n for _, _, n in around))
        parts.clear()
        linked = 0

    for m in TAG.finditer(html):
        parts.append(html[at : m.start()])
        linked += (link and not title) * len(parts[-1])
        at = m.end()
        name = (m[2] or "").lower()
        closing = bool(m[1])
        main = name in ("article", "main")
        if name == "br":
            parts.append(" ")
        certain = name in FURNITURE and not (name == "header" and depth)
        furniture = not closing and name not in VOID and name not in ("html", "body") and not main
        furniture = furniture and (certain or name == "form" or bool(m[3] and CUES.search(m[3])))
        same = next((e for e in reversed(around) if e[0] == name), None)
        if name in BLOCKS or furniture or same:
            yield from line()
        if name == "a":
            link = not closing
        elif name in HEADINGS:
            title = depth > 0 and not closing  # an article's title often links to the article
        if main:
            if not closing:
                # Furniture that was never closed ends here; an aside may have articles of its own.
                while around and around[-1][0] in FURNITURE and not (around[-1][0] == "aside" and ASIDE_END.search(html, at)):
                    around.pop()
            if all(n for _, _, n in around):
                articles += not closing and not depth
                depth = max(0, depth - 1) if closing else depth + 1
        elif furniture:
            number += 1
            around.append([name, 1, 0 if certain else number])
        elif same:
            same[1] += -1 if closing else 1
            if not same[1]:  # what is still open inside ends too
                del around[next(i for i, e in enumerate(around) if e is same) :]
    parts.append(html[at:])
    yield from line()


def _surges(lines: list[Line]) -> list[bool]:
    """Whether the weights of each line and those after it in its window reach a surge."""
    return [sum(n.weight for n in lines[i : i + WINDOW]) >= SURGE for i in range(len(lines))]


def main_text(html: str) -> str:
    """The lines between surge and dive points of a page, joined by line breaks."""
    every = list(page_lines(html))
    lines = [n for n in every if not n.doubtful]
    if not any(_surges(lines)) and not any(n.article for n in lines) and any(_surges(every)):
        # Nothing else is text: take the doubtful elements with most text, from the outside in, until it surges.
        sizes: Counter[int] = Counter()
        for n in every:
            sizes.update(dict.fromkeys(n.doubtful, n.weight))
        taken: set[int] = set()
        for element, _ in sorted(sizes.items(), key=lambda e: (-e[1], e[0])):
            taken.add(element)
            lines = [n for n in every if taken.issuperset(n.doubtful)]
            if any(_surges(lines)):
                break
    surges = _surges(lines)
    nothing = not any(surges)
    # Where nothing surges, a short article is all the text there is.
    articles = {n.article for n, surge in zip(lines, surges) if surge or nothing} - {0}
    kept, inside, article = [], False, 0
    # Furniture is not among the lines, so an advert does not end the text around it.
    for n, surge in zip(lines, surges):
        inside = n.weight > 0 and (surge or n.article in articles or (inside and n.article == article))
        article = n.article
        if inside:
            kept.append(n.text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html, ...).

    NULL and empty pages, and pages without main text, give an empty text.  Repeated rows are extracted alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, folder, "pages"))
