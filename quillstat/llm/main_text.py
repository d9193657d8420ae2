"""Extract the main text of web pages from their line-block distribution.

Markup is stripped and every block-level element becomes a line.  Lines outside
the article where a page marks one, and lines made of links where it doesn't, have
a length of zero; menus, advertisements, forms and the like leave no line at all.
The lengths are summed over a sliding window of ``WINDOW`` lines.  Text runs from
where the sum leaves zero to where it dives back, if the sum surges in between,
and all text between those points is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.session import ship_package
from quillstat.sources.tables import read_table

WINDOW = 3
#: Characters in a window that make a surge; on pages with less text, their largest sum does.
SURGE = 40

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)

#: Elements that stay inside a line.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label
mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold the main text.
ASIDE = frozenset("nav footer aside form button menu dialog head title".split())
#: Class names, ids and roles of such elements, alone or with a place before and a shape after them.
_ASIDE_NAME = re.compile(r"""(?:(?:site|page|main|top|bottom|global|post|article)[-_])?
(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|complementary|contentinfo|consent|cookies?|footer
|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|popup|promo
|promoted|related|replies|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|subscription
|toolbar|widgets?)
(?:[-_](?:area|bar|block|box|buttons?|container|form|links|list|notice|banner|posts|section|slot|unit|wrapper))?""",
                         re.X)
#: Reader comments go however much of a page they fill.
_COMMENT_NAME = re.compile(r"(?:post[-_])?(?:comments?|disqus)(?:[-_](?:area|list|section|thread|wrapper))?")
ARTICLE = frozenset(["article", "main"])
_VOID = frozenset("br img wbr hr input meta link".split())


def _named_aside(attributes: str) -> str:
    """Whether an element is an aside by its names: "yes", "perhaps" (unless it holds the text) or ""."""
    names = [n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()]
    if _HIDDEN.search(attributes) or any(map(_COMMENT_NAME.fullmatch, names)):
        return "yes"
    return "perhaps" if any(map(_ASIDE_NAME.fullmatch, names)) else ""


class _Aside:
    """An open element that may be an aside, and the text in it."""

    def __init__(self, tag: str):
        self.tag, self.depth, self.size, self.holds_article = tag, 1, 0, False


def page_lines(html: str) -> list[tuple[str, int]]:
    """Lines of a page with their lengths for the distribution."""
    lines: list[tuple[str, bool, bool, tuple[_Aside, ...]]] = []
    parts: list[str] = []
    asides: list[_Aside] = []
    linked = in_link = article = at = 0
    skipped, depth = "", 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, 2 * linked > len(text), article > 0, tuple(asides)))
            for aside in asides:
                aside.size += len(text)
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if not skipped and m.start() > at:
            parts.append(html[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(m[2]), m[4]
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 0 if attributes.endswith("/") else 1
            if depth == 0 or (tag in ARTICLE and not closing and skipped in ASIDE and not article):
                skipped, depth = "", 0
            if skipped or closing:
                continue
        if tag not in INLINE:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if asides and tag == asides[-1].tag and not attributes.endswith("/"):
            asides[-1].depth += -1 if closing else 1
            if asides[-1].depth == 0:
                end_line()
                asides.pop()
        if not closing and tag not in _VOID and tag not in ("html", "body"):
            named = _named_aside(attributes) if attributes else ""
            if tag in ASIDE or (tag == "header" and not article) or named == "yes":
                end_line()
                skipped, depth, in_link = tag, 1, 0
                continue
            if named:
                end_line()
                asides.append(_Aside(tag))
        if tag in ARTICLE:
            if not closing and not article:
                for aside in asides:
                    aside.holds_article = True
            article = max(0, article + (-1 if closing else 1))
        elif tag == "a":
            in_link = 0 if closing else 1
    if not skipped:
        parts.append(html[at:])
        end_line()
    marked = any(inside for _, _, inside, _ in lines)
    total = sum(len(text) for text, *_ in lines)
    # An element that holds the article, or most of the page's text, is no aside whatever it is called.
    return [(text, len(text) if (inside if marked else not link) else 0) for text, link, inside, within in lines
            if all(aside.holds_article or 2 * aside.size > total for aside in within)]


def text_between_surges(lines: list[tuple[str, int]]) -> list[str]:
    """Lines from where the windowed length leaves zero to where it dives back, if it surges in between."""
    lengths = np.array([size for _, size in lines], dtype=np.int64)
    text = np.flatnonzero(lengths)
    if not len(text):
        return []
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))
    surge = min(SURGE, sums.max())
    kept: list[str] = []
    # A window without text lies between two lines that are more than its width apart.
    for stretch in np.split(text, np.flatnonzero(np.diff(text) > WINDOW) + 1):
        first, last = stretch[0], stretch[-1]
        if sums[first:last + WINDOW].max() >= surge:
            kept += [line for line, _ in lines[first:last + 1]]
    return kept


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks separated by an empty line."""
    return "\n\n".join(text_between_surges(page_lines(html or "")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Pages that are null, empty or without article text get an empty
    text; repeated rows are extracted each on their own; an empty table gives
    an empty result.  Character references are decoded, white space inside a
    block becomes one blank, and nothing of the article is cut.
    """
    ship_package(pages.sparkSession)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in the ``pages`` table."""
    return extract_main_text(read_table(spark, folder, "pages"))
