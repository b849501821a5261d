"""The main text of web pages.

The markup decides: text counts if it stands in the page's article and in no
part of it that serves another purpose. Elements end where HTML ends them, with
or without an end tag, and no name of a class makes a part of what holds the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.texts import bounded_batches
from homesift.sources.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is code, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg"}
#: Words in an element's class, id or role that say it isn't part of the article.
ASIDE_NAMES = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)(?<!\bwithout)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|masthead|footer|sidebar|complementary|widget|"
    r"notice|cookies?|consent|popup|modal|newsletter|subscribe|signup|login|share|social|related|comments?|replies|disqus|contentinfo|search)(?:$|[\s_-])", re.I)
HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)  # inside an article, a header has its title
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
          "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that a start tag closes if they are still open, and those that it doesn't look beyond.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "thead", "tbody"}}
CLOSE_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p",
           "pre", "search", "section", "summary", "table", "ul"}
LISTS = {"ul", "ol", "menu", "dl", "select", "table"}
CELLS = {"table", "td", "th", "caption"}
TABLE = CELLS | {"tr", "thead", "tbody", "tfoot"}


def _named_aside(name: str, attributes: str, in_article: bool) -> bool:
    return name not in ("html", "body", "article", "main") and any(
        ASIDE_NAMES.search(value) or not in_article and HEADER_NAMES.search(value)
        for value in (v.strip("\"'") for v in _NAMES.findall(attributes)))


def _tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Each tag's name, whether it closes, its attributes and the text after it; first the text before all tags."""
    at, name, closing, attributes = 0, "", False, ""
    while True:
        if name in RAW and not closing:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
        tag = _TAG.search(page, at)
        yield name, closing, attributes, page[at:tag.start() if tag else len(page)]
        if not tag:
            return
        at, name, closing, attributes = tag.end(), (tag[2] or "").lower(), bool(tag[1]), tag[3] or ""


class _Element:
    __slots__ = ("article", "by_name", "by_tag", "end", "name", "start", "up")

    def __init__(self, name: str, start: int, up: _Element | None):
        self.name, self.start, self.end, self.up = name, start, None, up
        self.article = name in ("article", "main") or up is not None and up.article
        self.by_tag = self.by_name = False

    def above(self) -> Iterator[_Element]:
        at = self.up
        while at:
            yield at
            at = at.up


def _closed(top: _Element | None, name: str, closing: bool) -> _Element | None:
    """The outermost open element that a tag closes."""
    found, at = None, top
    while at:
        if closing:
            if at.name == name:
                return at
            if name in INLINE and at.name not in INLINE or name not in TABLE and at.name in CELLS:
                return None
        elif at.name == "p" and name in CLOSE_P or at.name in CLOSED_BY.get(name, ()):
            found = at
        elif at.name in LISTS or name not in CLOSED_BY and at.name not in INLINE:
            return found
        at = at.up
    return found


def _skipped(tags: list[tuple[str, bool, str, str]]) -> tuple[dict[int, int], list[bool]]:
    """Where parts that aren't the article start and end, and whether each tag's text stands in an article."""
    top, asides, articles, inside, sizes, opened = None, [], [], [], [0], Counter()
    for k, (name, closing, attributes, text) in enumerate(tags):
        if name and (not closing or opened[name]) and (last := _closed(top, name, closing)):
            while top is not last.up:
                top.end = k
                opened[top.name] -= 1
                top = top.up
        if name and not closing and name not in VOID:
            within = top is not None and top.article
            top = _Element(name, k, top)
            opened[name] += 1
            top.by_tag = name in ASIDE or name == "header" and not within
            top.by_name = not top.by_tag and bool(attributes) and _named_aside(name, attributes, within)
            if top.by_tag or top.by_name:
                asides.append(top)
            if name in ("article", "main"):
                articles.append(top)
        inside.append(top is not None and top.article)
        sizes.append(sizes[-1] + len(text.strip()))
    size = lambda e: sizes[e.end or len(tags)] - sizes[e.start]
    holders = set()
    if asides and articles:
        # The article is the longest of those in the fewest other parts. Nothing that holds it, or most of its text, is left out.
        within = lambda e: sum(up.by_tag or up.by_name for up in e.above())
        article = min(articles, key=lambda e: (within(e), e.name == "main", -size(e)))
        holders = set(article.above()) | {
            e for e in asides if e.by_name and e.start > article.start and e.start < (article.end or len(tags)) and 2 * size(e) > size(article)}
    return {e.start: e.end or len(tags) for e in asides if e not in holders}, inside


def blocks(page: str) -> Iterator[tuple[bool, str]]:
    """Each block's text in page order, and whether it stands in an article; other parts are left out."""
    tags = list(_tags(page))
    skipped, inside = _skipped(tags)
    k, text, marked = 0, [], False
    while k < len(tags):
        name = tags[k][0]
        if k in skipped or name and name not in INLINE:
            yield marked, "".join(text)
            text = []
        if k in skipped:
            k = skipped[k]
            continue
        text.append(tags[k][3])
        marked = inside[k]
        k += 1
    yield marked, "".join(text)


def main_text(page: str) -> str:
    """The article's text: references decoded, white space made single, blocks joined by a space.

    A page without an article gives all text that isn't in another part.
    """
    found = [(inside, " ".join(html.unescape(text).split())) for inside, text in blocks(page)]
    marked = any(inside for inside, _ in found)
    return " ".join(text for inside, text in found if text and inside >= marked)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are
    ignored. A null or empty page has an empty text. Repeated rows each get a
    result, ids and urls may be null, and an empty table gives no rows.
    """
    bounded_batches(pages.sparkSession)

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["page_id", "url"]].assign(text=[main_text(page) for page in rows["html"]])

    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .mapInPandas(extracted, "page_id long, url string, text string")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
