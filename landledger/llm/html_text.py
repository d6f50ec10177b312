"""Main text of web pages, found by composite text density.

Every element of a page has a density: its characters per tag, lowered the more of
them are links. The element whose children's densities sum to the most holds the
article. The lowest density on the way from there up to the body is the bar that text
elsewhere on the page must reach to belong to the article as well.

Density alone can't tell a long advert from a short article, so elements that say
what they are (by tag, role, or a word in their class or id) are settled first.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rb rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose text is never part of an article.
ASIDE_TAGS = set("""aside button canvas datalist dialog embed footer form head iframe input menu nav noscript object
option script select style svg template textarea title""".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words in a class or id that mark adverts, menus, notices, sidebars and reader comments.
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus menu modal nav navbar navigation newsletter notice notices pager pagination popup promo
related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
ASIDE_NAMES = {"header", "site-header", "page-header", "masthead", "footer", "site-footer", "page-footer", "colophon"}
COMMENT_WORDS = {"comment", "comments", "disqus"}
#: Classes and ids of the element that holds an article.
ARTICLE_NAMES = {"article", "article-body", "article-content", "content", "entry-content", "main", "main-content", "post-content"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What a start tag ends, if it is open: up to the nearest element of the second set.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
_IN_HEAD = set("base head link meta noscript script style template title".split())
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|\d+")


class _Page(HTMLParser):
    """The elements of a page in order, each with its parent's number, and the texts between the tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.aside, self.article, self.inside = ["html"], [-1], [False], [False], [False]
        self.texts: list[tuple[int, str | None]] = []  # (element, text); None stands where a block begins or ends
        self.open, self.counts = [0], Counter()
        tail = html.rfind(">") + 1
        cut = re.compile("<[a-zA-Z/!?]").search(html, tail)  # a tag that the page's end cuts off
        self.feed(html[:cut.start()] if cut else html)
        self.close()

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end  # an open comment hides the rest of the page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end({"head"}, set())
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end({"p"}, {"button", "table", "td", "th", "caption"})
        if tag in _ENDS:
            self._end(*_ENDS[tag])
        number, above = len(self.tags), self.open[-1]
        article, aside = self._kind(tag, dict(attrs), self.inside[above])
        for values, value in ((self.tags, tag), (self.parents, above), (self.article, article), (self.aside, aside),
                              (self.inside, article or self.inside[above])):
            values.append(value)
        if tag not in INLINE:
            self.texts.append((number, None))
        elif tag == "br":
            self.texts.append((number, " "))
        if tag not in VOID:
            self.open.append(number)
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end({tag}, set() if tag not in INLINE else {"td", "th", "table"})

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Closes the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        if not any(self.counts[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in tags:
                ended = [self.tags[x] for x in self.open[at:]]
                if not INLINE.issuperset(ended):
                    self.texts.append((self.parents[self.open[at]], None))
                self.counts.subtract(ended)
                del self.open[at:]
                return
            if tag in within:
                return

    def _kind(self, tag: str, attrs: dict[str, str | None], inside: bool) -> tuple[bool, bool]:
        """Whether the element holds an article, and whether it says it is none."""
        if not attrs:
            return tag in ("article", "main"), tag in ASIDE_TAGS or (tag == "header" and not inside)
        role = (attrs.get("role") or "").lower()
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
        words = {w.lower() for name in names for w in _WORD.findall(name)}
        names = {name.lower().replace("_", "-") for name in names}
        comment = bool(words & COMMENT_WORDS)
        article = not comment and (tag in ("article", "main") or role in ("article", "main") or bool(names & ARTICLE_NAMES))
        if tag in HEADINGS or (article and tag not in ASIDE_TAGS):
            return article, comment
        return article, (tag in ASIDE_TAGS or role in ASIDE_ROLES or (tag == "header" and not inside)
                         or bool(words & ASIDE_WORDS) or bool(names & ASIDE_NAMES))


def _without_asides(page: _Page) -> list[bool]:
    """Which elements can be part of the article.

    A form or a box that holds the page's article or top heading is its frame, whatever it is called.
    """
    count = len(page.tags)
    frame, kept = [False] * count, [True] * count
    for k in range(count - 1, 0, -1):
        frame[k] = (frame[k] or page.article[k]) and (page.tags[k] == "form" or page.tags[k] not in ASIDE_TAGS | {"header"})
        if frame[k] or (page.tags[k] == "h1" and not page.aside[k]):
            frame[page.parents[k]] = True
    for k in range(1, count):
        kept[k] = kept[page.parents[k]] and (frame[k] or not page.aside[k])
    return kept


def _densities(page: _Page, kept: list[bool]) -> list[float]:
    """Composite text density of every element; 0 for those left out."""
    count = len(page.tags)
    chars, linked, tags, links = ([0] * count for _ in range(4))
    link = [False] * count
    for k in range(1, count):
        link[k] = page.tags[k] == "a" or link[page.parents[k]]
    for k, text in page.texts:
        if text and kept[k]:
            size = len("".join(text.split()))
            chars[k] += size
            linked[k] += size * link[k]
    for k in range(count - 1, 0, -1):
        if kept[k]:
            above = page.parents[k]
            chars[above] += chars[k]
            linked[above] += linked[k]
            tags[above] += tags[k] + 1
            links[above] += links[k] + link[k]
    share = linked[0] / max(1, chars[0])
    result = [0.0] * count
    for k in range(count):
        if chars[k]:
            c, lc, t, lt = chars[k], max(1, linked[k]), max(1, tags[k]), max(1, links[k] + link[k])
            base = log(log(c / max(1, c - linked[k]) * lc + share * c + e))
            result[k] = c / t * max(1e-9, log(max(1.0, c / lc * t / lt))) / base
    return result


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line; empty if there is none.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. White space inside a block becomes one space.
    """
    page = _Page(html or "")
    kept = _without_asides(page)
    density = _densities(page, kept)
    count = len(page.tags)
    sums, parent = [0.0] * count, [False] * count
    for k in range(count - 1, 0, -1):
        sums[k] = sums[k] if parent[k] else density[k]
        sums[page.parents[k]] += density[k]
        parent[page.parents[k]] |= density[k] > 0
    # The outermost article around each element; the page itself where there is none.
    holder = [0] * count
    for k in range(1, count):
        holder[k] = holder[page.parents[k]] or (k if page.article[k] and kept[k] else 0)
    named = any(holder[k] and density[k] for k in range(count))
    best = max((k for k in range(count) if density[k] and (holder[k] or not named)), key=lambda k: sums[k], default=None)
    if best is None:
        return ""
    bar, above = density[best], best
    while above > 0:
        above = page.parents[above]
        bar = min(bar, density[above])
    chosen = [False] * count
    for k in range(count):
        inherited = k > 0 and chosen[page.parents[k]]
        dense = not named and k > 0 and (density[k] >= bar or page.tags[k] == "h1")
        chosen[k] = kept[k] and (inherited or k == best or (named and k == holder[best]) or dense)
    blocks: list[list[str]] = [[]]
    for k, text in page.texts:
        if text is None:
            blocks.append([])
        elif chosen[k]:
            blocks[-1].append(text)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def main_text_of(html: Column) -> Column:
    """``main_text`` of a column of pages; never null."""
    def run(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return F.arrow_udf(run, "string")(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page. Pages without html or without an article have an empty text."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return (pages.select("page_id", "url", main_text_of(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
