"""Main text of web pages, without the parts a site repeats on its pages.

Pages are reduced to the article: its region if the page marks one, without
the elements whose tag, role or class says that they are navigation, notices,
adverts, forms, comments and the like. The elements around what is left are
hashed as subtrees and counted per host in Spark. Subtrees found on several
different pages of a host belong to the site's template and are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.url_rules import host_of
from ledgerflow.sources.tables import read_table, stored

LEAST_PAGES = 5  # a subtree on so many different pages of a host is template
PARTS = ("page_id string, url string, host string, page long, blocks array<string>, subtree array<long>, "
         "first array<int>, stop array<int>")

CONTAINERS = set("div section aside nav header footer form ul ol dl table figure details dialog".split())
BLOCKS = CONTAINERS | set("address article blockquote body caption center dd dt fieldset figcaption h1 h2 h3 h4 h5 h6 "
                          "hr html legend li main menu option p pre summary tbody td tfoot th thead tr".split())
DROPPED = set("nav aside footer head noscript template button select textarea input iframe object canvas svg "
              "audio video map dialog menu title script style".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark page furniture; those of the second set only outside the article.
# Ids of headings, and all ids inside the article, are often made from titles and mark nothing.
FURNITURE = set("ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner "
                "cookie cookies consent gdpr notice notification alert newsletter subscribe subscription signup paywall "
                "sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar comment comments "
                "disqus reply replies respond share sharing social related recommended popup modal overlay widget "
                "complementary contentinfo search".split())
OUTSIDE = set("header masthead footer bottom topbar".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)"
                    r"|<(script|style)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>.*?(?:</\1\s*[^>]*>|$)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|$)", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ROLES = re.compile(_NAMES.pattern.replace("|id|", "|"), re.I)
_TITLES = re.compile("h[1-6]")
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""",
                     re.I)


class Element:
    """One element: its place in the source, its text and elements in order."""

    __slots__ = ("tag", "attributes", "start", "stop", "inside")

    def __init__(self, tag: str, attributes: str = "", start: int = 0):
        self.tag, self.attributes, self.start, self.stop = tag, attributes, start, 0
        self.inside: list[Element | str] = []


def parse(html: str) -> Element:
    """The element tree of a page. Unclosed paragraphs, items and cells end where the next one starts;
    end tags without a start are passed over; what is open at the end is closed there."""
    root = Element("html")
    path, at = [root], 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            path[-1].inside.append(html[at: token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if token[2]:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag == tag:
                    for closed in path[depth:]:
                        closed.stop = at
                    del path[depth:]
                    break
                if path[depth].tag in CONTAINERS or path[depth].tag in ("article", "main", "td", "th"):
                    if tag not in BLOCKS:
                        break  # an inline end tag does not close the block around it
            continue
        if tag in BLOCKS:
            # A paragraph ends at the next block; items and cells at the next of their kind.
            ends = {"p"} | ({tag} if tag in ("li", "dd", "dt", "tr", "td", "th", "option") else set())
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag in ends:
                    for closed in path[depth:]:
                        closed.stop = token.start()
                    del path[depth:]
                    break
                if path[depth].tag in BLOCKS - {"li", "dd", "dt", "td", "th", "p"}:
                    break
        element = Element(tag, token[4] or "", token.start())
        path[-1].inside.append(element)
        if tag in VOID or (token[4] or "").endswith("/") and tag not in BLOCKS:
            element.stop = at
        else:
            path.append(element)
    if at < len(html):
        path[-1].inside.append(html[at:])
    for left in path:
        left.stop = len(html)
    return root


def subtree_hash(html: str, element: Element) -> int:
    """Hash of an element's source, white space aside, as a signed number."""
    from xxhash import xxh64_intdigest

    source = " ".join(html[element.start: element.stop].split())
    return int(np.uint64(xxh64_intdigest(source.encode("utf-8", "surrogatepass"))).astype(np.int64))


def _furniture(element: Element, in_article: bool) -> bool:
    if element.tag in DROPPED or element.tag == "header" and not in_article:
        return True
    if not element.attributes or element.tag in ("html", "body", "article", "main") and not in_article:
        return False
    names_of = _ROLES if in_article or _TITLES.fullmatch(element.tag) else _NAMES
    words = {w for names in names_of.findall(element.attributes) for w in re.split(r"[^a-z]+", names.lower())}
    return bool(words & FURNITURE or not in_article and words & OUTSIDE or _HIDDEN.search(element.attributes))


def _layout(root: Element) -> tuple[bool, set[Element]]:
    """Whether the page's marked regions (article, main) hold most of its text, and the forms that do.

    Other forms are furniture. Regions with less, such as teasers, are not the article.
    """
    found: list[tuple[Element, int]] = []  # with the place of the element around it
    waiting = [(root, 0, False)]
    while waiting:
        element, around, inside = waiting.pop()
        if not _furniture(element, inside):
            waiting += [(e, len(found), inside or element.tag in ("article", "main"))
                        for e in element.inside if isinstance(e, Element)]
            found.append((element, around))
    own = [sum(len(text.strip()) for text in element.inside if isinstance(text, str)) for element, _ in found]
    sizes = own.copy()
    for at in range(len(found) - 1, 0, -1):
        sizes[found[at][1]] += sizes[at]
    forms = {element for (element, _), size in zip(found, sizes) if element.tag == "form" and 2 * size > sizes[0]}
    sizes, marked = own, [0] * len(found)
    for at in range(len(found) - 1, -1, -1):
        element, around = found[at]
        if element.tag in ("article", "main"):
            marked[at] = sizes[at]
        if at and (element.tag != "form" or element in forms):
            sizes[around] += sizes[at]
            marked[around] += marked[at]
    return 0 < sizes[0] <= 2 * marked[0], forms


def read_blocks(html: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The article's blocks in page order, and the subtrees that may be template.

    A subtree is its hash, the number of its first block and that of the first block after it.
    """
    blocks: list[str] = []
    subtrees: list[tuple[int, int, int]] = []
    if not html:
        return blocks, subtrees
    root = parse(html)
    has_article, forms = _layout(root)
    held: list[str] = []

    def end_block() -> None:
        if line := " ".join(unescape("".join(held)).split()):
            blocks.append(line)
        held.clear()

    # Elements are entered and left in page order; an element with the number of its first block is left.
    waiting: list[tuple[Element | str | tuple[Element, int], bool]] = [(root, False)]
    while waiting:
        item, inside = waiting.pop()
        if isinstance(item, tuple):
            end_block()
            element, first = item
            if element.tag in CONTAINERS and len(blocks) > first:
                subtrees.append((subtree_hash(html, element), first, len(blocks)))
        elif isinstance(item, str):
            if inside or not has_article:
                held.append(item)
        elif item.tag == "br":
            held.append(" ")
        elif not _furniture(item, inside) and (item.tag != "form" or item in forms):
            now = inside or item.tag in ("article", "main")
            if item.tag in BLOCKS:
                end_block()
                waiting.append(((item, len(blocks)), inside))
            waiting += [(e, now) for e in reversed(item.inside)]
        elif item.tag in BLOCKS:
            end_block()
    end_block()
    return blocks, subtrees


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if there is none."""
    return "\n".join(read_blocks(html)[0])


def template_parts(rows: DataFrame, least: int = LEAST_PAGES) -> DataFrame:
    """``_row, template``: the block ranges of each row that its host repeats on ``least`` different pages.

    ``rows`` are ``PARTS`` and ``_row``. Pages with the same source count once.
    """
    held = rows.select("_row", "host", "page", F.inline(F.arrays_zip("subtree", "first", "stop")))
    repeated = held.select("host", "subtree", "page").distinct().groupBy("host", "subtree") \
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return held.join(repeated, ["host", "subtree"], "left_semi") \
        .groupBy("_row").agg(F.collect_list(F.struct("first", "stop")).alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Null pages and pages without an article have an empty text. Pages
    without a host are compared with each other. A page that would lose all
    its text as template keeps it.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, url, host, html in batch.itertuples(index=False):
                page = Element("html")
                page.stop = len(html or "")
                blocks, subtrees = read_blocks(html)
                rows.append((page_id, url, host, subtree_hash(html or "", page), blocks,
                             *([found[k] for found in subtrees] for k in range(3))))
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in PARTS.split(", ")])

    # Ids travel as text: a column of numbers with nulls would lose digits in pandas.
    rows = stored(pages.select(F.col("page_id").cast("string"), "url", host_of().alias("host"), "html")
                  .mapInPandas(read, PARTS).withColumn("_row", F.monotonically_increasing_id()), "page-blocks")
    own = F.filter("blocks", lambda _, at: ~F.exists("template", lambda t: (t["first"] <= at) & (at < t["stop"])))
    kept = F.when(F.col("template").isNull() | (F.size(own) == 0), F.col("blocks")).otherwise(own)
    # Stored, the template parts have a known size: few are broadcast, and the texts then stay where they are.
    return rows.join(stored(template_parts(rows), "templates"), "_row", "left") \
        .select(F.col("page_id").cast(pages.schema["page_id"].dataType), "url", F.array_join(kept, "\n").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
