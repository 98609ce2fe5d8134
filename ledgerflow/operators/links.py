"""Fetched pages and their links: extraction, listing crawls, inventories.

Pages are ``(url, fetched_at, status, html)`` rows. Link extraction parses
each page once inside ``mapInPandas`` (the standard library HTML tokenizer,
with browser rules for anchors); everything after that is joins and
aggregations over link rows. A crawl is a join of a frontier of folder URLs
with the link table, repeated per level, so a level fans out over all
executors at once instead of walking one listing at a time.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from html.entities import html5 as html5_entities
from html.parser import HTMLParser, attrfind_tolerant
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import contains_any, ends_with_any_ci, resolve_url, ustrip
from ledgerflow.sources.tables import materialize

LINK_SCHEMA = "url string, fetched_at timestamp, pos int, href string, text string"
LINKS_AT_ONCE = 10_000

# Table cells and other elements that hold anchors of their own, the ends of
# table parts that end a cell, and elements whose tags are text.
_CELLS = {"td", "th", "caption"}
_HOLDERS = {"table", "object", "applet", "marquee", "template"}
_ROWS = {"tr", "tbody", "thead", "tfoot"}
_PLAIN_TEXT = {"textarea", "title", "iframe", "xmp", "noembed", "noframes"}

# Blocks, whose start ends an open paragraph, and headings among them.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "li", "listing", "main", "menu", "nav",
    "ol", "p", "pre", "search", "section", "summary", "ul"}
_ITEMS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}

# Elements without an end, and those that say nothing about where text stands.
_VOID = {"area", "br", "embed", "hr", "img", "input", "wbr"}
_OUTSIDE = {"base", "body", "head", "html", "link", "meta", "param", "script", "source", "style", "track"}


# A character reference as the HTML tokenizer sees it.
_TAG_NAME = re.compile(r"<[a-zA-Z][^\t\n\r\f />\x00]*")
_CHARREF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)")


def unescape_attribute(value: str) -> str:
    """Decode character references in an attribute value by the HTML rules
    for attributes: a named reference without ``;`` that is followed by
    ``=`` or a letter or digit stays as written (so ``?a=1&reg=2`` keeps
    ``&reg``); everything else decodes as in text."""

    def repl(m):
        ref = m.group(1)
        if ref.startswith("#") or (ref.endswith(";") and ref in html5_entities):
            return html.unescape(m.group(0))
        for cut in range(len(ref.rstrip(";")), 0, -1):
            name = ref[:cut]
            if name in html5_entities:
                after = ref[cut:cut + 1] or value[m.end():m.end() + 1]
                if after == "=" or after.isalnum():
                    return m.group(0)
                return html5_entities[name] + ref[cut:]
        return m.group(0)

    return _CHARREF.sub(repl, value)


def _raw_href(starttag: str) -> str | None:
    """The raw (still escaped) value of the first ``href`` attribute of a start tag."""
    name_end = _TAG_NAME.match(starttag)
    for m in attrfind_tolerant.finditer(starttag, name_end.end() if name_end else len(starttag)):
        name, rest, value = m.group(1, 2, 3)
        if name is None or name.lower() != "href":
            continue
        if not rest:
            return ""
        if value[:1] == value[-1:] and value[:1] in ("'", '"') and len(value) >= 2:
            value = value[1:-1]
        return value
    return None


class _Scope:
    """The open elements of the page or of one holder or cell in it."""

    def __init__(self, name: str):
        self.name = name
        # Each with its tag, its text parts if it is an anchor, and how many
        # links and parts of the open anchor there were before it.
        self.open: list[tuple[str, list[str] | None, int, int]] = []
        # Link target (None without href) and text parts of the anchor that
        # no </a> has ended yet, even if a block that held it has ended.
        self.anchor: tuple[str | None, list[str]] | None = None

    def last(self, tags: set[str], stop: set[str] | frozenset[str] = frozenset()) -> int | None:
        """Place of the innermost open element among ``tags``, not looking beyond one among ``stop``."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                return i
            if self.open[i][0] in stop:
                return None
        return None

    def close(self, tags: set[str], stop: set[str] | frozenset[str] = frozenset()) -> None:
        at = self.last(tags, stop)
        if at is not None:
            del self.open[at:]


class _AnchorParser(HTMLParser):
    """Collects ``(href, text)`` for every ``<a>`` with an ``href``, in order.

    Follows browsers where it matters for links: tag and attribute names are
    case-insensitive, character references are decoded in text and values,
    the first of repeated attributes wins, a new ``<a>`` closes an open one.
    An anchor that is still open when its block ends goes on as a further
    anchor in what follows, and one that ends inside blocks it has opened is
    continued by an anchor in each of them. A table cell is a scope of its
    own: its end closes the anchor opened in it, and an anchor around the
    table stays open. Tags in a ``<textarea>`` and its like are text.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str, list[str]]] = []
        self.scopes = [_Scope("page")]
        self.plain: str | None = None  # the open element whose tags are text

    def _end_cell(self) -> None:
        if self.scopes[-1].name == "cell":
            self.scopes.pop()

    def _push(self, tag: str, parts: list[str] | None = None) -> None:
        scope = self.scopes[-1]
        scope.open.append((tag, parts, len(self.links), len(scope.anchor[1]) if scope.anchor else 0))

    def _open_anchor(self, href: str | None) -> None:
        parts: list[str] = []
        self.scopes[-1].anchor = href, parts
        self._push("a", parts)
        if href is not None:
            self.links.append((href, parts))

    def _resume_anchor(self) -> None:
        """Text and inline elements after the end of a block are in the anchor that it left open."""
        scope = self.scopes[-1]
        if scope.anchor and scope.last({"a"}) is None:
            self._open_anchor(scope.anchor[0])

    def _end_anchor(self) -> None:
        scope = self.scopes[-1]
        at, anchor, scope.anchor = scope.last({"a"}), scope.anchor, None
        if at is None or anchor is None:
            return
        blocks = [e for e in scope.open[at + 1:] if e[0] in _BLOCKS]
        if not blocks:
            del scope.open[at:]
            return
        # The text in each open block moves to an anchor of its own there.
        href, parts = anchor
        for _, _, link, start in reversed(blocks):
            if href is not None:
                self.links.insert(link, (href, parts[start:]))
            del parts[start:]
        del scope.open[at]

    def handle_starttag(self, tag, attrs):
        scope = self.scopes[-1]
        if self.plain:
            self.handle_data(self.get_starttag_text() or "")
        elif tag == "a":
            self._end_anchor()
            href = next((v if v is not None else "" for k, v in attrs if k == "href"), None)
            if href is not None:
                raw = _raw_href(self.get_starttag_text() or "")
                href = href if raw is None else unescape_attribute(raw)
            self._open_anchor(href)
        elif tag in _PLAIN_TEXT:
            self.plain = tag
        elif tag in _HOLDERS:
            if tag in ("object", "applet", "marquee"):
                self._resume_anchor()
            self.scopes.append(_Scope(tag))
        elif tag in _CELLS:
            self._end_cell()
            if self.scopes[-1].name == "table":
                self.scopes.append(_Scope("cell"))
        elif tag in _BLOCKS or tag == "hr":
            if tag in _ITEMS:
                scope.close(_ITEMS[tag], _BLOCKS - _ITEMS[tag] - {"address", "div", "p"})
            scope.close({"p"})
            if tag in _HEADINGS and scope.open and scope.open[-1][0] in _HEADINGS:
                scope.open.pop()
            if tag != "hr":
                self._push(tag)
        elif tag not in _OUTSIDE | _ROWS:
            self._resume_anchor()
            if tag not in _VOID:
                self._push(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.plain:
            if tag == self.plain:
                self.plain = None
        elif tag == "a":
            self._end_anchor()
        elif tag in _CELLS or tag in _ROWS:
            self._end_cell()
        elif tag in _HOLDERS:
            if any(tag == scope.name for scope in self.scopes):
                while self.scopes.pop().name != tag:
                    pass
        elif tag in _BLOCKS:
            self.scopes[-1].close(_HEADINGS if tag in _HEADINGS else {tag})
        else:
            self.scopes[-1].close({tag}, _BLOCKS)

    def handle_data(self, data):
        if not self.plain:
            self._resume_anchor()
        for scope in self.scopes:
            if scope.anchor and scope.last({"a"}) is not None:
                scope.anchor[1].append(data)


def parse_anchors(html: str | None) -> list[tuple[str, str]]:
    """``(href, text)`` of every anchor with an href, in document order."""
    if not html:
        return []
    # Browsers normalise CR LF and lone CR to LF before tokenizing.
    text = html.replace("\r\n", "\n").replace("\r", "\n")
    parser = _AnchorParser()
    parser.feed(text)
    parser.close()
    return [(href, "".join(parts)) for href, parts in parser.links]


def link_frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of fetched pages, at most ``LINKS_AT_ONCE`` in a frame.

    A batch of pages can hold far more links than should be in memory at once.
    """
    for batch in batches:
        found = ((url, ts, pos, href, text) for url, ts, html in zip(batch["url"], batch["fetched_at"], batch["html"])
                 for pos, (href, text) in enumerate(parse_anchors(html)))
        while rows := list(islice(found, LINKS_AT_ONCE)):
            yield pd.DataFrame(rows, columns=["url", "fetched_at", "pos", "href", "text"])


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href of every page row, in document order."""
    return pages.select("url", "fetched_at", "html").mapInPandas(link_frames, LINK_SCHEMA)


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Each URL's latest fetch (greatest ``fetched_at``)."""
    last = pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(last, ["url", "fetched_at"], "left_semi")


def readable_pages(pages: DataFrame, url_filter: Column | None = None) -> DataFrame:
    """Latest fetches that answered 200, optionally only URLs passing a filter."""
    scoped = pages if url_filter is None else pages.where(url_filter)
    return latest_fetches(scoped).where(F.col("status") == 200)


def classify_listing_links(links: DataFrame, terms: list[str]) -> DataFrame:
    """Listing links with their full URL and role (``file`` or ``folder``);
    ``Parent Directory`` links and links matching neither rule are dropped."""
    href = F.col("href")
    is_file = ends_with_any_ci(href, (".zip", ".csv"))
    is_folder = ~is_file & href.endswith("/")
    role = (F.when(is_file & contains_any(href, terms), "file")
            .when(is_folder & contains_any(F.replace(href, F.lit("/"), F.lit("")), terms), "folder"))
    usable = links.where(~F.coalesce(F.col("text").contains("Parent Directory"), F.lit(False)))
    return (usable.select(F.col("url").alias("page_url"), "pos",
                          resolve_url("url", "href").alias("full_url"), role.alias("role"))
            .where(F.col("role").isNotNull()))


def seeds_of(pages: DataFrame, suffix: str) -> DataFrame:
    """Distinct page URLs that end with ``suffix``."""
    return pages.where(F.col("url").endswith(suffix)).select(F.col("url").alias("seed")).distinct()


def crawl_two_levels(pages: DataFrame, seeds: DataFrame, terms: list[str]) -> tuple[DataFrame, DataFrame]:
    """Files found on each seed listing and on the matching folders it links.

    Every folder link occurrence on a seed page is read (at depth 1), and
    repeated links give repeated rows. Returns ``(found, followed)``:
    found rows ``(seed, url, depth, ord)`` and followed folder occurrences
    ``(seed, url, ord)``.
    """
    readable = readable_pages(pages)
    # Only pages the crawl reads are parsed: the seeds, then the folders
    # followed from them; each such page once, however often it is linked.
    seed_pages = readable.join(seeds.select(F.col("seed").alias("url")).distinct(), "url", "left_semi")
    roles0 = materialize(classify_listing_links(extract_links(seed_pages), terms))
    level0 = seeds.join(roles0, seeds["seed"] == roles0["page_url"]).drop("page_url")
    files0 = level0.where(F.col("role") == "file").select(
        "seed", F.col("full_url").alias("url"), F.lit(0).alias("depth"), F.array("pos").alias("ord"))
    followed = level0.where(F.col("role") == "folder").select(
        "seed", F.col("full_url").alias("url"), F.array("pos").alias("ord"))
    folder_pages = readable.join(followed.select("url").distinct(), "url", "left_semi")
    roles1 = classify_listing_links(extract_links(folder_pages), terms).where(F.col("role") == "file")
    level1 = followed.join(roles1, followed["url"] == roles1["page_url"])
    files1 = level1.select("seed", F.col("full_url").alias("url"), F.lit(1).alias("depth"),
                           F.concat(F.col("ord"), F.array("pos")).alias("ord"))
    return files0.unionByName(files1), followed


def crawl_to_fixpoint(pages: DataFrame, seeds: DataFrame, terms: list[str]) -> DataFrame:
    """Files found crawling matching folders to any depth.

    Each folder is read once per seed, at its occurrence with the smallest
    ``ord`` (element-wise, prefix first). That occurrence is a lexicographic
    shortest path, found by relaxing ``ord`` over the folder link graph
    until no folder changes. Each round parses only the pages reached for
    the first time (every page at most once, unreached pages never), then
    relaxes with one join and one aggregation; state is checkpointed so
    lineage stays short.
    """
    readable = readable_pages(pages)
    state = materialize(seeds.select("seed", F.col("seed").alias("url"),
                                     F.array().cast("array<int>").alias("ord")))
    previous = None
    while True:
        # Every URL of the previous state was parsed then; parse the rest.
        reached = state.select("url").distinct()
        new = reached if previous is None else reached.join(previous.select("url"), "url", "left_anti")
        fresh = classify_listing_links(extract_links(readable.join(new, "url", "left_semi")), terms)
        roles = materialize(fresh if previous is None else roles.unionByName(fresh))
        edges = roles.where(F.col("role") == "folder").select("page_url", "pos", "full_url")
        steps = (state.join(edges, state["url"] == edges["page_url"])
                 .select("seed", F.col("full_url").alias("url"),
                         F.concat(F.col("ord"), F.array("pos")).alias("ord")))
        nxt = materialize(state.unionByName(steps).groupBy("seed", "url").agg(F.min("ord").alias("ord")))
        changed = nxt.join(state, ["seed", "url", "ord"], "left_anti").limit(1).count()
        previous, state = state, nxt
        if changed == 0:
            break
    files = roles.where(F.col("role") == "file")
    found = state.join(files, state["url"] == files["page_url"])
    return found.select("seed", F.col("full_url").alias("url"), F.size("ord").alias("depth"),
                        F.concat(F.col("ord"), F.array("pos")).alias("ord"))


QUARTER_FILE = "^([1-4])[Tt]([0-9]{4})\\.(?i:zip|csv)$"


def listing_inventory(pages: DataFrame) -> DataFrame:
    """Every ``.zip``/``.csv`` link on readable listing pages, by full URL,
    with the quarter and year its base name carries."""
    readable = readable_pages(pages, F.col("url").contains("/FTP/PDA/"))
    links = extract_links(readable).where(ends_with_any_ci("href", (".zip", ".csv")))
    full = links.select(resolve_url("url", "href").alias("url"))
    counted = full.groupBy("url").agg(F.count(F.lit(1)).alias("n_listed"))
    base = F.substring_index("url", "/", -1)
    hit = base.rlike(QUARTER_FILE)
    return counted.select(
        "url", "n_listed",
        F.when(hit, F.regexp_extract(base, QUARTER_FILE, 1).cast("int")).alias("quarter"),
        F.when(hit, F.regexp_extract(base, QUARTER_FILE, 2).cast("int")).alias("year"))


def refetch_changes(pages: DataFrame) -> DataFrame:
    """URLs fetched at least twice: fetches, distinct bodies, span and last status.

    Bodies are compared by SHA-256 so the aggregation shuffles digests, not pages.
    """
    last = F.max(F.struct("fetched_at", "status"))
    out = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct(F.sha2(F.col("html"), 256)).alias("n_bodies"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
        last.alias("l"))
    return out.where(F.col("n_fetches") >= 2).select(
        "url", "n_fetches", "n_bodies", "first_fetch", "last_fetch", F.col("l.status").alias("last_status"))


def annex_label(text: Column | str = "text") -> Column:
    """``Anexo_I.pdf`` when the stripped, lower-cased text names annex I and
    not annex II; ``Anexo_II.pdf`` when it names annex II; else null.
    Substring tests on purpose: ``Anexo III`` counts as II, ``Anexo IV`` as I."""
    t = F.lower(ustrip(text))
    return (F.when(t.contains("anexo i") & ~t.contains("anexo ii"), F.lit("Anexo_I.pdf"))
            .when(t.contains("anexo ii"), F.lit("Anexo_II.pdf")))


def annex_links(pages: DataFrame, url_marker: str = "/rol/") -> DataFrame:
    """Per publication page and label, the link to download: the last
    qualifying link wins the href, the first sets the order."""
    readable = readable_pages(pages, F.col("url").contains(url_marker))
    links = extract_links(readable).withColumn("label", annex_label("text"))
    qualifying = links.where(F.col("label").isNotNull()
                             & (F.col("href").endswith(".pdf") | F.col("href").contains("download")))
    per = qualifying.groupBy("url", "label").agg(
        F.max(F.struct("pos", "href")).alias("last"), F.min("pos").alias("first_pos"))
    return per.select("url", "label", F.col("last.href").alias("href"), "first_pos",
                      F.col("last.href").startswith("http").alias("absolute"))
