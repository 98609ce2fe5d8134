"""Page jobs: link extraction edge cases and crawls against a plain-Python DFS."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from compare import diff
from conftest import data_root, duck
from ledgerflow.operators import links as L
from ledgerflow.operators.fetch import fetch_urls
from ledgerflow.plans import web

FOLDERS = ["sf0.01", "odd"]


def test_anchor_parsing_rules():
    # Made-up markup for the test.
    html = ("<A HREF='a/'>x</A><a href=b.zip>B&amp;<span>Anexo</span> I &ndash; y</a>"
            "<a name=top>no href</a><a href=\"c\" href=\"d\">&nbsp;t </a>"
            "<a href=e>open<a href=f>next</a><table><tr><td><a href=g>cell</td><td>out</td></tr></table>"
            "<a href=''>empty</a><a href>bare</a>\r\n<a href=h>line\r\nend</a>")
    assert L.parse_anchors(html) == [
        ("a/", "x"), ("b.zip", "B&Anexo I – y"), ("c", "\xa0t "), ("e", "open"), ("f", "next"),
        ("g", "cell"), ("", "empty"), ("", "bare"), ("h", "line\nend")]
    assert L.parse_anchors("") == [] and L.parse_anchors(None) == []


def pages_of(folder):
    return pd.read_parquet(os.path.join(data_root(), folder, "web_pages.parquet"))


def latest_links(pages: pd.DataFrame):
    """url -> [(pos, href, text)] of the latest fetch, when it answered 200."""
    out = {}
    for url, g in pages.groupby("url"):
        last = g.sort_values("fetched_at").iloc[-1]
        out[url] = ([(i, h, t) for i, (h, t) in enumerate(L.parse_anchors(last["html"]))]
                    if last["status"] == 200 else [])
    return out


def classify(page_url, href, text, terms):
    if "Parent Directory" in text:
        return None, None
    full = href if href.startswith("http") else page_url + href
    if href.lower().endswith((".zip", ".csv")):
        return ("file", full) if any(t in href for t in terms) else (None, None)
    if href.endswith("/") and any(t in href.replace("/", "") for t in terms):
        return "folder", full
    return None, None


def crawl_ref(pages, suffix, terms, any_depth):
    ll = latest_links(pages)
    out = []
    for seed in sorted(set(pages.url[pages.url.str.endswith(suffix)])):
        read = {seed}

        def visit(url, depth, prefix):
            for pos, href, text in ll.get(url, []):
                role, full = classify(url, href, text, terms)
                if role == "file":
                    out.append((seed, full, depth, prefix + [pos]))
                elif role == "folder" and (any_depth or depth == 0):
                    if any_depth:
                        if full in read:
                            continue
                        read.add(full)
                    visit(full, depth + 1, prefix + [pos])
        visit(seed, 0, [])
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawls_match_dfs(spark, folder):
    d = os.path.join(data_root(), folder)
    pages = pages_of(folder)
    cols = ["seed", "url", "depth", "ord"]
    got = web.crawl_ledger_listings(spark, d).toPandas()
    exp = pd.DataFrame(crawl_ref(pages, web.LEDGER_LISTING, web.LEDGER_TERMS, False), columns=cols)
    assert diff(got, exp) is None, diff(got, exp)
    got = web.crawl_listings_to_fixpoint(spark, d).toPandas()
    exp = pd.DataFrame(crawl_ref(pages, web.LEDGER_LISTING, web.LEDGER_TERMS, True), columns=cols)
    assert diff(got, exp) is None, diff(got, exp)
    got = web.latest_registry_export_link(spark, d).toPandas()
    best = {}
    for seed, url, depth, ord_ in crawl_ref(pages, web.REGISTRY_LISTING, web.REGISTRY_TERMS, False):
        if seed not in best or ord_ > best[seed][0]:
            best[seed] = (ord_, url)
    exp = pd.DataFrame([(s, u) for s, (o, u) in best.items()], columns=["seed", "url"])
    assert diff(got, exp) is None, diff(got, exp)


def test_fixpoint_uses_smallest_ord_occurrence(spark):
    from pyspark.sql import functions as F

    # Made-up listing pages: folder F is linked from the seed (pos 1) and,
    # earlier in depth-first order, from folder A (seed pos 0); F links back
    # to A, a cycle that must end.
    s = "https://h/FTP/PDA/demonstracoes_contabeis/"
    pages = [
        (s, '<a href="A2023/">A</a><a href="F2023/">F</a><a href="x2023.zip">z</a>'),
        (s + "A2023/", f'<a href="{s}F2023/">F</a>'),
        (s + "F2023/", f'<a href="f2024.csv">f</a><a href="{s}A2023/">back</a>'),
    ]
    df = spark.createDataFrame([(u, 200, h) for u, h in pages], "url string, status int, html string") \
        .withColumn("fetched_at", F.current_timestamp())
    found = L.crawl_to_fixpoint(df, L.seeds_of(df, "/demonstracoes_contabeis/"), ["2023", "2024"])
    got = sorted((r["url"], r["depth"], list(r["ord"])) for r in found.collect())
    assert got == [(s + "F2023/f2024.csv", 2, [0, 0, 0]), (s + "x2023.zip", 0, [2])]


@pytest.mark.parametrize("folder", FOLDERS)
def test_broken_and_inventory(spark, folder):
    d = os.path.join(data_root(), folder)
    pages = pages_of(folder)
    ll = latest_links(pages)
    last_status = {u: g.sort_values("fetched_at").iloc[-1]["status"] for u, g in pages.groupby("url")}
    rows = set()
    for seed in set(pages.url[pages.url.str.endswith(web.LEDGER_LISTING)]):
        for pos, href, text in ll.get(seed, []):
            role, full = classify(seed, href, text, web.LEDGER_TERMS)
            if role == "folder" and last_status.get(full) != 200:
                st = last_status.get(full)
                rows.add((seed, full, None if st is None else int(st)))
    got = web.broken_listing_links(spark, d).toPandas()
    assert diff(got, pd.DataFrame(sorted(rows, key=str), columns=["seed", "url", "status"])) is None
    import re
    counts = {}
    for url, items in ll.items():
        if "/FTP/PDA/" not in url:
            continue
        for pos, href, text in items:
            if href.lower().endswith((".zip", ".csv")):
                full = href if href.startswith("http") else url + href
                counts[full] = counts.get(full, 0) + 1
    exp = []
    for u, n in counts.items():
        m = re.fullmatch(r"([1-4])[Tt]([0-9]{4})\.(?i:zip|csv)", u.split("/")[-1])
        exp.append((u, n, int(m.group(1)) if m else None, int(m.group(2)) if m else None))
    got = web.listing_file_inventory(spark, d).toPandas()
    assert diff(got, pd.DataFrame(exp, columns=["url", "n_listed", "quarter", "year"])) is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_refetch_and_harvest(spark, folder):
    d = os.path.join(data_root(), folder)
    got = web.page_refetch_changes(spark, d).toPandas()
    exp = duck(d).execute(web.PAGE_REFETCH_CHANGES_SQL).df()
    assert diff(got, exp) is None, diff(got, exp)
    ll = latest_links(pages_of(folder))
    rows = {}
    for url, items in ll.items():
        if "/rol/" not in url:
            continue
        for pos, href, text in items:
            t = text.strip().lower()
            label = ("Anexo_I.pdf" if "anexo i" in t and "anexo ii" not in t
                     else "Anexo_II.pdf" if "anexo ii" in t else None)
            if label and (href.endswith(".pdf") or "download" in href):
                first = rows.get((url, label), (None, pos))[1]
                rows[(url, label)] = (href, min(first, pos))
    exp = pd.DataFrame([(u, lab, h, fp, h.startswith("http")) for (u, lab), (h, fp) in rows.items()],
                       columns=["url", "label", "href", "first_pos", "absolute"])
    got = web.harvest_annexes(spark, d).toPandas()
    assert diff(got, exp) is None, diff(got, exp)


def test_fetch_and_bundle_with_injected_fetcher(spark, tmp_out):
    import zipfile

    annexes = web.harvest_annexes(spark, os.path.join(data_root(), "sf0.01"))

    def fake(url):
        # Made-up replies for the test: the second annex of every page fails.
        if "anexo-ii" in url or "Anexo_II" in url:
            return 503, None, "HTTP 503"
        return 200, ("PDF " + url).encode(), None

    errors, manifest = web.fetch_and_bundle_annexes(annexes, tmp_out, fake)
    rows = annexes.collect()
    assert errors.count() == sum(1 for r in rows if not r["absolute"] or "anexo-ii" in r["href"]
                                 or "Anexo_II" in r["href"])
    for m in manifest.collect():
        with zipfile.ZipFile(m["path"]) as zf:
            names = zf.namelist()
            assert all(i.compress_type == zipfile.ZIP_STORED for i in zf.infolist())
            assert set(names) <= {"Anexo_I.pdf", "Anexo_II.pdf"}


def test_fetch_urls_keeps_going_after_failures(spark):
    # Made-up URLs for the test: a missing local file, a relative path and a null.
    df = spark.createDataFrame([("file:///nonexistent/x",), ("relative/path",), (None,)], "url string")
    rows = fetch_urls(df).collect()
    assert len(rows) == 3 and all(r["error"] for r in rows) and all(r["content"] is None for r in rows)


def test_attribute_references_follow_html_rules():
    # In attributes a reference without ";" before "=" or a letter stays as written.
    got = L.parse_anchors('<a href="?a=1&reg=2&amp;b=3&copy;x&lt">t</a><a\nhref="n&amp;o">m</a>'
                          '<a href="&notin;&notit;&reg">z</a>')
    assert got == [("?a=1&reg=2&b=3©x<", "t"), ("n&o", "m"), ("∉&notit;®", "z")]


def test_anchors_around_tables_and_in_text_elements():
    assert L.parse_anchors("<a href=x><table><tr><td>cell</td></tr></table>tail</a>") == [("x", "celltail")]
    assert L.parse_anchors("<table><td><a href=x>one<td>two<a href=y>three</table>four") == [("x", "one"), ("y", "three")]
    assert L.parse_anchors("<a href=x>1<table><td><a href=y>2</a></table>3</a>4") == [("x", "123"), ("y", "2")]
    assert L.parse_anchors("<title><a href=x>t</a></title><textarea><a href=y>u</a></textarea><a href=z>v</a>") == [("z", "v")]


def test_prepare_registry_with_injected_fetcher(spark, tmp_out):
    lines = pd.read_parquet(os.path.join(data_root(), "sf0.1", "csv_lines.parquet"))
    export = lines[lines.file_path.str.endswith("Relatorio_cadop.csv")].sort_values("line_no")
    body = b"\n".join(bytes(r) for r in export.raw)

    def fake(url):
        # Made-up server for the test: every registry export link serves the same export.
        return 200, body, None

    pages = spark.read.parquet(os.path.join(data_root(), "sf0.01", "web_pages.parquet"))
    registry, rejected, problems = web.prepare_registry(spark, pages, tmp_out, fake)
    from ledgerflow.operators import csvfiles

    expected = csvfiles.parse_registry_lines(spark.createDataFrame(
        [(p, int(n), bytes(r)) for p, n, r in export[["file_path", "line_no", "raw"]].itertuples(index=False)],
        "file_path string, line_no long, raw binary"))
    n_seeds = web.latest_registry_export_link(spark, os.path.join(data_root(), "sf0.01")).count()
    n_ok = expected.where("ok").count()
    has_violation = csvfiles.registry_key_violations(expected).count() > 0
    assert rejected.count() == n_seeds * expected.where("NOT ok").count()
    assert registry.count() == (0 if has_violation else n_seeds * n_ok)
    assert problems.count() == (n_seeds * csvfiles.registry_key_violations(expected).count())


@pytest.mark.parametrize("markup, links", [
    # Made-up markup, with the anchors that a browser's document has.
    ("<p><a href=1>one<p>two</a>three", [("1", "one"), ("1", "two")]),
    ("<div><a href=1>one</div>two</a>three", [("1", "one"), ("1", "two")]),
    ("<span><a href=1>one</span>two</a>", [("1", "one"), ("1", "two")]),
    ("<a href=1>one<div>two</a>three</div>", [("1", "one"), ("1", "two")]),
    ("<a href=1><div>one<table><td><a href=2>in</a></table><p>two</a>", [("1", ""), ("1", "onein"), ("2", "in"), ("1", "two")]),
    ("<ul><li><a href=1>one<li><a href=2>two</ul>three", [("1", "one"), ("2", "two"), ("2", "three")]),
    ("<a href=1><div>one</div></a>two", [("1", "one")]),
    ("<a href=1>one<p>two</p>three</a>", [("1", "onetwothree")]),
    ("<h1><a href=1>one<h2>two</h2>", [("1", "onetwo")]),
    ("<p><a name=x>one<p>two</a><a href=2>three", [("2", "three")]),
    ("<iframe><a href=1>x</a></iframe><xmp><a href=2>x</a></xmp><a href=3>y</a>", [("3", "y")]),
])
def test_anchors_left_open(markup, links):
    assert L.parse_anchors(markup) == links


def test_links_leave_in_frames_of_bounded_size(monkeypatch):
    monkeypatch.setattr(L, "LINKS_AT_ONCE", 10)
    html = "".join(f'<a href="{i}">x</a>' for i in range(25))
    pages = pd.DataFrame({"url": ["u", "v"], "fetched_at": [None, None], "html": [html, html]})
    frames = list(L.link_frames(iter([pages])))
    assert [len(f) for f in frames] == [10, 10, 10, 10, 10]
    assert [h for f in frames for h in f["href"]] == [str(i) for i in range(25)] * 2
