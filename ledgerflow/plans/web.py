"""Open-data portal pages: links, listing crawls, inventories, annex harvest.

Jobs read the ``web_pages`` table (one row per fetch of a URL). A URL's page
is its latest fetch, and only a 200 reply has links.
"""

from __future__ import annotations

import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import basename, file_name
from ledgerflow.operators import links
from ledgerflow.operators.fetch import Fetcher, fetch_urls, split_errors
from ledgerflow.sources.files import store_manifest, write_binary_files, write_zip_bundles
from ledgerflow.sources.tables import materialize, read_table

# Ledger listings and the years whose quarterly files the reports load.
LEDGER_LISTING = "/FTP/PDA/demonstracoes_contabeis/"
LEDGER_TERMS = ["2023", "2024"]
# Registry listings and the words naming the registry export.
REGISTRY_LISTING = "/operadoras_de_plano_de_saude_ativas/"
REGISTRY_TERMS = ["Relatorio", "Cadop"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink and its text from every fetched page, in document order."""
    return links.extract_links(_pages(spark, data_dir))


def crawl_ledger_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly files of the target years on ledger listings and their year folders."""
    pages = _pages(spark, data_dir)
    found, _ = links.crawl_two_levels(pages, links.seeds_of(pages, LEDGER_LISTING), LEDGER_TERMS)
    return found


def latest_registry_export_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry export to download per registry listing: the last match in listing order."""
    pages = _pages(spark, data_dir)
    found, _ = links.crawl_two_levels(pages, links.seeds_of(pages, REGISTRY_LISTING), REGISTRY_TERMS)
    return found.groupBy("seed").agg(F.max(F.struct("ord", "url")).alias("m")) \
        .select("seed", F.col("m.url").alias("url"))


def crawl_listings_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly files of the target years, crawling folders to any depth."""
    pages = _pages(spark, data_dir)
    return links.crawl_to_fixpoint(pages, links.seeds_of(pages, LEDGER_LISTING), LEDGER_TERMS)


def broken_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders the ledger crawl follows but cannot read: never fetched or not 200."""
    pages = _pages(spark, data_dir)
    _, followed = links.crawl_two_levels(pages, links.seeds_of(pages, LEDGER_LISTING), LEDGER_TERMS)
    latest = links.latest_fetches(pages).select("url", "status")
    folders = followed.select("seed", "url").distinct()
    joined = folders.join(latest, "url", "left")
    return joined.where(F.col("status").isNull() | (F.col("status") != 200)).select("seed", "url", "status")


def listing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarterly data file offered on any listing, with its quarter and year."""
    return links.listing_inventory(_pages(spark, data_dir))


def page_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched more than once: did the content change, how did the last fetch end."""
    return links.refetch_changes(_pages(spark, data_dir))


PAGE_REFETCH_CHANGES_SQL = """
SELECT url, count(*) AS n_fetches, count(DISTINCT html) AS n_bodies, min(fetched_at) AS first_fetch,
       max(fetched_at) AS last_fetch, arg_max(status, fetched_at) AS last_status
FROM web_pages GROUP BY url HAVING count(*) >= 2
"""


def harvest_annexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Annex I and Annex II links to download from each publication page."""
    return links.annex_links(_pages(spark, data_dir))


def fetch_and_bundle_annexes(annexes: DataFrame, out_dir: str, fetcher: Fetcher | None = None
                             ) -> tuple[DataFrame, DataFrame]:
    """Fetch each absolute annex link, save the files and bundle each page's
    (see :func:`store_annexes`). Returns the errors and the list of the ZIPs.

    Relative links and failed replies become error rows and are not saved; a
    page without fetched files gets no archive. Responses are checkpointed
    before use, so each URL is fetched once.
    """
    absolute = annexes.where(F.col("absolute"))
    fetched = materialize(fetch_urls(absolute, "href", fetcher))
    relative = annexes.where(~F.col("absolute")).select(
        *annexes.columns, F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("binary").alias("content"), F.lit("relative link").alias("error"))
    ok, failed = split_errors(fetched)
    return failed.unionByName(relative), store_annexes(ok, out_dir)


def store_annexes(files: DataFrame, out_dir: str) -> DataFrame:
    """Save each annex file (``url, label, first_pos, content``) in its page's
    folder, and each page's files as one stored ZIP, members in
    first-appearance order. Returns the list of the ZIPs."""
    page = file_name("url")
    named = files.select(F.concat(page, F.lit("/"), "label").alias("name"), "content")
    store_manifest(write_binary_files(named, "name", "content", f"{out_dir}/files"), f"{out_dir}/files")
    return store_manifest(write_zip_bundles(
        files.withColumn("bundle", F.concat(page, F.lit(".zip"))), bundle="bundle", member="label", content="content",
        order=["first_pos"], out_dir=out_dir, compression=zipfile.ZIP_STORED), out_dir)


def prepare_registry(spark: SparkSession, pages: DataFrame, out_dir: str,
                     fetcher: Fetcher | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Registry preparation: find each registry listing's export link, fetch
    it, store the bytes, and load it typed and validated.

    Returns ``(registry, rejected_lines, failed)``: the rows of exports that
    pass the primary-key check, the lines set aside, and the fetch errors
    and key violations that kept a file out.
    """
    from ledgerflow.operators import csvfiles

    found, _ = links.crawl_two_levels(pages, links.seeds_of(pages, REGISTRY_LISTING), REGISTRY_TERMS)
    latest = found.groupBy("seed").agg(F.max(F.struct("ord", "url")).alias("m")) \
        .select("seed", F.col("m.url").alias("url"))
    fetched = materialize(fetch_urls(latest, "url", fetcher))
    ok, failed = split_errors(fetched)
    named = ok.select(F.concat(F.sha2("seed", 256).substr(1, 12), F.lit("/"), basename("url")).alias("file_path"),
                      "content")
    store_manifest(write_binary_files(named, "file_path", "content", out_dir), out_dir)
    lines = csvfiles.split_file_lines(named, "file_path", "content")
    parsed = materialize(csvfiles.parse_registry_text(lines))
    violations = csvfiles.registry_key_violations(parsed)
    registry = parsed.where(F.col("ok")).join(violations.select("file_path").distinct(), "file_path", "left_anti")
    names = [n for n, _ in csvfiles.REGISTRY_FIELDS]
    problems = failed.select("url", F.col("error").alias("reason")).unionByName(
        violations.select(F.col("file_path").alias("url"),
                          F.concat(F.lit("key violation: "), F.coalesce(F.col("registro_ans").cast("string"),
                                                                       F.lit("null"))).alias("reason")))
    return (registry.select("file_path", *names),
            parsed.where(~F.col("ok")).select("file_path", "line_no", "error"), problems)


def fetch_urls_of_pages(spark: SparkSession, data_dir: str, fetcher: Fetcher | None = None,
                        url_map=None) -> DataFrame:
    """Fetch every distinct URL of the pages table (``url_map`` may rewrite
    the URL to fetch, e.g. to a mirror)."""
    urls = _pages(spark, data_dir).select("url").distinct()
    if url_map is not None:
        urls = urls.withColumn("fetch_url", url_map(F.col("url")))
    else:
        urls = urls.withColumn("fetch_url", F.col("url"))
    return fetch_urls(urls, "fetch_url", fetcher)
