"""The claims reports of every portal site, from its listings to its ranking.

Each site has a ledger and a registry of its own, so one that publishes late,
or nothing usable, does not affect the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.ledger import AMOUNT, DATE, KEY, claims_rows, join_registry, rank_within
from ledgerflow.plans.preparation import prepare_ledger_from_listings, prepare_registry_from_listings
from ledgerflow.plans.web import LEDGER_LISTING, REGISTRY_LISTING
from ledgerflow.session import job_dir
from ledgerflow.sources.tables import VersionedTable, read_table, replace_and_read

# Where a site keeps its registry; its ledger is under LEDGER_LISTING.
SITE_REGISTRY = "/FTP/PDA" + REGISTRY_LISTING
REPORTS = ("quarter", "year")
QUARTER_FILES = [f"{quarter}t{year}.csv" for year in (2023, 2024) for quarter in (1, 2, 3, 4)]


def by_site(df: DataFrame, listing: str, url: str = "seed") -> DataFrame:
    """Rows whose ``url`` is a site's ``listing``, with ``site`` in its place."""
    site = F.expr(f"left({url}, length({url}) - {len(listing)})")
    return df.where(F.col(url).endswith(listing)).withColumn("site", site).drop(url)


def site_reports(ledger: DataFrame, registry: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` insurers by claims of each site, for its latest date and that date's year.

    Both tables have a ``site``. The latest date is taken over all ledger rows
    of the site. Claims are summed by date first, so both reports come from
    one pass over the ledger.
    """
    latest = ledger.groupBy("site").agg(F.max(DATE).alias("latest"))
    per_date = claims_rows(ledger.select("site", DATE, KEY, "descricao", AMOUNT)).where(F.col(KEY).isNotNull()) \
        .groupBy("site", KEY, DATE).agg(F.sum(AMOUNT).alias("total"))
    dated = per_date.join(latest, "site").where(F.year(DATE) == F.year("latest"))
    quarter, year = (F.lit(name) for name in REPORTS)
    counted = dated.withColumn("report", F.explode(
        F.when(F.col(DATE) == F.col("latest"), F.array(quarter, year)).otherwise(F.array(year))))
    totals = counted.groupBy("site", "report", KEY).agg(F.sum("total").cast("decimal(28,2)").alias("total"))
    named = join_registry(totals, registry, ("razao_social",), key=["site", KEY])
    return rank_within(named, ["site", "report"], "total", k).select(
        "site", "report", "rank", KEY, "razao_social", "total")


def missing_reports(sites: DataFrame, reports: DataFrame, ledger: DataFrame, registry: DataFrame,
                    not_loaded: DataFrame) -> DataFrame:
    """``site, report, reason`` for each report that a site does not have."""
    wanted = sites.withColumn("report", F.explode(F.array(*map(F.lit, REPORTS))))
    absent = wanted.join(reports.select("site", "report").distinct(), ["site", "report"], "left_anti")
    has_ledger = ledger.select("site").distinct().withColumn("_ledger", F.lit(True))
    has_registry = registry.select("site").distinct().withColumn("_registry", F.lit(True))
    known = absent.join(has_ledger, "site", "left").join(has_registry, "site", "left").join(not_loaded, "site", "left")
    no_registry = F.concat(F.lit("no registry: "), F.coalesce("error", F.lit("no export listed")))
    return known.select("site", "report", F.coalesce(
        F.nullif(F.concat_ws("; ", F.when(F.col("_ledger").isNull(), "no ledger"),
                             F.when(F.col("_registry").isNull(), no_registry)), F.lit("")),
        F.lit("no claims of registered insurers")).alias("reason"))


def missing_quarters(sites: DataFrame, ledger: DataFrame) -> DataFrame:
    """``site, name`` of each quarterly file from which a site's ledger has no row."""
    wanted = sites.withColumn("name", F.explode(F.array(*map(F.lit, QUARTER_FILES))))
    return wanted.join(ledger.select("site", "name").distinct(), ["site", "name"], "left_anti")


def top_expenses_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both top-ten claims reports of every site, from its listings and fetched files.

    Stores the ledgers, the registries and the reports, and beside them the
    reports and quarters that are missing. A rerun replaces them all.
    """
    ledger = by_site(prepare_ledger_from_listings(spark, data_dir), LEDGER_LISTING)
    registry = by_site(prepare_registry_from_listings(spark, data_dir), SITE_REGISTRY)
    not_loaded = by_site(VersionedTable(
        spark, f"{job_dir(spark, 'prepare_registry_from_listings')}/not_loaded").read(), SITE_REGISTRY)
    pages = read_table(spark, data_dir, "web_pages").select("url")
    sites = by_site(pages, LEDGER_LISTING, "url").union(by_site(pages, SITE_REGISTRY, "url")).distinct()
    root = job_dir(spark, "top_expenses_from_listings")
    reports = replace_and_read(spark, f"{root}/reports", site_reports(ledger, registry))
    replace_and_read(spark, f"{root}/missing_reports", missing_reports(sites, reports, ledger, registry, not_loaded))
    replace_and_read(spark, f"{root}/missing_quarters", missing_quarters(sites, ledger))
    return reports
