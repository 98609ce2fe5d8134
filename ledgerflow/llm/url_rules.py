"""URL filters: rules found through their rarest literal token.

Site rules name a host and the start of a path and hold for all subdomains;
pattern rules are regular expressions with the literal tokens any match must
contain. Each rule is indexed under the one of its tokens that is rarest in
the URLs at hand. The tokens of a URL fetch its candidate rules, and only
those are matched as regular expressions.

The rules are data: the index joins the URLs as a table, and the planner
broadcasts it only when it is small.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

# Site rules: verdict and host with the start of the path.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

# Pattern rules: words that mark unwanted sites wherever they stand alone in host or path.
BLOCKED_WORDS = ["adult", "bets", "casino", "pills", "porn", "xxx"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "[^0-9A-Za-z]+"


def host_of(url: str | Column = "url") -> Column:
    """From ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str | Column = "url") -> Column:
    """From the end of the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, site_rules: list[tuple[str, str]] | None = None,
               blocked_words: list[str] | None = None) -> DataFrame:
    """Rules as rows ``rule, site, verdict, pattern, tokens``.

    A site rule's tokens leave out a last word of its path that more text may
    continue. A rule without any token cannot be indexed and is refused.
    """
    rows = []
    for verdict, rule in SITE_RULES if site_rules is None else site_rules:
        whole = re.split(_BETWEEN, rule)[:-1]
        rows.append((rule, True, verdict, r"^(?:[^/]*\.)?" + re.escape(rule), [t for t in whole if t]))
    for word in BLOCKED_WORDS if blocked_words is None else blocked_words:
        rows.append((word, False, "block", rf"(?i)(?<![0-9A-Za-z]){re.escape(word)}(?![0-9A-Za-z])", [word.lower()]))
    if bare := [r[0] for r in rows if not r[4]]:
        raise ValueError(f"rules without a whole literal token: {bare}")
    return spark.createDataFrame(rows, "rule string, site boolean, verdict string, pattern string, tokens array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with ``url``) plus ``host, path, rule, pattern_rule, verdict``.

    The longest site rule that fits decides (of equal ones the first by name);
    without one, a fitting pattern rule blocks; other URLs are allowed. Null
    URLs and those without ``://`` have an empty host and path and are
    allowed. Columns of ``pages`` with those names are replaced.
    """
    added = ["host", "path", "rule", "pattern_rule", "verdict"]
    rows = pages.drop(*added).withColumns({"host": host_of(), "path": path_of()}) \
        .withColumn("_address", F.concat("host", "path"))
    addresses = rows.groupBy("_address").agg(F.count(F.lit(1)).alias("n"))
    words = addresses.select("_address", "n", F.explode(
        F.array_distinct(F.split(F.lower("_address"), _BETWEEN))).alias("token"))

    # The token of each rule that the fewest addresses contain.
    wanted = rules.select("*", F.explode(F.transform("tokens", F.lower)).alias("token")).drop("tokens")
    common = words.join(wanted.select("token").distinct(), "token").groupBy("token").agg(F.sum("n").alias("seen"))
    index = wanted.join(common, "token", "left").groupBy("rule", "site", "verdict", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "token")).alias("token"))

    hits = words.join(index, "token").where(F.expr("_address RLIKE pattern"))
    best = hits.groupBy("_address").agg(
        F.min(F.when(F.col("site"), F.struct((-F.length("rule")).alias("n"), "rule", "verdict"))).alias("_site"),
        F.min(F.when(~F.col("site"), F.col("rule"))).alias("pattern_rule"))
    return rows.join(best, "_address", "left").select(
        *[c for c in rows.columns if c != "_address"], F.col("_site.rule").alias("rule"), "pattern_rule",
        F.coalesce("_site.verdict", F.when(F.col("pattern_rule").isNotNull(), "block"), F.lit("allow"))
        .alias("verdict"))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict", "pattern_rule")
