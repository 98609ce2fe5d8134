"""Ledger audits: pattern misses, account catalogue, restatements, coverage,
data quality, and the joins analysts use to read the ledger."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerflow.functions.claims import CLAIMS_PATTERN, FOLDED_CLAIMS_PATTERN, matches_claims
from ledgerflow.operators.ledger import (
    AMOUNT, DATE, KEY, claims_by_insurer_quarter, claims_rows, join_registry, latest_date_value,
    latest_period, latest_year,
)
from ledgerflow.sources.tables import dealt_by

LEDGER_COLUMNS = ["data_referencia", "registro_ans", "cd_conta_contabil", "descricao",
                  "saldo_inicial", "saldo_final", "source_file", "loaded_at"]
ACCOUNT_KEY = [DATE, KEY, "cd_conta_contabil"]


def fold_text(s: str | None) -> str | None:
    """Accent- and case-folded text without whitespace: NFD, combining marks
    removed, lower-cased, all whitespace removed."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return "".join(bare.lower().split())


@pandas_udf(StringType())
def fold_text_udf(s: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text` (Arrow batches, one Python call per batch)."""
    return s.map(fold_text, na_action="ignore")


def claims_pattern_misses(ledger: DataFrame, pattern: str = CLAIMS_PATTERN,
                          folded_pattern: str = FOLDED_CLAIMS_PATTERN) -> DataFrame:
    """Descriptions the strict pattern misses only through accents, spacing or case.

    The ledger is first reduced to one row per distinct description inside
    the JVM (combined map-side); the pattern is then tested once per
    distinct text, and only those texts cross to Python for Unicode folding.
    """
    per_desc = (ledger.where(F.col("descricao").isNotNull())
                .groupBy("descricao")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(AMOUNT).alias("total_saldo_final"))
                .where(~matches_claims("descricao", pattern)))
    folded = per_desc.withColumn("_folded", fold_text_udf("descricao"))
    return folded.where(F.col("_folded").like(folded_pattern)).drop("_folded")


def ledger_account_catalog(ledger: DataFrame) -> DataFrame:
    """One row per exact (account code, description) pair with its usage.

    Distinct insurers are counted in two levels (pair and insurer first), so
    the plan needs no Expand of the input rows.
    """
    pair = ["cd_conta_contabil", "descricao"]
    per_insurer = ledger.groupBy(*pair, KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min(DATE).alias("lo"), F.max(DATE).alias("hi"))
    return per_insurer.groupBy(*pair).agg(
        F.sum("n").alias("n_rows"),
        F.count(KEY).alias("n_insurers"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
    )


def registered_claims_latest_quarter(ledger: DataFrame, registry: DataFrame,
                                     pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Claims rows on the latest date whose insurer is in the registry."""
    rows = claims_rows(latest_period(ledger), pattern)
    return rows.join(registry.select(KEY), on=KEY, how="left_semi")


def claims_leaf_accounts_latest_quarter(ledger: DataFrame, registry: DataFrame,
                                        pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Latest-quarter claims per insurer over the most detailed accounts only.

    A code is dropped when it is a proper prefix of another code of the same
    insurer. Every distinct (insurer, code) pair emits its proper prefixes
    (codes are short), and an anti-join removes the codes found among them,
    so no pairs of rows are ever compared.
    """
    rows = registered_claims_latest_quarter(
        ledger.select(DATE, KEY, "cd_conta_contabil", "descricao", AMOUNT), registry, pattern
    ).where(F.col("cd_conta_contabil").isNotNull())
    code = F.col("cd_conta_contabil")
    prefixes = (rows.select(KEY, "cd_conta_contabil").distinct()
                .where(F.length(code) > 0)
                .select(KEY, F.explode(F.transform(F.sequence(F.lit(0), F.length(code) - 1),
                                                   lambda i: F.substring(code, F.lit(1), i)))
                        .alias("cd_conta_contabil"))
                .distinct())
    leaves = rows.join(prefixes, on=[KEY, "cd_conta_contabil"], how="left_anti")
    return leaves.groupBy(KEY).agg(F.sum(AMOUNT).alias("total_leaf"),
                                   F.count_distinct("cd_conta_contabil").alias("n_accounts"))


def restated_balances(ledger: DataFrame) -> DataFrame:
    """Accounts loaded more than once: first and latest load's closing totals."""
    keyed = ledger.where(F.col(DATE).isNotNull() & F.col(KEY).isNotNull()
                         & F.col("cd_conta_contabil").isNotNull())
    per_load = keyed.groupBy(*ACCOUNT_KEY, "loaded_at").agg(F.sum(AMOUNT).alias("t"))
    first = F.min(F.struct("loaded_at", "t"))
    last = F.max(F.struct("loaded_at", "t"))
    out = per_load.groupBy(*ACCOUNT_KEY).agg(
        F.count(F.lit(1)).alias("n_loads"), first.alias("f"), last.alias("l"))
    return out.where(F.col("n_loads") >= 2).select(
        *ACCOUNT_KEY, "n_loads",
        F.col("f.loaded_at").alias("first_load"), F.col("l.loaded_at").alias("last_load"),
        F.col("f.t").alias("first_total"), F.col("l.t").alias("last_total"),
        (F.col("l.t") - F.col("f.t")).alias("change"),
    )


def ledger_with_registry(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Every ledger row with the insurer's name, kind and state (null when unregistered)."""
    return join_registry(ledger, registry, ("razao_social", "modalidade", "uf"), how="left") \
        .select(*LEDGER_COLUMNS, "razao_social", "modalidade", "uf")


def missing_reports_latest_quarter(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered insurers with no ledger row on the latest date, with their last date.

    One aggregation per insurer gives both facts, so the ledger is scanned
    for this once (plus the scalar subquery for the latest date).
    """
    d = latest_date_value(ledger)
    per_key = (ledger.where(F.col(KEY).isNotNull())
               .groupBy(KEY).agg(F.max(DATE).alias("last_date"),
                                 F.max(F.coalesce(F.col(DATE) == d, F.lit(False))).alias("filed")))
    reg = registry.select(KEY, "razao_social")
    out = reg.join(per_key, on=KEY, how="left")
    return (out.where(F.coalesce(F.col("filed"), F.lit(False)) == F.lit(False))
            .where(d.isNotNull())
            .select(KEY, "razao_social", "last_date"))


def claims_by_account_latest_quarter(ledger: DataFrame, registry: DataFrame,
                                     pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Latest-quarter registered claims broken down by account code."""
    rows = registered_claims_latest_quarter(
        ledger.select(DATE, KEY, "cd_conta_contabil", "descricao", AMOUNT), registry, pattern)
    per_ins = rows.groupBy("cd_conta_contabil", KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("t"))
    return per_ins.groupBy("cd_conta_contabil").agg(
        F.sum("n").alias("n_rows"), F.count(KEY).alias("n_insurers"),
        F.sum("t").cast("decimal(28,2)").alias("total"))


def claims_by_account_history(ledger: DataFrame, pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Claims per account code and reporting date over the whole history:
    rows, distinct insurers and the exact closing-balance total."""
    rows = claims_rows(ledger.select(DATE, KEY, "cd_conta_contabil", "descricao", AMOUNT), pattern)
    per_ins = rows.where(F.col(DATE).isNotNull()).groupBy("cd_conta_contabil", DATE, KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("t"))
    return per_ins.groupBy("cd_conta_contabil", DATE).agg(
        F.sum("n").alias("n_rows"), F.count(KEY).alias("n_insurers"),
        F.sum("t").cast("decimal(28,2)").alias("total"))


def claims_quarter_over_quarter(ledger: DataFrame, pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Each insurer's claims total against the quarter exactly three months earlier."""
    totals = claims_by_insurer_quarter(ledger, pattern).drop("n_rows")
    w = Window.partitionBy(KEY).orderBy(DATE)
    prev_date = F.lag(DATE).over(w)
    prev_total = F.lag("total_despesas").over(w)
    out = totals.select(
        KEY, DATE, "total_despesas",
        F.when(prev_date == F.add_months(F.col(DATE), -3), prev_total).alias("total_anterior"))
    return out.withColumn("variacao", F.col("total_despesas") - F.col("total_anterior"))


def claims_market_share_latest_quarter(ledger: DataFrame, registry: DataFrame,
                                       pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Every registered insurer's share of the latest date's claims total."""
    rows = claims_rows(latest_period(ledger.select(DATE, KEY, "descricao", AMOUNT)), pattern)
    totals = rows.groupBy(KEY).agg(F.sum(AMOUNT).alias("total_despesas"))
    named = join_registry(totals, registry)
    grand = named.select(F.sum("total_despesas")).scalar()
    share = F.when(grand != 0, F.col("total_despesas").cast("double") / grand.cast("double"))
    return named.select(KEY, "razao_social", "total_despesas", share.alias("share"))


def claims_by_modality_state(ledger: DataFrame, registry: DataFrame,
                             pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Latest-year registered claims by kind of insurer and state, as stored."""
    rows = claims_rows(latest_year(ledger.select(DATE, KEY, "descricao", AMOUNT)), pattern)
    totals = rows.groupBy(KEY).agg(F.sum(AMOUNT).alias("t"))
    named = join_registry(totals, registry, ("modalidade", "uf"))
    return named.groupBy("modalidade", "uf").agg(
        F.count(F.lit(1)).alias("n_insurers"),
        F.sum("t").cast("decimal(28,2)").alias("total_despesas_ano"))


def unregistered_ledger_insurers(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Ledger insurers absent from the registry, with their rows and date span."""
    per_key = ledger.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"))
    return per_key.join(registry.select(KEY), on=KEY, how="left_anti")


def ledger_quality_by_file(ledger: DataFrame, pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Row, repeat, null and claims counts per (source file, load).

    Exact repeats are found by grouping on all eight columns first; that
    level spreads well even when one file dominates, and the second level
    then works on the distinct rows, with a small sum per file in each task.
    """
    distinct_rows = dealt_by(ledger, *LEDGER_COLUMNS).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("c"))

    def nulls(col: str):
        return F.sum(F.when(F.col(col).isNull(), F.col("c")).otherwise(0))

    return distinct_rows.groupBy("source_file", "loaded_at").agg(
        F.sum("c").alias("n_rows"),
        (F.sum("c") - F.count(F.lit(1))).alias("n_repeats"),
        nulls(DATE).alias("n_null_date"),
        nulls(KEY).alias("n_null_insurer"),
        nulls("cd_conta_contabil").alias("n_null_account"),
        nulls("descricao").alias("n_null_description"),
        nulls("saldo_inicial").alias("n_null_opening"),
        nulls(AMOUNT).alias("n_null_closing"),
        F.sum(F.when(matches_claims("descricao", pattern), F.col("c")).otherwise(0)).alias("n_claims"),
    )


def current_rows(ledger: DataFrame) -> DataFrame:
    """Rows of the latest load of each account key (nulls in the key match
    each other), with exact repeats collapsed.

    The latest load per key is a map-side combined aggregation (one small row
    per key and task, however many rows a key has); the rows are matched to
    it with a null-safe join, which adaptive execution splits when a key is
    hot; the distinct is combined map-side as well.
    """
    latest = ledger.groupBy(*ACCOUNT_KEY).agg(F.max("loaded_at").alias("_latest"))
    cond = [ledger[k].eqNullSafe(latest[k]) for k in ACCOUNT_KEY] + [ledger["loaded_at"] == latest["_latest"]]
    kept = ledger.join(latest, cond, "left_semi")
    return kept.select(*LEDGER_COLUMNS).dropDuplicates(LEDGER_COLUMNS)


def merge_loads(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Merge new loads into a current ledger: a later load of an account key
    replaces its earlier rows. Merging a load twice changes nothing, and
    merging loads one at a time equals merging them all at once."""
    base = loads.select(*LEDGER_COLUMNS)
    if current is not None:
        base = current.select(*LEDGER_COLUMNS).unionByName(base)
    return current_rows(base)


def claims_development(ledger: DataFrame, pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """How each reporting date's claims total changed from load to load.

    After a load, an account counts with the rows of its latest load so far.
    So every load of an account adds what its rows hold and takes out what
    the account's load before held; the total is the running sum of these
    differences, and no load's state is ever built as a whole.
    """
    rows = dealt_by(ledger.where(F.col(DATE).isNotNull()).select(*LEDGER_COLUMNS), *ACCOUNT_KEY).distinct()
    claim = matches_claims("descricao", pattern) & F.col(KEY).isNotNull()
    zero = F.lit(0).cast("decimal(28,2)")
    per_load = rows.groupBy(*ACCOUNT_KEY, "loaded_at").agg(
        F.coalesce(F.sum(F.when(claim, F.col(AMOUNT))), zero).alias("total"),
        F.count(F.when(claim, F.col(AMOUNT))).alias("amounts"), F.count(F.when(claim, 1)).alias("rows"))
    before = Window.partitionBy(*ACCOUNT_KEY).orderBy("loaded_at")
    moves = per_load.select(DATE, KEY, "loaded_at", *[
        (F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("total", "amounts", "rows")])
    # An insurer counts while it has any claims rows, and so comes or goes with a load.
    per_insurer = moves.groupBy(DATE, KEY, "loaded_at").agg(*[F.sum(c).alias(c) for c in ("total", "amounts", "rows")])
    in_time = Window.partitionBy(DATE, KEY).orderBy("loaded_at")
    there = per_insurer.withColumn("there", (F.sum("rows").over(in_time) > 0).cast("int"))
    steps = there.withColumn("insurers", F.col("there") - F.coalesce(F.lag("there").over(in_time), F.lit(0))) \
        .groupBy(DATE, "loaded_at").agg(*[F.sum(c).alias(c) for c in ("total", "amounts", "insurers")])
    loads = Window.partitionBy(DATE).orderBy("loaded_at")
    states = steps.select(DATE, "loaded_at", F.when(F.sum("amounts").over(loads) > 0, F.sum("total").over(loads))
                          .cast("decimal(28,2)").alias("total_despesas"), F.sum("insurers").over(loads).alias("n_insurers"))
    change = F.col("total_despesas") - F.lag("total_despesas").over(loads)
    return states.withColumn("change", change.cast("decimal(29,2)"))
