"""Ledger report operators: period scoping, registry join, totals, rankings.

Plans built from these stay inside the JVM: a scalar subquery finds the
latest date once, aggregation is partial (map-side) then final, the registry
is joined after aggregation so the join sees one row per insurer, and top-k
runs as ``TakeOrderedAndProject`` instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.claims import CLAIMS_PATTERN, matches_claims

DATE = "data_referencia"
KEY = "registro_ans"
AMOUNT = "saldo_final"


def max_date(ledger: DataFrame, date_col: str = DATE) -> DataFrame:
    """One row: the latest non-null date and its calendar year (nulls on empty input)."""
    d = F.max(date_col)
    return ledger.agg(d.alias("data_max"), F.year(d).alias("ano_max"))


def latest_date_value(ledger: DataFrame, date_col: str = DATE) -> Column:
    """Scalar subquery column holding the ledger's latest date."""
    return ledger.select(F.max(date_col)).scalar()


def latest_period(ledger: DataFrame, date_col: str = DATE) -> DataFrame:
    """Rows on the latest date. The maximum is taken over the whole ledger,
    before any other filter."""
    return ledger.where(F.col(date_col) == latest_date_value(ledger, date_col))


def latest_year(ledger: DataFrame, date_col: str = DATE) -> DataFrame:
    """Rows in the calendar year of the latest date (a partial year counts as it is).

    The year test is written as a date range so that it prunes partitions
    and reaches the Parquet reader as a pushed filter.
    """
    d = latest_date_value(ledger, date_col)
    start = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return ledger.where((F.col(date_col) >= start) & (F.col(date_col) < F.add_months(start, 12)))


def claims_rows(ledger: DataFrame, pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Rows whose description matches the claims pattern."""
    return ledger.where(matches_claims("descricao", pattern))


def sum_by_key(df: DataFrame, keys: list[str], alias: str, value: str = AMOUNT,
               count_alias: str | None = None) -> DataFrame:
    """Exact decimal sum per key group, nulls skipped (null when all are null)."""
    aggs = [F.sum(value).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def join_registry(totals: DataFrame, registry: DataFrame, columns: tuple[str, ...] = ("razao_social",),
                  how: str = "inner", key: str | list[str] = KEY) -> DataFrame:
    """Attach registry columns by key. Inner drops null and unregistered keys.

    No broadcast hint: the planner broadcasts the registry when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both
    sides otherwise.
    """
    reg = registry.select(*([key] if isinstance(key, str) else key), *columns)
    return totals.join(reg, on=key, how=how)


def union_periods(*frames: DataFrame) -> DataFrame:
    """Append period tables into one ledger, keeping every row (UNION ALL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def top_k(df: DataFrame, by: str, k: int = 10, tie_break: str = KEY) -> DataFrame:
    """The k rows with the largest ``by``: descending, nulls first, ties by key."""
    return df.orderBy(F.col(by).desc_nulls_first(), F.col(tie_break).asc()).limit(k)


def rank_within(df: DataFrame, group: str | list[str], by: str, k: int = 10, tie_break: str = KEY) -> DataFrame:
    """Top k per group with a 1-based ``rank``; the limit is pushed below the
    window shuffle as a partial per-partition limit."""
    w = Window.partitionBy(group).orderBy(F.col(by).desc_nulls_first(), F.col(tie_break).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_expenses(ledger: DataFrame, registry: DataFrame, scope, alias: str,
                 k: int = 10, pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Top-k registered insurers by claims total over the rows ``scope`` keeps."""
    rows = claims_rows(scope(ledger.select(DATE, KEY, "descricao", AMOUNT)), pattern)
    totals = sum_by_key(rows.where(F.col(KEY).isNotNull()), [KEY], alias)
    named = join_registry(totals, registry)
    return top_k(named, alias, k).select(KEY, "razao_social", alias)


def top_expenses_latest_quarter(ledger: DataFrame, registry: DataFrame, k: int = 10,
                                pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """The k registered insurers with the largest claims total on the latest date."""
    return top_expenses(ledger, registry, latest_period, "total_despesas", k, pattern)


def top_expenses_latest_year(ledger: DataFrame, registry: DataFrame, k: int = 10,
                             pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """The k registered insurers with the largest claims total over the latest year."""
    return top_expenses(ledger, registry, latest_year, "total_despesas_ano", k, pattern)


def claims_by_insurer_quarter(ledger: DataFrame, pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Claims total and row count per insurer and reporting date."""
    rows = claims_rows(ledger.select(DATE, KEY, "descricao", AMOUNT), pattern)
    rows = rows.where(F.col(KEY).isNotNull() & F.col(DATE).isNotNull())
    return rows.groupBy(KEY, DATE).agg(F.sum(AMOUNT).alias("total_despesas"),
                                       F.count(F.lit(1)).alias("n_rows"))


def claims_by_insurer_year(ledger: DataFrame, pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Claims total, distinct quarters and rows per insurer and calendar year.

    Two-level aggregation: per (insurer, date) first, which also makes the
    distinct-quarter count a plain count of the second level.
    """
    per_q = claims_by_insurer_quarter(ledger, pattern)
    return per_q.groupBy(KEY, F.year(DATE).alias("ano")).agg(
        F.sum("total_despesas").cast("decimal(28,2)").alias("total_despesas_ano"),
        F.count(F.lit(1)).alias("n_quarters"),
        F.sum("n_rows").alias("n_rows"),
    )


def top_expenses_every_quarter(ledger: DataFrame, registry: DataFrame, k: int = 10,
                               pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """The top-k ranking of registered insurers for every reporting date."""
    totals = claims_by_insurer_quarter(ledger, pattern).drop("n_rows")
    named = join_registry(totals, registry)
    ranked = rank_within(named, DATE, "total_despesas", k)
    return ranked.select(DATE, F.col("rank").cast("int").alias("rank"), KEY, "razao_social",
                         "total_despesas")


def top_expenses_every_year(ledger: DataFrame, registry: DataFrame, k: int = 10,
                            pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """The top-k ranking of registered insurers for every calendar year."""
    per_q = claims_by_insurer_quarter(ledger, pattern)
    totals = per_q.groupBy(KEY, F.year(DATE).alias("ano")).agg(
        F.sum("total_despesas").cast("decimal(28,2)").alias("total_despesas_ano"))
    named = join_registry(totals, registry)
    ranked = rank_within(named, "ano", "total_despesas_ano", k)
    return ranked.select("ano", F.col("rank").cast("int").alias("rank"), KEY, "razao_social",
                         "total_despesas_ano")
