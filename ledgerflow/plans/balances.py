"""Balance reports over the ledger table, with SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import balances
from ledgerflow.sources.tables import read_table

# Latest load of each date, insurer and account, exact repeats once.
_CURRENT = """
WITH marked AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY data_referencia, registro_ans, cd_conta_contabil) AS latest
  FROM ledger
  WHERE data_referencia IS NOT NULL AND registro_ans IS NOT NULL AND cd_conta_contabil IS NOT NULL),
rows AS (SELECT DISTINCT * FROM marked WHERE loaded_at = latest),
totals AS (
  SELECT data_referencia, registro_ans, cd_conta_contabil, sum(saldo_inicial) AS opening, sum(saldo_final) AS closing
  FROM rows GROUP BY ALL)
"""


def account_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a parent account's balance differs from the sum of its direct children."""
    return balances.account_rollup_check(read_table(spark, data_dir, "ledger"))


ACCOUNT_ROLLUP_CHECK_SQL = _CURRENT + """,
linked AS (
  SELECT c.data_referencia, c.registro_ans, c.closing, p.cd_conta_contabil,
         row_number() OVER (PARTITION BY c.data_referencia, c.registro_ans, c.cd_conta_contabil
                            ORDER BY length(p.cd_conta_contabil) DESC) AS nearest
  FROM totals c JOIN totals p ON p.data_referencia = c.data_referencia AND p.registro_ans = c.registro_ans
   AND p.cd_conta_contabil <> c.cd_conta_contabil AND starts_with(c.cd_conta_contabil, p.cd_conta_contabil)),
children AS (
  SELECT data_referencia, registro_ans, cd_conta_contabil, count(*) AS n_children, sum(closing) AS children_total
  FROM linked WHERE nearest = 1 GROUP BY ALL)
SELECT data_referencia, registro_ans, cd_conta_contabil, closing AS own_total, n_children, children_total,
       closing - children_total AS difference
FROM totals JOIN children USING (data_referencia, registro_ans, cd_conta_contabil)
"""


def opening_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each account opens a quarter with the balance it closed the one before."""
    return balances.opening_balance_check(read_table(spark, data_dir, "ledger"))


OPENING_BALANCE_CHECK_SQL = _CURRENT + """
SELECT t.registro_ans, t.cd_conta_contabil, t.data_referencia, t.opening, p.closing AS previous_closing,
       t.opening - p.closing AS difference
FROM totals t JOIN totals p ON p.registro_ans = t.registro_ans AND p.cd_conta_contabil = t.cd_conta_contabil
 AND p.data_referencia = t.data_referencia - INTERVAL 3 MONTH
"""


def loss_ratio_by_insurer_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of premium income each insurer spends on claims, for every date."""
    return balances.loss_ratio_by_insurer_quarter(read_table(spark, data_dir, "ledger"))


LOSS_RATIO_BY_INSURER_QUARTER_SQL = _CURRENT + """,
sides AS (
  SELECT registro_ans, data_referencia, sum(closing) FILTER (cd_conta_contabil = '41') AS claims,
         sum(closing) FILTER (cd_conta_contabil = '31') AS premiums
  FROM totals WHERE cd_conta_contabil IN ('41', '31') GROUP BY ALL)
SELECT *, CASE WHEN premiums > 0 THEN CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS loss_ratio FROM sides
"""
