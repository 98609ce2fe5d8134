"""Claims reports over the loaded ledger and the insurer registry.

Each job takes ``(spark, data_dir)``, reads the ``ledger`` and ``operadoras``
tables there and returns a DataFrame. The ``*_SQL`` constants state the same
result as plain SQL over tables of those names; the tests run them on DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import audit, ledger
from ledgerflow.sources.tables import read_table

_LIKE = "'%EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS%MEDICO HOSPITALAR%'"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ledger"), read_table(spark, data_dir, "operadoras")


def latest_reporting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's latest date and its year: the scope of the two flagship reports."""
    return ledger.max_date(read_table(spark, data_dir, "ledger"))


LATEST_REPORTING_DATE_SQL = """
SELECT max(data_referencia) AS data_max, CAST(year(max(data_referencia)) AS INTEGER) AS ano_max
FROM ledger
"""


def top_expenses_latest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: ten registered insurers with the largest claims on the latest date."""
    return ledger.top_expenses_latest_quarter(*_tables(spark, data_dir))


TOP_EXPENSES_LATEST_QUARTER_SQL = f"""
SELECT l.registro_ans, o.razao_social, sum(l.saldo_final) AS total_despesas
FROM ledger l JOIN operadoras o ON o.registro_ans = l.registro_ans
WHERE l.data_referencia = (SELECT max(data_referencia) FROM ledger)
  AND l.descricao ILIKE {_LIKE}
GROUP BY l.registro_ans, o.razao_social
ORDER BY total_despesas DESC NULLS FIRST, l.registro_ans
LIMIT 10
"""


def top_expenses_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten registered insurers with the largest claims over the latest calendar year."""
    return ledger.top_expenses_latest_year(*_tables(spark, data_dir))


TOP_EXPENSES_LATEST_YEAR_SQL = f"""
SELECT l.registro_ans, o.razao_social, sum(l.saldo_final) AS total_despesas_ano
FROM ledger l JOIN operadoras o ON o.registro_ans = l.registro_ans
WHERE year(l.data_referencia) = (SELECT year(max(data_referencia)) FROM ledger)
  AND l.descricao ILIKE {_LIKE}
GROUP BY l.registro_ans, o.razao_social
ORDER BY total_despesas_ano DESC NULLS FIRST, l.registro_ans
LIMIT 10
"""


def top_expenses_every_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship ranking for every reporting date."""
    return ledger.top_expenses_every_quarter(*_tables(spark, data_dir))


TOP_EXPENSES_EVERY_QUARTER_SQL = f"""
WITH t AS (
  SELECT l.data_referencia, l.registro_ans, o.razao_social, sum(l.saldo_final) AS total_despesas
  FROM ledger l JOIN operadoras o ON o.registro_ans = l.registro_ans
  WHERE l.data_referencia IS NOT NULL AND l.descricao ILIKE {_LIKE}
  GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY data_referencia
         ORDER BY total_despesas DESC NULLS FIRST, registro_ans) AS INTEGER) AS rank FROM t)
SELECT data_referencia, rank, registro_ans, razao_social, total_despesas FROM r WHERE rank <= 10
"""


def top_expenses_every_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly ranking for every calendar year."""
    return ledger.top_expenses_every_year(*_tables(spark, data_dir))


TOP_EXPENSES_EVERY_YEAR_SQL = f"""
WITH t AS (
  SELECT CAST(year(l.data_referencia) AS INTEGER) AS ano, l.registro_ans, o.razao_social,
         sum(l.saldo_final) AS total_despesas_ano
  FROM ledger l JOIN operadoras o ON o.registro_ans = l.registro_ans
  WHERE l.data_referencia IS NOT NULL AND l.descricao ILIKE {_LIKE}
  GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano
         ORDER BY total_despesas_ano DESC NULLS FIRST, registro_ans) AS INTEGER) AS rank FROM t)
SELECT ano, rank, registro_ans, razao_social, total_despesas_ano FROM r WHERE rank <= 10
"""


def claims_by_insurer_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims total per insurer and reporting date over the whole history."""
    return ledger.claims_by_insurer_quarter(read_table(spark, data_dir, "ledger"))


CLAIMS_BY_INSURER_QUARTER_SQL = f"""
SELECT registro_ans, data_referencia, sum(saldo_final) AS total_despesas, count(*) AS n_rows
FROM ledger
WHERE descricao ILIKE {_LIKE} AND registro_ans IS NOT NULL AND data_referencia IS NOT NULL
GROUP BY 1, 2
"""


def claims_by_insurer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims total per insurer and calendar year: the yearly fact table."""
    return ledger.claims_by_insurer_year(read_table(spark, data_dir, "ledger"))


CLAIMS_BY_INSURER_YEAR_SQL = f"""
SELECT registro_ans, CAST(year(data_referencia) AS INTEGER) AS ano,
       sum(saldo_final) AS total_despesas_ano, count(DISTINCT data_referencia) AS n_quarters,
       count(*) AS n_rows
FROM ledger
WHERE descricao ILIKE {_LIKE} AND registro_ans IS NOT NULL AND data_referencia IS NOT NULL
GROUP BY 1, 2
"""


def claims_leaf_accounts_latest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-quarter claims counting only the most detailed matching accounts."""
    return audit.claims_leaf_accounts_latest_quarter(*_tables(spark, data_dir))


CLAIMS_LEAF_ACCOUNTS_LATEST_QUARTER_SQL = f"""
WITH r AS (
  SELECT l.* FROM ledger l
  WHERE l.data_referencia = (SELECT max(data_referencia) FROM ledger)
    AND l.descricao ILIKE {_LIKE}
    AND l.registro_ans IN (SELECT registro_ans FROM operadoras)
    AND l.cd_conta_contabil IS NOT NULL)
SELECT registro_ans, sum(saldo_final) AS total_leaf, count(DISTINCT cd_conta_contabil) AS n_accounts
FROM r
WHERE NOT EXISTS (
  SELECT 1 FROM r r2
  WHERE r2.registro_ans = r.registro_ans
    AND length(r2.cd_conta_contabil) > length(r.cd_conta_contabil)
    AND starts_with(r2.cd_conta_contabil, r.cd_conta_contabil))
GROUP BY registro_ans
"""


def claims_by_account_latest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which account codes feed the flagship totals on the latest date."""
    return audit.claims_by_account_latest_quarter(*_tables(spark, data_dir))


CLAIMS_BY_ACCOUNT_LATEST_QUARTER_SQL = f"""
SELECT cd_conta_contabil, count(*) AS n_rows, count(DISTINCT registro_ans) AS n_insurers,
       sum(saldo_final) AS total
FROM ledger
WHERE data_referencia = (SELECT max(data_referencia) FROM ledger)
  AND descricao ILIKE {_LIKE}
  AND registro_ans IN (SELECT registro_ans FROM operadoras)
GROUP BY cd_conta_contabil
"""


def claims_by_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which account codes carry the claims, date by date, over the whole ledger."""
    return audit.claims_by_account_history(read_table(spark, data_dir, "ledger"))


CLAIMS_BY_ACCOUNT_HISTORY_SQL = f"""
SELECT cd_conta_contabil, data_referencia, count(*) AS n_rows, count(DISTINCT registro_ans) AS n_insurers,
       sum(saldo_final) AS total
FROM ledger
WHERE descricao ILIKE {_LIKE} AND data_referencia IS NOT NULL
GROUP BY 1, 2
"""


def claims_quarter_over_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each insurer's claims total against the previous quarter."""
    return audit.claims_quarter_over_quarter(read_table(spark, data_dir, "ledger"))


CLAIMS_QUARTER_OVER_QUARTER_SQL = f"""
WITH t AS ({CLAIMS_BY_INSURER_QUARTER_SQL})
SELECT t.registro_ans, t.data_referencia, t.total_despesas, p.total_despesas AS total_anterior,
       t.total_despesas - p.total_despesas AS variacao
FROM t LEFT JOIN t p
  ON p.registro_ans = t.registro_ans
 AND p.data_referencia = CAST(t.data_referencia - INTERVAL 3 MONTH AS DATE)
"""


def claims_market_share_latest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered insurer's share of the latest date's claims."""
    return audit.claims_market_share_latest_quarter(*_tables(spark, data_dir))


CLAIMS_MARKET_SHARE_LATEST_QUARTER_SQL = f"""
WITH t AS (
  SELECT l.registro_ans, o.razao_social, sum(l.saldo_final) AS total_despesas
  FROM ledger l JOIN operadoras o ON o.registro_ans = l.registro_ans
  WHERE l.data_referencia = (SELECT max(data_referencia) FROM ledger)
    AND l.descricao ILIKE {_LIKE}
  GROUP BY 1, 2)
SELECT registro_ans, razao_social, total_despesas,
       CAST(total_despesas AS DOUBLE) / NULLIF(CAST((SELECT sum(total_despesas) FROM t) AS DOUBLE), 0)
         AS share
FROM t
"""


def claims_by_modality_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-year claims by kind of insurer and state."""
    return audit.claims_by_modality_state(*_tables(spark, data_dir))


CLAIMS_BY_MODALITY_STATE_SQL = f"""
SELECT o.modalidade, o.uf, count(DISTINCT l.registro_ans) AS n_insurers,
       sum(l.saldo_final) AS total_despesas_ano
FROM ledger l JOIN operadoras o ON o.registro_ans = l.registro_ans
WHERE year(l.data_referencia) = (SELECT year(max(data_referencia)) FROM ledger)
  AND l.descricao ILIKE {_LIKE}
GROUP BY 1, 2
"""


def missing_reports_latest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered insurers that filed nothing for the latest date."""
    return audit.missing_reports_latest_quarter(*_tables(spark, data_dir))


MISSING_REPORTS_LATEST_QUARTER_SQL = """
SELECT o.registro_ans, o.razao_social,
       (SELECT max(l2.data_referencia) FROM ledger l2 WHERE l2.registro_ans = o.registro_ans) AS last_date
FROM operadoras o
WHERE (SELECT max(data_referencia) FROM ledger) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.registro_ans = o.registro_ans
                  AND l.data_referencia = (SELECT max(data_referencia) FROM ledger))
"""


def unregistered_ledger_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger insurers the registry lacks, which the reports silently drop."""
    return audit.unregistered_ledger_insurers(*_tables(spark, data_dir))


UNREGISTERED_LEDGER_INSURERS_SQL = """
SELECT registro_ans, count(*) AS n_rows, min(data_referencia) AS first_date,
       max(data_referencia) AS last_date
FROM ledger
WHERE registro_ans IS NOT NULL AND registro_ans NOT IN (SELECT registro_ans FROM operadoras)
GROUP BY registro_ans
"""


def claims_pattern_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions the claims pattern misses only through accents, spacing or case."""
    return audit.claims_pattern_misses(read_table(spark, data_dir, "ledger"))


def ledger_account_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of (account code, description) pairs and their usage."""
    return audit.ledger_account_catalog(read_table(spark, data_dir, "ledger"))


LEDGER_ACCOUNT_CATALOG_SQL = """
SELECT cd_conta_contabil, descricao, count(*) AS n_rows, count(DISTINCT registro_ans) AS n_insurers,
       min(data_referencia) AS first_date, max(data_referencia) AS last_date
FROM ledger
GROUP BY cd_conta_contabil, descricao
"""


def restated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts loaded more than once: first against latest load."""
    return audit.restated_balances(read_table(spark, data_dir, "ledger"))


RESTATED_BALANCES_SQL = """
WITH k AS (
  SELECT data_referencia, registro_ans, cd_conta_contabil, loaded_at, sum(saldo_final) AS t
  FROM ledger
  WHERE data_referencia IS NOT NULL AND registro_ans IS NOT NULL AND cd_conta_contabil IS NOT NULL
  GROUP BY 1, 2, 3, 4),
g AS (
  SELECT data_referencia, registro_ans, cd_conta_contabil, count(*) AS n_loads,
         min(loaded_at) AS first_load, max(loaded_at) AS last_load
  FROM k GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT g.*, f.t AS first_total, l.t AS last_total, l.t - f.t AS change
FROM g
JOIN k f ON f.data_referencia = g.data_referencia AND f.registro_ans = g.registro_ans
        AND f.cd_conta_contabil = g.cd_conta_contabil AND f.loaded_at = g.first_load
JOIN k l ON l.data_referencia = g.data_referencia AND l.registro_ans = g.registro_ans
        AND l.cd_conta_contabil = g.cd_conta_contabil AND l.loaded_at = g.last_load
"""


def ledger_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, repeat, null and claims counts per source file and load."""
    return audit.ledger_quality_by_file(read_table(spark, data_dir, "ledger"))


LEDGER_QUALITY_BY_FILE_SQL = f"""
WITH d AS (SELECT source_file, loaded_at, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ledger)
           GROUP BY 1, 2)
SELECT l.source_file, l.loaded_at, count(*) AS n_rows, count(*) - any_value(d.n_distinct) AS n_repeats,
       count(*) FILTER (WHERE data_referencia IS NULL) AS n_null_date,
       count(*) FILTER (WHERE registro_ans IS NULL) AS n_null_insurer,
       count(*) FILTER (WHERE cd_conta_contabil IS NULL) AS n_null_account,
       count(*) FILTER (WHERE descricao IS NULL) AS n_null_description,
       count(*) FILTER (WHERE saldo_inicial IS NULL) AS n_null_opening,
       count(*) FILTER (WHERE saldo_final IS NULL) AS n_null_closing,
       count(*) FILTER (WHERE descricao ILIKE {_LIKE}) AS n_claims
FROM ledger l JOIN d ON d.source_file = l.source_file AND d.loaded_at = l.loaded_at
GROUP BY 1, 2
"""


def claims_development_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reporting date's claims total after every load, as late filings and restatements came in."""
    return audit.claims_development(read_table(spark, data_dir, "ledger"))


CLAIMS_DEVELOPMENT_BY_LOAD_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ledger WHERE data_referencia IS NOT NULL),
loads AS (SELECT DISTINCT data_referencia, loaded_at AS state FROM d),
s AS (SELECT d.*, state, max(d.loaded_at) OVER (
        PARTITION BY d.data_referencia, state, registro_ans, cd_conta_contabil) AS latest
      FROM loads JOIN d ON d.data_referencia = loads.data_referencia AND d.loaded_at <= state),
t AS (SELECT data_referencia, state AS loaded_at,
        CAST(sum(saldo_final) FILTER (claim AND registro_ans IS NOT NULL) AS DECIMAL(28,2)) AS total_despesas,
        count(DISTINCT registro_ans) FILTER (claim) AS n_insurers
      FROM (SELECT *, coalesce(descricao ILIKE {_LIKE}, false) AS claim FROM s WHERE loaded_at = latest)
      GROUP BY ALL)
SELECT *, total_despesas - lag(total_despesas) OVER (PARTITION BY data_referencia ORDER BY loaded_at) AS change FROM t
"""
