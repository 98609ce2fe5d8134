"""The ledger as CSV files for other databases to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.csvfiles import LEDGER_FIELDS
from ledgerflow.session import job_dir, run_id
from ledgerflow.sources.shared_files import write_csv
from ledgerflow.sources.tables import read_table


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CSV per reporting date, with its records (the header included) and bytes.

    Rows without a date are in ``undated.csv``. Rows are sorted by all their
    fields, so an unchanged ledger gives the same bytes again.
    """
    ledger = read_table(spark, data_dir, "ledger").select(
        F.coalesce(F.col("data_referencia").cast("string"), F.lit("undated")).alias("file"), *LEDGER_FIELDS)
    order = ["registro_ans", "cd_conta_contabil", "descricao", "saldo_inicial", "saldo_final"]
    manifest = write_csv(ledger, job_dir(spark, "export_ledger_csv", run_id()), key="file", order=order)
    return manifest.select(F.concat("key", F.lit(".csv")).alias("file"), "n_records", "n_bytes")


# Three bytes are the byte-order mark, 83 the header's; a record has five separators and a line end.
EXPORT_LEDGER_CSV_SQL = r"""
WITH fields AS (
  SELECT data_referencia AS d, unnest([CAST(data_referencia AS VARCHAR), CAST(registro_ans AS VARCHAR), cd_conta_contabil,
    descricao, CAST(saldo_inicial AS VARCHAR), CAST(saldo_final AS VARCHAR)]) AS v
  FROM ledger),
sizes AS (
  SELECT d, coalesce(octet_length(encode(CASE WHEN regexp_matches(v, '[;"\r\n]')
    THEN '"' || replace(v, '"', '""') || '"' ELSE v END)), 0) + 1 AS n
  FROM fields)
SELECT coalesce(CAST(d AS VARCHAR), 'undated') || '.csv' AS file, count(*) // 6 + 1 AS n_records,
       CAST(sum(n) AS BIGINT) + 3 + 83 AS n_bytes
FROM sizes GROUP BY d
"""
