"""Stored ledger tables: the full refresh, the analysts' denormalized copy,
and the current ledger merged from successive loads.

Tables live under the session's shared folder and are replaced atomically
(see :class:`ledgerflow.sources.tables.VersionedTable` and ``PartitionedTable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.operators import audit
from ledgerflow.session import job_dir
from ledgerflow.sources.tables import PartitionedTable, layout_by, read_table, replace_and_read
from ledgerflow.streaming.jobs import merge_ledger_stream, run_stream, table_stream
from ledgerflow.streaming.progress import kept_state

# Version of the merged ledger's stored layout, kept across runs; bump it
# when the layout changes so a rerun starts a new table.
MERGED_LAYOUT_VERSION = 2

LEDGER_LAYOUT = {"partition_by": ["data_referencia"], "sort_within": ["registro_ans", "descricao"]}


def replace_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-and-recreate of the stored ledger: partitioned by reporting date
    (the reports' date filters prune to their partitions), rows ordered by
    insurer and description within files (tight Parquet statistics for the
    insurer and description lookups). Returns the table read back."""
    ledger = read_table(spark, data_dir, "ledger")
    return store_ledger(spark, ledger, job_dir(spark, "ledger_table"))


def store_ledger(spark: SparkSession, ledger: DataFrame, root: str) -> DataFrame:
    # A few files per date instead of one small file per task and date,
    # without sending a whole date to one task.
    laid_out = layout_by(ledger, "data_referencia")
    return replace_and_read(spark, root, laid_out, **LEDGER_LAYOUT)


REPLACE_LEDGER_TABLE_SQL = "SELECT * FROM ledger"


def ledger_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with the insurer's name, kind and state, stored
    partitioned by reporting date and read back."""
    ledger = read_table(spark, data_dir, "ledger")
    registry = read_table(spark, data_dir, "operadoras")
    joined = layout_by(audit.ledger_with_registry(ledger, registry), "data_referencia")
    return replace_and_read(spark, job_dir(spark, "ledger_with_registry"), joined,
                            partition_by=["data_referencia"])


LEDGER_WITH_REGISTRY_SQL = """
SELECT l.*, o.razao_social, o.modalidade, o.uf FROM ledger l LEFT JOIN operadoras o USING (registro_ans)
"""


def current_ledger(spark: SparkSession, root: str, schema: T.StructType) -> PartitionedTable:
    """The stored ledger that loads are merged into, replaceable date by date."""
    names = audit.LEDGER_COLUMNS
    return PartitionedTable(spark, root, "data_referencia", T.StructType([schema[n] for n in names]), ("registro_ans",))


def upsert_ledger_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ledger: each account key keeps only its latest load.

    The merged table is kept between runs. A later run reads only ledger
    files that were added, and rewrites only the reporting dates they touch;
    it starts over if a file that was merged is changed or gone.
    """
    loads = table_stream(spark, data_dir, "ledger")
    with kept_state(spark, f"current_ledger-v{MERGED_LAYOUT_VERSION}", data_dir, "ledger") as base:
        table = current_ledger(spark, f"{base}/ledger", loads.schema)
        run_stream(merge_ledger_stream(spark, loads, table, f"{base}/checkpoint"))
    return table.read()


UPSERT_LEDGER_LOADS_SQL = """
WITH m AS (SELECT *, max(loaded_at) OVER (PARTITION BY data_referencia, registro_ans, cd_conta_contabil) AS mx
           FROM ledger)
SELECT DISTINCT data_referencia, registro_ans, cd_conta_contabil, descricao, saldo_inicial, saldo_final,
       source_file, loaded_at FROM m WHERE loaded_at = mx
"""
