"""Loading downloaded CSV files: decode, sanitize, profile, validate, store.

Jobs read the ``csv_lines`` table (one row per physical line of a downloaded
file). Outputs that must be stored go under the session's shared folder
(``spark.checkpoint.dir``) as replaceable tables or byte-exact files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import basename
from ledgerflow.operators import csvfiles
from ledgerflow.session import job_dir, run_id
from ledgerflow.sources.files import store_manifest, write_text_files
from ledgerflow.sources.tables import layout_by, materialize, read_table, replace_and_read

def decode_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded line's bytes as Latin-1 text, as the loader reads them."""
    return csvfiles.decode_lines(read_table(spark, data_dir, "csv_lines"))




def csv_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file profile before loading: size, blanks, encoding signs, line ends, header."""
    return csvfiles.profile_files(read_table(spark, data_dir, "csv_lines"))


def clean_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitized ledger lines; also writes one cleaned UTF-8 file per input file.

    The files go to a new folder under the shared folder; inputs are never
    overwritten.
    """
    clean = materialize(csvfiles.clean_ledger_lines(read_table(spark, data_dir, "csv_lines")))
    export_clean_ledger_files(clean, job_dir(spark, "clean_ledger_lines", run_id()))
    return clean


def export_clean_ledger_files(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write each cleaned file, lines in ``line_no`` order, LF-terminated."""
    manifest = write_text_files(clean, key="file_path", order=["line_no"], text="line",
                                out_dir=out_dir)
    return store_manifest(manifest, out_dir)


def load_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated load of every ledger file line.

    Accepted rows become the ledger table (partitioned by reporting date,
    replaced on rerun); rejected lines are kept aside with their reason.
    Returns every parsed line with ``ok`` and ``error``.
    """
    parsed = csvfiles.load_ledger_lines(read_table(spark, data_dir, "csv_lines"))
    lines, _ = store_ledger_load(spark, parsed, job_dir(spark, "load_ledger_files"))
    return lines


def store_ledger_load(spark: SparkSession, parsed: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store every parsed line once, partitioned by ``ok`` (the ``ok=false``
    partition is the quarantine, with reasons), then write the accepted rows
    as the ledger table. Returns ``(lines, ledger)``, both read back."""
    lines = replace_and_read(spark, f"{root}/lines", parsed, partition_by=["ok"])
    accepted = lines.where(F.col("ok")).select(
        *csvfiles.LEDGER_FIELDS, basename("file_path").alias("source_file"),
        F.current_timestamp().alias("loaded_at"))
    table = replace_and_read(spark, f"{root}/ledger", layout_by(accepted, "data_referencia"),
                             partition_by=["data_referencia"], sort_within=["registro_ans"])
    return lines, table


def load_registry_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated load of the registry exports (Latin-1, never sanitized).

    Rejected lines go to a quarantine table; the files whose keys are null
    or repeated are not loaded into the registry table.
    """
    parsed = csvfiles.parse_registry_lines(read_table(spark, data_dir, "csv_lines"))
    store_registry_load(spark, parsed, job_dir(spark, "load_registry_exports"))
    return parsed.drop("error")


def store_registry_load(spark: SparkSession, parsed: DataFrame, root: str) -> DataFrame:
    """Store every parsed line once, partitioned by ``ok`` (the quarantine is
    ``ok=false``), record the key violations, and write the registry from
    the files that pass the primary-key check."""
    lines = replace_and_read(spark, f"{root}/lines", parsed, partition_by=["ok"])
    violations = replace_and_read(spark, f"{root}/failed_files", csvfiles.registry_key_violations(lines))
    good = lines.where(F.col("ok")).join(violations.select("file_path").distinct(),
                                         on="file_path", how="left_anti")
    names = [n for n, _ in csvfiles.REGISTRY_FIELDS]
    return replace_and_read(spark, f"{root}/operadoras", good.select(*names))


def registry_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated registration numbers that fail an export's load."""
    parsed = csvfiles.parse_registry_lines(read_table(spark, data_dir, "csv_lines"))
    return csvfiles.registry_key_violations(parsed)


def ledger_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why ledger lines fail the typed load: rejected lines per file and reason."""
    return csvfiles.rejects_by_reason(csvfiles.load_ledger_lines(read_table(spark, data_dir, "csv_lines")))
