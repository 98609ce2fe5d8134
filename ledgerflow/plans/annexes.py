"""The exported procedure lists read back as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import basename, parse_csv_fields
from ledgerflow.operators.csvfiles import join_quoted_lines
from ledgerflow.plans.documents import export_annex_csv, write_annex_csv_files
from ledgerflow.session import job_dir, run_id
from ledgerflow.sources.readers import read_lines
from ledgerflow.sources.tables import replace_and_read, stored


def read_annex_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Records of the UTF-8 ``;`` files in ``folder``, and the files that can't be read.

    The first has ``file_path, record_no`` (0 for the header) and ``cells``,
    an empty field as null; the second ``file_path`` and ``error``.
    """
    text = F.decode("raw", "UTF-8")
    bare = F.when(F.col("line_no") == 0, F.regexp_replace(text, "^\\uFEFF", "")).otherwise(text)
    records = stored(join_quoted_lines(read_lines(spark, folder, "*.csv").select("file_path", "line_no", bare.alias("line"))),
                     "annex-records")
    # A quoted empty field is an empty text elsewhere; here both mean no value.
    cells = F.transform(parse_csv_fields("line"), lambda v: F.nullif(v, F.lit("")))
    broken = records.where("NOT closed").select("file_path", F.lit("a quote is left open").alias("error")).distinct()
    return records.where("closed").select("file_path", "record_no", cells.alias("cells")), broken


def load_annex_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's table as a CSV file, then load the files: one row
    per record after the header. Files that can't be read are stored aside."""
    out = job_dir(spark, "load_annex_exports", run_id())
    written = write_annex_csv_files(export_annex_csv(spark, data_dir), out)
    records, broken = read_annex_files(spark, out)
    replace_and_read(spark, f"{job_dir(spark, 'load_annex_exports')}/rejected_files", broken)
    # Paths come back from Spark as URIs, with some characters escaped.
    name = F.url_decode(F.replace(basename("file_path"), F.lit("+"), F.lit("%2B")))
    docs = written.where("error IS NULL").select(F.col("key").alias("doc"), basename("path").alias("_name"))
    return records.where("record_no > 0").withColumn("_name", name).join(docs, "_name").select("doc", "record_no", "cells")
