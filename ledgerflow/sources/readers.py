"""Readers for raw files: whole files as binary rows, and text files as
numbered raw lines in the shape of the ``csv_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_files(spark: SparkSession, path: str, glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """Downloaded documents and archives as rows ``(path, content, length,
    modificationTime)``; one row per file (Spark's binary file source, so
    a file must stay under 2 GiB)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def read_lines(spark: SparkSession, path: str, glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """Every physical line of text files as ``(file_path, line_no, raw)``.

    Lines are split on LF only, so a CR before it stays in ``raw``; ``raw``
    holds the line's bytes whatever their encoding (decode with
    :func:`ledgerflow.functions.text.latin1` or ``decode``). A trailing
    newline does not make an extra line; an empty file gives no rows.

    Numbering is two-level: a file is read in splits, lines are numbered
    within their split in read order, and each split is offset by the
    lines of the earlier splits of the same file (a running sum over one row
    per split). A large file is therefore numbered by many tasks.
    """
    reader = spark.read.option("lineSep", "\n").option("wholetext", "false")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").cast("binary").alias("raw"))
    within = Window.partitionBy("file_path", "_block").orderBy("_seq")
    numbered = raw.withColumn("_r", F.row_number().over(within) - 1)
    sizes = numbered.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_path", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, ["file_path", "_block"])
            .select("file_path", (F.col("_off") + F.col("_r")).cast("long").alias("line_no"), "raw"))
