"""Downloaded files: routing, unpacking, storing, bundling, and preparing the
typed ledger from the downloaded archives.

Jobs read the ``archives`` table (one row per downloaded file with its bytes).
"""

from __future__ import annotations

import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import basename
from ledgerflow.operators import archives, csvfiles
from ledgerflow.session import job_dir, run_id
from ledgerflow.sources.files import store_manifest, write_binary_files, write_zip_bundles
from ledgerflow.plans.ingest import store_ledger_load
from ledgerflow.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archives")


def route_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each download's route by extension: unpack, clean, or keep."""
    return archives.route(_files(spark, data_dir))


ROUTE_DOWNLOADS_SQL = """
SELECT path,
       CASE WHEN lower(path) LIKE '%.zip' THEN 'zip' WHEN lower(path) LIKE '%.csv' THEN 'csv'
            ELSE 'other' END AS kind,
       octet_length(content) AS n_bytes
FROM archives
"""


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of every downloaded ZIP; bad archives become error rows."""
    return archives.unpack(_files(spark, data_dir))


def unpack_stored_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the downloaded ZIPs as files, then unpack each with several tasks."""
    zips = _files(spark, data_dir).where(F.lower("path").endswith(".zip")) \
        .select("path", F.concat(F.sha2("path", 256), F.lit(".zip")).alias("name"), "content")
    out = job_dir(spark, "unpack_stored_archives", run_id())
    saved = store_manifest(write_binary_files(zips, name="name", content="content", out_dir=out, key="path"), out)
    return archives.unpack_stored(saved.select(F.col("key").alias("path"), F.col("path").alias("file")))


def latest_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving copy of every member file name across all downloads."""
    files = _files(spark, data_dir)
    return archives.latest_members(files, archives.unpack(files))


def store_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each base name's latest download in one folder and report it."""
    files = _files(spark, data_dir)
    plan = archives.store_plan(files)
    write_stored_files(files, plan, job_dir(spark, "store_downloads", run_id()))
    return plan


STORE_DOWNLOADS_SQL = """
SELECT name, arg_max(path, (fetched_at, path)) AS path,
       arg_max(octet_length(content), (fetched_at, path)) AS n_bytes, count(*) - 1 AS n_overwritten
FROM (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM archives)
GROUP BY name
"""


def write_stored_files(files: DataFrame, plan: DataFrame, out_dir: str) -> DataFrame:
    """Write the winning download of each name byte for byte."""
    winners = files.join(plan.select("path", "name"), "path", "left_semi") \
        .select("path", basename("path").alias("name"), "content")
    return store_manifest(write_binary_files(winners, name="name", content="content", out_dir=out_dir),
                          out_dir)


def bundle_downloads_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored ZIP per reporting-year folder; returns the member list."""
    files = _files(spark, data_dir)
    plan = archives.bundle_plan(files)
    write_year_bundles(files, plan, job_dir(spark, "bundle_downloads_by_year", run_id()))
    return plan.drop("path")


BUNDLE_DOWNLOADS_BY_YEAR_SQL = """
WITH y AS (
  SELECT path, fetched_at, octet_length(content) AS size,
         string_split(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/') AS segs
  FROM archives),
d AS (SELECT *, CASE WHEN len(segs) >= 2 AND regexp_full_match(segs[-2], '[0-9]{4}') THEN segs[-2] END AS year
      FROM y)
SELECT 'downloads_' || year || '.zip' AS bundle, regexp_extract(path, '[^/]*$') AS member,
       CAST(row_number() OVER (PARTITION BY year ORDER BY fetched_at, path) - 1 AS INTEGER) AS position, size
FROM d WHERE year IS NOT NULL
"""


def write_year_bundles(files: DataFrame, plan: DataFrame, out_dir: str) -> DataFrame:
    """Write each year's ZIP with stored members in position order."""
    members = plan.join(files.select("path", "content"), "path")
    return store_manifest(write_zip_bundles(members, bundle="bundle", member="member", content="content",
                                            order=["position"], out_dir=out_dir,
                                            compression=zipfile.ZIP_STORED), out_dir)


def prepare_ledger_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the downloads, keep the latest copy of each quarter file,
    sanitize, validate and load the typed ledger table (replaced on rerun).

    Returns the stored ledger table; rejected lines go to a quarantine table.
    """
    files = _files(spark, data_dir)
    _, ledger = store_ledger_load(spark, ledger_from_archives(files),
                                  job_dir(spark, "prepare_ledger_from_archives"))
    return ledger


def ledger_from_archives(files: DataFrame) -> DataFrame:
    """Parsed lines of the surviving ``.csv`` members of all archives, plus
    bare ``.csv`` downloads, with ``source_file`` set to the member name."""
    unpacked = archives.unpack(files).where(F.col("ok"))
    # A bare CSV download counts as a member of itself, named by its path.
    bare = files.where(F.lower("path").endswith(".csv")).select(
        "path", F.lit(0).alias("member_index"), basename("path").alias("member"), "content",
        F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"))
    members = unpacked.unionByName(bare)
    csv_members = members.where(F.lower("member").endswith(".csv"))
    winners = archives.latest_members(files, members).where(F.col("name").endswith(".csv"))
    chosen = csv_members.join(winners.select("path", "member_index"), ["path", "member_index"], "left_semi")
    named = chosen.select(basename("member").alias("source_file"), "content")
    lines = csvfiles.split_file_lines(named, "source_file", "content")
    return csvfiles.parse_ledger_lines(csvfiles.sanitize_lines(lines))
