"""Procedure-list annex tables: from page tables to clean, exported tables.

Jobs read ``page_cells`` (one row per table row of a document page, as cut
from the PDF pages) and return DataFrames; the export and quarantine steps
write under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.text import PY_WHITESPACE, file_name
from ledgerflow.operators import documents
from ledgerflow.session import job_dir, run_id
from ledgerflow.sources.files import store_manifest, write_text_files
from ledgerflow.sources.tables import materialize, read_table, replace_and_read


# SQL stating the results of the stitching jobs over a ``page_cells`` table.
_NON_EMPTY_ROWS = """
ne AS (
  SELECT doc, page, row_no, cells FROM page_cells
  WHERE coalesce(list_bool_or(list_transform(cells, lambda c: c IS NOT NULL AND c <> '')), false)),
h AS (SELECT doc, arg_min(cells, (page, row_no)) AS head, min(page) AS head_page FROM ne GROUP BY doc),
f AS (SELECT doc, page, min(row_no) AS first_row FROM ne GROUP BY doc, page),
kept AS (
  SELECT ne.* FROM ne JOIN h USING (doc) JOIN f USING (doc, page)
  WHERE NOT (ne.page > h.head_page AND ne.row_no = f.first_row AND ne.cells IS NOT DISTINCT FROM h.head))
"""

STITCH_PAGES_SQL = f"""
WITH {_NON_EMPTY_ROWS}
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY page, row_no) - 1 AS seq, page, row_no, cells
FROM kept
"""

EXTRACTION_SUMMARY_SQL = f"""
WITH {_NON_EMPTY_ROWS},
p AS (SELECT doc, count(DISTINCT page) AS n_pages FROM ne GROUP BY doc),
r AS (SELECT doc, count(*) AS n_rows FROM kept GROUP BY doc)
SELECT doc, n_pages, n_rows FROM p JOIN r USING (doc)
"""

# The characters Python's str.strip() removes, as a DuckDB expression.
_STRIP_CHARS = " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE)

_HEADER_NAMES = f"""
b AS (
  SELECT doc, list_transform(head, lambda c, i: CASE WHEN c IS NULL OR c = '' THEN 'col_' || (i - 1)::VARCHAR
                                                 ELSE trim(replace(c, chr(10), ' '), {_STRIP_CHARS}) END) AS base
  FROM h),
hdr AS (
  SELECT doc,
         list_transform(base, lambda n, i: CASE WHEN list_contains(base[1:i - 1], n)
                                                THEN n || '_' || (i - 1)::VARCHAR ELSE n END) AS names,
         len(base)::INTEGER AS width
  FROM b)
"""

DOCUMENT_HEADERS_SQL = f"""
WITH {_NON_EMPTY_ROWS}, {_HEADER_NAMES}
SELECT doc, names, width FROM hdr
"""

_CLEAN_ROWS = f"""
s AS (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY page, row_no) - 1 AS seq, cells FROM kept),
w AS (SELECT doc, len(cells) AS width FROM s WHERE seq = 0),
tab AS (
  SELECT doc, seq,
         list_transform(list_resize(cells, width), lambda c: CASE
             WHEN c IS NULL THEN NULL
             WHEN trim(c, {_STRIP_CHARS}) = 'OD' THEN 'Seg. Odontológica'
             WHEN trim(c, {_STRIP_CHARS}) = 'AMB' THEN 'Seg. Ambulatorial'
             ELSE trim(c, {_STRIP_CHARS}) END) AS cells
  FROM s JOIN w USING (doc)
  WHERE seq > 0 AND len(cells) <= width)
"""

TABULATE_ANNEX_TABLES_SQL = f"""
WITH {_NON_EMPTY_ROWS}, {_CLEAN_ROWS}
SELECT doc, seq, cells FROM tab
"""

COVERAGE_COUNTS_SQL = f"""
WITH {_NON_EMPTY_ROWS}, {_HEADER_NAMES}, {_CLEAN_ROWS},
named AS (SELECT doc, names, unnest(generate_series(1, len(names))) AS i FROM hdr),
cols AS (SELECT doc, (i - 1)::INTEGER AS col, names[i] AS name FROM named),
vals AS (SELECT doc, cells, unnest(generate_series(1, len(cells))) AS i FROM tab),
agg AS (
  SELECT doc, (i - 1)::INTEGER AS col, count(*) AS n_rows, count(*) FILTER (WHERE cells[i] IS NULL) AS n_null,
         count(*) FILTER (WHERE cells[i] = 'Seg. Odontológica') AS n_odonto,
         count(*) FILTER (WHERE cells[i] = 'Seg. Ambulatorial') AS n_ambul
  FROM vals GROUP BY doc, i)
SELECT doc, col, name, coalesce(n_rows, 0) AS n_rows, coalesce(n_null, 0) AS n_null,
       coalesce(n_odonto, 0) AS n_odonto, coalesce(n_ambul, 0) AS n_ambul
FROM cols LEFT JOIN agg USING (doc, col)
"""

_CSV_FIELD = ("CASE WHEN c IS NULL THEN '' WHEN contains(c, ';') OR contains(c, '\"') OR contains(c, chr(13)) "
              "OR contains(c, chr(10)) THEN '\"' || replace(c, '\"', '\"\"') || '\"' ELSE c END")

EXPORT_ANNEX_CSV_SQL = f"""
WITH {_NON_EMPTY_ROWS}, {_HEADER_NAMES}, {_CLEAN_ROWS}
SELECT doc, 0::BIGINT AS record_no, array_to_string(list_transform(names, lambda c: {_CSV_FIELD}), ';') AS record
FROM hdr
UNION ALL
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY seq) AS record_no,
       array_to_string(list_transform(cells, lambda c: {_CSV_FIELD}), ';') AS record
FROM tab
"""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_cells")


def stitch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pages chained into one row sequence."""
    return documents.stitch_pages(_cells(spark, data_dir))


def document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of each document's table."""
    return documents.document_headers(_cells(spark, data_dir))


def tabulate_annex_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table rows of every document; over-long rows are quarantined."""
    stitched = materialize(documents.stitch_pages(_cells(spark, data_dir)))
    accepted, rejected = documents.tabulate_stitched(stitched)
    replace_and_read(spark, job_dir(spark, "tabulate_annex_tables", "rejected"), rejected)
    return accepted.select("doc", "seq", "cells")


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with rows and stitched rows per document."""
    return documents.extraction_summary(_cells(spark, data_dir))


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage marks per document column."""
    stitched = materialize(documents.stitch_pages(_cells(spark, data_dir)))
    return documents.coverage_from_stitched(stitched)


def export_annex_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV records of each clean table; also writes one BOM-prefixed UTF-8
    CSV per document and a deflated ZIP of it."""
    stitched = materialize(documents.stitch_pages(_cells(spark, data_dir)))
    records = materialize(documents.csv_records_from_stitched(stitched))
    write_annex_csv_files(records, job_dir(spark, "export_annex_csv", run_id()))
    return records


def write_annex_csv_files(records: DataFrame, out_dir: str) -> DataFrame:
    """One ``<doc>.csv`` (with ``.zip``) per document that has records."""
    from pyspark.sql import functions as F

    named = records.withColumn("_name", F.concat(file_name("doc"), F.lit(".csv")))
    manifest = write_text_files(named, key="doc", order=["record_no"], text="record", out_dir=out_dir,
                            name="_name", bom=True, zip_members=True)
    return store_manifest(manifest, out_dir)
