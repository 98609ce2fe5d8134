"""Tables cut from document pages: stitching, headers, clean tables, exports.

Input rows are ``(doc, page, row_no, cells)``. A document's row sequence is
numbered in two levels: rows within their page (a window over one page),
then page offsets from a running sum over per-page counts (a window over one
row per page). No step sorts a whole document in one task, so a document
holding a large share of all rows still spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import csv_record, ustrip

# Coverage-mark legend of the procedure-list annex: exact cell text and the
# label it stands for.
LEGEND = {"OD": "Seg. Odontológica", "AMB": "Seg. Ambulatorial"}


def non_empty(cells: Column | str = "cells") -> Column:
    """A row is empty when every cell is null or '' (an empty array is empty)."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.exists(c, lambda x: x.isNotNull() & (x != ""))


def position_in_doc(df: DataFrame, doc: str, page: str, order: str, out: str) -> DataFrame:
    """Zero-based position of each row within its ``doc``, ordered by
    (``page``, ``order``), computed in two levels (see module docstring)."""
    w = Window.partitionBy(doc, page).orderBy(order)
    ranked = df.withColumn("_r", F.row_number().over(w) - 1)
    sizes = ranked.groupBy(doc, page).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(doc).orderBy(page).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(doc, page, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranked.join(offsets, [doc, page])
            .withColumn(out, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_r", "_off"))


def document_heads(cells: DataFrame) -> DataFrame:
    """Per doc: the first page with a non-empty row and that row (the header H)."""
    rows = cells.where(non_empty("cells"))
    first = rows.groupBy("doc").agg(F.min(F.struct("page", "row_no", "cells")).alias("h"))
    return first.select("doc", F.col("h.page").alias("head_page"),
                        F.col("h.row_no").alias("head_row"), F.col("h.cells").alias("header"))


def stitch_pages(cells: DataFrame) -> DataFrame:
    """Chain a document's page tables into one sequence.

    Empty rows are dropped; on every later page the first remaining row is
    dropped when it equals the header exactly (null equals only null).
    Returns ``doc, seq, page, row_no, cells``; seq 0 is the header.
    """
    rows = cells.where(non_empty("cells")).select("doc", "page", "row_no", "cells")
    # One row per page: its first non-empty row. Those equal to the header on
    # a later page form a small set of rows to drop.
    page_first = rows.groupBy("doc", "page").agg(F.min(F.struct("row_no", "cells")).alias("f"))
    heads = document_heads(cells).select("doc", "head_page", "header")
    drops = (page_first.join(heads, "doc")
             .where((F.col("page") > F.col("head_page")) & F.col("f.cells").eqNullSafe(F.col("header")))
             .select("doc", "page", F.col("f.row_no").alias("row_no")))
    kept = rows.join(drops, ["doc", "page", "row_no"], "left_anti")
    return position_in_doc(kept, "doc", "page", "row_no", "seq") \
        .select("doc", "seq", "page", "row_no", "cells")


def header_names(header: Column | str = "header") -> Column:
    """Column names from a header row: null or '' becomes ``col_<i>``;
    otherwise newlines become spaces and outer whitespace is stripped; a
    name equal to an earlier one gets ``_<i>`` appended."""
    h = F.col(header) if isinstance(header, str) else header
    base = F.transform(h, lambda c, i: F.when(c.isNull() | (c == ""), F.concat(F.lit("col_"), i.cast("string")))
                       .otherwise(ustrip(F.replace(c, F.lit("\n"), F.lit(" ")))))
    return F.transform(base, lambda n, i: F.when(
        F.array_contains(F.slice(base, F.lit(1), i), n), F.concat(n, F.lit("_"), i.cast("string")))
        .otherwise(n))


def document_headers(cells: DataFrame) -> DataFrame:
    """Per doc with a non-empty row: its column names and their count."""
    heads = document_heads(cells)
    named = heads.select("doc", header_names("header").alias("names"))
    return named.select("doc", "names", F.size("names").alias("width"))


def clean_cell(c: Column, legend: dict[str, str] = LEGEND, null_as: str | None = None) -> Column:
    """Strip outer whitespace and expand a legend mark. A null cell stays
    null, or becomes the text ``null_as`` when one is given (``"None"``
    reproduces exports that wrote missing cells as that word)."""
    s = ustrip(c)
    out = s
    for mark, label in legend.items():
        out = F.when(s == mark, F.lit(label)).otherwise(out)
    return F.when(c.isNull(), F.lit(null_as).cast("string")).otherwise(out)


def tabulate(cells: DataFrame, legend: dict[str, str] = LEGEND,
             null_as: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean data rows of every document, and the rows longer than the header.

    Rows are padded with nulls to the header's width, each cell stripped and
    the legend expanded. Returns ``(accepted, rejected)``; both keep ``page``
    for ordered export.
    """
    return tabulate_stitched(stitch_pages(cells), legend, null_as)


def tabulate_stitched(stitched: DataFrame, legend: dict[str, str] = LEGEND,
                      null_as: str | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`tabulate` over rows already stitched by :func:`stitch_pages`."""
    widths = stitched.where(F.col("seq") == 0).select("doc", F.size("cells").alias("width"))
    data = stitched.where(F.col("seq") > 0).join(widths, "doc")
    too_long = F.size("cells") > F.col("width")
    padded = F.transform(F.sequence(F.lit(0), F.col("width") - 1),
                         lambda i: clean_cell(F.get(F.col("cells"), i), legend, null_as))
    accepted = data.where(~too_long).select("doc", "seq", "page", padded.alias("cells"))
    rejected = data.where(too_long).select("doc", "seq", "page", "row_no", "cells", "width")
    return accepted, rejected


def tabulate_documents(files: DataFrame, extractor=None, legend: dict[str, str] = LEGEND
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents sharing a layout to clean tables: page tables are cut from
    each PDF, stitched, padded, trimmed and the legend expanded. Returns
    ``(accepted, long_rows, failed_documents)``."""
    from ledgerflow.operators.pdf import extract_pdf_tables

    cells = extract_pdf_tables(files, extractor)
    failed = cells.where(F.col("error").isNotNull()).select("doc", "error")
    accepted, rejected = tabulate(cells.where(F.col("error").isNull()).drop("error"), legend)
    return accepted, rejected, failed


def extraction_summary(cells: DataFrame) -> DataFrame:
    """Per doc: pages that gave rows and rows of the stitched table."""
    pages = cells.where(non_empty("cells")).groupBy("doc").agg(
        F.count_distinct("page").alias("n_pages"))
    rows = stitch_pages(cells).groupBy("doc").agg(F.count(F.lit(1)).alias("n_rows"))
    return pages.join(rows, "doc")


def headers_from_stitched(stitched: DataFrame) -> DataFrame:
    """:func:`document_headers` from rows already stitched (the header is seq 0)."""
    named = stitched.where(F.col("seq") == 0).select("doc", header_names("cells").alias("names"))
    return named.select("doc", "names", F.size("names").alias("width"))


def coverage_counts(cells: DataFrame, legend: dict[str, str] = LEGEND) -> DataFrame:
    """Per document and column: rows, nulls and each coverage mark."""
    return coverage_from_stitched(stitch_pages(cells), legend)


def coverage_from_stitched(stitched: DataFrame, legend: dict[str, str] = LEGEND) -> DataFrame:
    """:func:`coverage_counts` over rows already stitched."""
    accepted, _ = tabulate_stitched(stitched, legend)
    odonto, ambul = legend["OD"], legend["AMB"]
    per_col = (accepted.select("doc", F.posexplode("cells").alias("col", "v"))
               .groupBy("doc", "col").agg(
                   F.count(F.lit(1)).alias("n_rows"),
                   F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).cast("long").alias("n_null"),
                   F.sum(F.when(F.col("v") == odonto, 1).otherwise(0)).cast("long").alias("n_odonto"),
                   F.sum(F.when(F.col("v") == ambul, 1).otherwise(0)).cast("long").alias("n_ambul")))
    names = headers_from_stitched(stitched).select("doc", F.posexplode("names").alias("col", "name"))
    out = names.join(per_col, ["doc", "col"], "left")
    return out.select("doc", F.col("col").cast("int").alias("col"), "name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("n_rows", "n_null", "n_odonto", "n_ambul")])


def csv_records(cells: DataFrame, legend: dict[str, str] = LEGEND, sep: str = ";") -> DataFrame:
    """Per doc, CSV records of its clean table: record 0 is the header names,
    then the accepted rows in sequence order."""
    return csv_records_from_stitched(stitch_pages(cells), legend, sep)


def csv_records_from_stitched(stitched: DataFrame, legend: dict[str, str] = LEGEND,
                              sep: str = ";") -> DataFrame:
    """:func:`csv_records` over rows already stitched."""
    accepted, _ = tabulate_stitched(stitched, legend)
    numbered = position_in_doc(accepted, "doc", "page", "seq", "_pos")
    body = numbered.select("doc", (F.col("_pos") + 1).alias("record_no"),
                           csv_record("cells", sep).alias("record"))
    head = headers_from_stitched(stitched).select("doc", F.lit(0).cast("long").alias("record_no"),
                                          csv_record("names", sep).alias("record"))
    return head.unionByName(body)
