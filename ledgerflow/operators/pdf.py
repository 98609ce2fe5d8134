"""Cutting tables out of PDF pages, one document per Python call.

A PDF cannot be split, so the document is the unit of work: ``mapInPandas``
hands each task whole documents and the extractor returns the largest table
of every page. The extractor is pluggable; the default uses pdfplumber when
it is installed. A document that fails becomes one error row and the rest
go on.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

CELLS_SCHEMA = "doc string, page int, row_no int, cells array<string>, error string"

# bytes -> iterable of (one-based page number, rows or None); rows are lists
# of cell texts (None for an empty cell).
Extractor = Callable[[bytes], Iterable[tuple[int, list[list[str | None]] | None]]]


def pdfplumber_extractor(content: bytes):
    """Largest table of each page via pdfplumber (imported on first use)."""
    try:
        import pdfplumber
    except ImportError as exc:
        raise RuntimeError("pdfplumber is not installed; pass an extractor") from exc
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        for number, page in enumerate(pdf.pages, start=1):
            yield number, page.extract_table()


def extract_pdf_tables(files: DataFrame, extractor: Extractor | None = None,
                       doc_col: str = "path", content_col: str = "content") -> DataFrame:
    """Rows ``(doc, page, row_no, cells, error)`` of every page table.

    Pages without a table give no rows; a document whose extraction raises
    gives a single row with ``error`` set and nothing else from it.
    """
    extract = extractor or pdfplumber_extractor

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["doc", "page", "row_no", "cells", "error"]
        for batch in batches:
            for doc, content in zip(batch[doc_col], batch[content_col]):
                rows = []
                try:
                    for page, table in extract(bytes(content)):
                        for row_no, cells in enumerate(table or []):
                            rows.append((doc, int(page), row_no, [None if c is None else str(c)
                                                                  for c in cells], None))
                except Exception as exc:  # any failure discards the whole document
                    rows = [(doc, None, None, None, f"{type(exc).__name__}: {exc}")]
                if rows:
                    yield pd.DataFrame(rows, columns=cols)

    return files.select(doc_col, content_col).mapInPandas(run, CELLS_SCHEMA)
