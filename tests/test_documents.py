"""Page-table jobs against plain-Python versions of their definitions."""

from __future__ import annotations

import os
import zipfile

import pandas as pd
import pytest

from compare import diff
from conftest import data_root
from ledgerflow.operators import documents
from ledgerflow.plans import documents as plans

FOLDERS = ["sf0.01", "odd"]
LEGEND = {"OD": "Seg. Odontológica", "AMB": "Seg. Ambulatorial"}


def empty(cells) -> bool:
    return all(c is None or c == "" for c in cells)


def stitch_ref(df: pd.DataFrame) -> list[tuple]:
    out = []
    for doc, g in df.groupby("doc"):
        rows = [(p, r, list(c)) for p, r, c in g.sort_values(["page", "row_no"])[["page", "row_no", "cells"]]
                .itertuples(index=False) if not empty(list(c))]
        if not rows:
            continue
        head = rows[0][2]
        seen_pages = set()
        seq = 0
        for p, r, c in rows:
            first_on_page = p not in seen_pages
            seen_pages.add(p)
            if first_on_page and p != rows[0][0] and c == head:
                continue
            out.append((doc, seq, p, r, c))
            seq += 1
    return out


def names_ref(head):
    base = []
    for i, c in enumerate(head):
        base.append(f"col_{i}" if c is None or c == "" else c.replace("\n", " ").strip())
    return [n + f"_{i}" if n in base[:i] else n for i, n in enumerate(base)]


def tab_ref(df):
    st = stitch_ref(df)
    heads = {d: c for d, s, p, r, c in st if s == 0}
    out = []
    for d, s, p, r, c in st:
        if s == 0 or len(c) > len(heads[d]):
            continue
        c = c + [None] * (len(heads[d]) - len(c))
        out.append((d, s, [None if x is None else LEGEND.get(x.strip(), x.strip()) for x in c]))
    return out


def load(folder):
    return pd.read_parquet(os.path.join(data_root(), folder, "page_cells.parquet"))


def spark_cells(spark, folder):
    return spark.read.parquet(os.path.join(data_root(), folder, "page_cells.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stitch(spark, folder):
    got = documents.stitch_pages(spark_cells(spark, folder)).toPandas()
    exp = pd.DataFrame(stitch_ref(load(folder)), columns=["doc", "seq", "page", "row_no", "cells"])
    assert diff(got, exp) is None, diff(got, exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_headers_and_tabulate(spark, folder):
    cells = spark_cells(spark, folder)
    st = stitch_ref(load(folder))
    got = documents.document_headers(cells).toPandas()
    exp = pd.DataFrame([(d, names_ref(c), len(c)) for d, s, p, r, c in st if s == 0],
                       columns=["doc", "names", "width"])
    assert diff(got, exp) is None, diff(got, exp)
    acc, _ = documents.tabulate(cells)
    got = acc.select("doc", "seq", "cells").toPandas()
    exp = pd.DataFrame(tab_ref(load(folder)), columns=["doc", "seq", "cells"])
    assert diff(got, exp) is None, diff(got, exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_and_coverage(spark, folder):
    cells = spark_cells(spark, folder)
    df = load(folder)
    st = stitch_ref(df)
    pages = {}
    for d, p, c in df[["doc", "page", "cells"]].itertuples(index=False):
        if not empty(list(c)):
            pages.setdefault(d, set()).add(p)
    exp = pd.DataFrame([(d, len(pages[d]), sum(1 for x in st if x[0] == d)) for d in pages],
                       columns=["doc", "n_pages", "n_rows"])
    got = documents.extraction_summary(cells).toPandas()
    assert diff(got, exp) is None, diff(got, exp)
    tab = tab_ref(df)
    rows = []
    for d, s, p, r, c in st:
        if s != 0:
            continue
        data = [cc for dd, ss, cc in tab if dd == d]
        for i, name in enumerate(names_ref(c)):
            col = [x[i] for x in data]
            rows.append((d, i, name, len(data), sum(v is None for v in col),
                         sum(v == LEGEND["OD"] for v in col), sum(v == LEGEND["AMB"] for v in col)))
    exp = pd.DataFrame(rows, columns=["doc", "col", "name", "n_rows", "n_null", "n_odonto", "n_ambul"])
    got = documents.coverage_counts(cells).toPandas()
    assert diff(got, exp) is None, diff(got, exp)


def test_stitch_is_stable_under_repartition(spark):
    cells = spark_cells(spark, "sf0.01")
    a = documents.stitch_pages(cells).toPandas()
    b = documents.stitch_pages(cells.repartition(7).orderBy("row_no")).toPandas()
    assert diff(a, b) is None


def test_export_writes_bom_csv_and_zip(spark, tmp_out):
    import csv
    import io

    cells = spark_cells(spark, "sf0.001")
    records = documents.csv_records(cells)
    manifest = plans.write_annex_csv_files(records, tmp_out).collect()
    tab = tab_ref(load("sf0.001"))
    st = stitch_ref(load("sf0.001"))
    assert manifest
    for m in manifest:
        raw = open(m["path"], "rb").read()
        assert raw.startswith(b"\xef\xbb\xbf") and raw.endswith(b"\n") and b"\r\n" not in raw.replace(b'"\r\n', b"")
        with zipfile.ZipFile(m["path"] + ".zip") as zf:
            (info,) = zf.infolist()
            assert info.compress_type == zipfile.ZIP_DEFLATED and zf.read(info) == raw
        parsed = list(csv.reader(io.StringIO(raw.decode("utf-8-sig"), newline=""), delimiter=";"))
        head = next(c for d, s, p, r, c in st if d == m["key"] and s == 0)
        assert parsed[0] == names_ref(head)
        body = [["" if v is None else v for v in c] for d, s, c in sorted(tab, key=lambda t: t[1]) if d == m["key"]]
        assert parsed[1:] == body


def test_tabulate_documents_with_injected_extractor(spark):
    import json

    # Made-up "documents" for the test: JSON pages stand in for PDF pages.
    def extractor(content):
        doc = json.loads(content)
        if doc.get("broken"):
            raise ValueError("cannot read")
        for number, table in enumerate(doc["pages"], start=1):
            yield number, table

    good = {"pages": [[["A", "OD"], [" x ", "OD "]], None, [["A", "OD"], ["y", "AMB", "extra"], ["z", None]]]}
    files = spark.createDataFrame([("d1.pdf", json.dumps(good).encode()),
                                   ("d2.pdf", json.dumps({"broken": True}).encode())],
                                  "path string, content binary")
    accepted, long_rows, failed = documents.tabulate_documents(files, extractor)
    assert sorted((r["seq"], list(r["cells"])) for r in accepted.collect()) == [
        (1, ["x", "Seg. Odontológica"]), (3, ["z", None])]
    assert [r["seq"] for r in long_rows.collect()] == [2]
    assert [(r["doc"], r["error"]) for r in failed.collect()] == [("d2.pdf", "ValueError: cannot read")]


def test_null_cells_can_be_written_as_text(spark):
    # Made-up page rows for the test.
    cells = spark.createDataFrame([("d", 1, 0, ["A", "B"]), ("d", 1, 1, [None, " AMB "]), ("d", 1, 2, ["x"])],
                                  "doc string, page int, row_no int, cells array<string>")
    kept, _ = documents.tabulate(cells)
    assert [list(r["cells"]) for r in sorted(kept.collect(), key=lambda r: r["seq"])] == [
        [None, "Seg. Ambulatorial"], ["x", None]]
    shown, _ = documents.tabulate(cells, null_as="None")
    assert [list(r["cells"]) for r in sorted(shown.collect(), key=lambda r: r["seq"])] == [
        ["None", "Seg. Ambulatorial"], ["x", "None"]]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", ["stitch_pages", "extraction_summary", "document_headers",
                                 "tabulate_annex_tables", "coverage_counts", "export_annex_csv"])
def test_page_jobs_match_sql(spark, folder, job):
    from conftest import duck

    d = os.path.join(data_root(), folder)
    got = getattr(plans, job)(spark, d).toPandas()
    exp = duck(d).execute(getattr(plans, job.upper() + "_SQL")).df()
    assert len(got) > 0 and diff(got, exp) is None, diff(got, exp)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_tables_read_back_equal(spark, folder):
    from ledgerflow.plans.annexes import load_annex_exports

    d = os.path.join(data_root(), folder)
    got = {(r.doc, r.record_no): r.cells for r in load_annex_exports(spark, d).collect()}
    want, seen = {}, {}
    for r in sorted(plans.tabulate_annex_tables(spark, d).collect(), key=lambda r: (r.doc, r.seq)):
        seen[r.doc] = seen.get(r.doc, 0) + 1
        want[r.doc, seen[r.doc]] = [c or None for c in r.cells]
    assert got == want and want


def test_files_with_an_open_quote_are_set_aside(spark, tmp_out):
    from ledgerflow.plans.annexes import read_annex_files

    # Made-up files for the test.
    for name, text in (("good.csv", '﻿A\n\n"x\n""y"""\n'), ("open.csv", 'A\n"x\ny\n')):
        with open(os.path.join(tmp_out, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    records, broken = read_annex_files(spark, tmp_out)
    assert sorted((r.record_no, r.cells) for r in records.collect()) == [(0, ["A"]), (1, [None]), (2, ['x\n"y"'])]
    assert [r.error for r in broken.collect()] == ["a quote is left open"]
