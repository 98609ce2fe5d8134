"""Download jobs: routing, unpacking, winners, stored files and bundles."""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_root, duck
from ledgerflow.operators import archives
from ledgerflow.plans import downloads

FOLDERS = ["sf0.1", "odd"]


def files_of(folder):
    return pd.read_parquet(os.path.join(data_root(), folder, "archives.parquet"))


def unpack_ref(files):
    out = []
    for path, content in files[["path", "content"]].itertuples(index=False):
        if not path.lower().endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
            infos = zf.infolist()
        except Exception:
            out.append((path, -1, None, None, False))
            continue
        for i, info in enumerate(infos):
            try:
                out.append((path, i, info.filename, zf.read(info), True))
            except Exception:
                out.append((path, i, info.filename, None, False))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    got = downloads.route_downloads(spark, d).toPandas()
    exp = duck(d).execute(downloads.ROUTE_DOWNLOADS_SQL).df()
    assert diff(got, exp) is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_unpack_and_latest(spark, folder):
    d = os.path.join(data_root(), folder)
    files = spark.read.parquet(os.path.join(d, "archives.parquet"))
    members = archives.unpack(files)
    got = members.drop("error").toPandas()
    ref = unpack_ref(files_of(folder))
    exp = pd.DataFrame(ref, columns=["path", "member_index", "member", "content", "ok"])
    assert diff(got, exp) is None, diff(got, exp)
    fetched = dict(files_of(folder)[["path", "fetched_at"]].itertuples(index=False))
    best = {}
    for path, i, m, c, ok in ref:
        if not ok:
            continue
        name = m.split("/")[-1].lower()
        key = (fetched[path], path, i)
        if name not in best or key > best[name][0]:
            best[name] = (key, len(c))
    exp = pd.DataFrame([(n, k[1], k[2], s) for n, (k, s) in best.items()],
                       columns=["name", "path", "member_index", "size"])
    got = archives.latest_members(files, members).toPandas()
    assert diff(got, exp) is None, diff(got, exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_plan_matches_sql_and_writes_bytes(spark, folder, tmp_out):
    d = os.path.join(data_root(), folder)
    files = spark.read.parquet(os.path.join(d, "archives.parquet"))
    plan = archives.store_plan(files)
    got = plan.toPandas()
    exp = duck(d).execute(downloads.STORE_DOWNLOADS_SQL).df()
    assert diff(got, exp) is None, diff(got, exp)
    manifest = downloads.write_stored_files(files, plan, tmp_out).collect()
    content = dict(files_of(folder)[["path", "content"]].itertuples(index=False))
    assert sorted(n for n in os.listdir(tmp_out) if n != "_manifest") == sorted(got["name"])
    for name, path in got[["name", "path"]].itertuples(index=False):
        assert open(os.path.join(tmp_out, name), "rb").read() == bytes(content[path])
    assert all(m["error"] is None for m in manifest)


def test_bundles_are_stored_and_reproducible(spark, tmp_out):
    d = os.path.join(data_root(), "sf0.1")
    files = spark.read.parquet(os.path.join(d, "archives.parquet"))
    plan = archives.bundle_plan(files)
    rows = plan.collect()
    pdf = files_of("sf0.1")
    ref = {}
    for path, url, ts in pdf.sort_values(["fetched_at", "path"])[["path", "url", "fetched_at"]].itertuples(index=False):
        segs = url.split("?")[0].split("#")[0].split("/")
        if len(segs) >= 2 and segs[-2].isdigit() and len(segs[-2]) == 4 and segs[-2].isascii():
            ref.setdefault(segs[-2], []).append(path.split("/")[-1])
    got = {}
    for r in sorted(rows, key=lambda r: (r["bundle"], r["position"])):
        got.setdefault(r["bundle"][len("downloads_"):-4], []).append(r["member"])
    assert got == ref
    first = downloads.write_year_bundles(files, plan, os.path.join(tmp_out, "a")).collect()
    second = downloads.write_year_bundles(files, plan, os.path.join(tmp_out, "b")).collect()
    for m in first:
        with zipfile.ZipFile(m["path"]) as zf:
            assert [i.filename for i in zf.infolist()] == ref[os.path.basename(m["path"])[10:14]]
            assert all(i.compress_type == zipfile.ZIP_STORED for i in zf.infolist())
        twin = os.path.join(tmp_out, "b", os.path.basename(m["path"]))
        assert open(m["path"], "rb").read() == open(twin, "rb").read()
    assert len(first) == len(second)


def test_unpack_made_up_archives(spark):
    # Made-up archives for the test: a good one, a corrupt member, an escaping
    # name, an empty zip and an HTML error page saved as .zip.
    good = io.BytesIO()
    with zipfile.ZipFile(good, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("dados/1T2024.CSV", "a;b\n")
        zf.writestr("../evil.csv", "x")
    raw = bytearray(good.getvalue())
    bad = io.BytesIO()
    with zipfile.ZipFile(bad, "w", zipfile.ZIP_STORED) as zf:
        zf.writestr("x.csv", "hello world")
    badb = bytearray(bad.getvalue())
    badb[badb.find(b"hello")] = ord("j")
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    rows = [("a.zip", bytes(raw)), ("b.ZIP", bytes(badb)), ("c.zip", empty.getvalue()),
            ("d.zip", b"<html>404</html>"), ("e.csv", b"a;b")]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {(r["path"], r["member_index"]): r for r in archives.unpack(df).collect()}
    assert got[("a.zip", 0)]["ok"] and bytes(got[("a.zip", 0)]["content"]) == b"a;b\n"
    assert not got[("a.zip", 1)]["ok"] and "escapes" in got[("a.zip", 1)]["error"]
    assert not got[("b.ZIP", 0)]["ok"] and got[("b.ZIP", 0)]["content"] is None
    assert not any(k[0] == "c.zip" for k in got)
    assert not got[("d.zip", -1)]["ok"] and got[("d.zip", -1)]["member"] is None
    assert not any(k[0] == "e.csv" for k in got)


def test_only_slashes_lead_out_of_the_folder():
    refused = ["/x.csv", "../x.csv", "a/../x.csv", ".."]
    fine = ["T:2023.csv", "a\\..\\b.csv", "a..b/x.csv", "C:\\x.csv", "...", ""]
    assert [n for n in refused + fine if archives.member_escapes(n)] == refused


def test_a_member_too_large_for_a_cell_is_an_error_row():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("large.csv", "x" * 1000)
        zf.writestr("small.csv", "y")
    large, small = archives.unpack_zip("a.zip", buf.getvalue(), max_cell=999)
    assert large[3:] == (None, False, "member is too large for a cell") and small[3:] == (b"y", True, None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stored_archives_unpack_like_cells(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = lambda df: sorted((r.path, r.member_index, r.member, r.content and bytes(r.content), r.ok, r.error)
                             for r in df.collect())
    assert rows(downloads.unpack_stored_archives(spark, data_dir)) == rows(downloads.unpack_archives(spark, data_dir))


def test_several_tasks_read_one_stored_archive(spark, tmp_out):
    # A made-up archive for the test: 40 members of 1000 bytes, an unsafe name and one that is too large.
    with zipfile.ZipFile(f"{tmp_out}/a.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        for i in range(40):
            zf.writestr(f"{i}.csv", str(i % 10) * 1000)
        zf.writestr("../x.csv", "x")
        zf.writestr("large.csv", "x" * 5000)
        zf.writestr("last.csv", "")
    files = spark.createDataFrame([("a.zip", f"{tmp_out}/a.zip")], "path string, file string")
    got = archives.unpack_stored(files, max_unpacked=39_500, max_cell=4000, part_bytes=4000) \
        .withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in got}) > 1
    by_index = {r.member_index: r for r in got}
    assert len(got) == len(by_index) == 43
    assert all(bytes(by_index[i].content) == str(i % 10).encode() * 1000 for i in range(39))
    assert [by_index[i].error for i in range(39, 43)] == [
        "archive exceeds the unpacked size cap", "member name escapes the target folder",
        "member is too large for a cell", None]


def test_unpack_size_cap(spark):
    # A made-up archive for the test.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.csv", "x" * 1000)
        zf.writestr("b.csv", "y" * 1000)
    df = spark.createDataFrame([("a.zip", buf.getvalue())], "path string, content binary")
    got = sorted(archives.unpack(df, max_unpacked=1500).collect(), key=lambda r: r["member_index"])
    assert got[0]["ok"] and not got[1]["ok"] and "cap" in got[1]["error"]


def test_prepare_ledger_matches_python(spark):
    from test_csvfiles import bigint, amount, date, parse_fields

    d = os.path.join(data_root(), "sf0.1")
    files = spark.read.parquet(os.path.join(d, "archives.parquet"))
    got = downloads.ledger_from_archives(files).drop("error").toPandas()
    pdf = files_of("sf0.1")
    fetched = dict(pdf[["path", "fetched_at"]].itertuples(index=False))
    best = {}
    bare = [(p, 0, p.split("/")[-1], bytes(c), True) for p, c in pdf[["path", "content"]].itertuples(index=False)
            if p.lower().endswith(".csv")]
    for path, i, m, c, ok in unpack_ref(pdf) + bare:
        if not ok:
            continue
        name = m.split("/")[-1].lower()
        if name.endswith(".csv"):
            key = (fetched[path], path, i)
            if name not in best or key > best[name][0]:
                best[name] = (key, m.split("/")[-1], c)
    rows = []
    for _, source, content in best.values():
        text = content.decode("latin-1")
        if text.endswith("\n"):
            text = text[:-1]
        for n, line in enumerate(text.split("\n")):
            s = line.strip()
            if n == 0 or s == "":
                continue
            parts = s.split(";")
            if len(parts) >= 3:
                parts[-2:] = [p.replace('"', "").replace(",", ".") for p in parts[-2:]]
            f = parse_fields(";".join(parts))
            ok = len(f) == 6
            vals = [None] * 6
            if ok:
                checks = [date(f[0]), bigint(f[1]), (f[2] is None or len(f[2]) <= 50, f[2]), (True, f[3]),
                          amount(f[4]), amount(f[5])]
                ok = all(c[0] for c in checks)
                vals = [c[1] for c in checks] if ok else vals
            rows.append((source, n, *vals, ok))
    exp = pd.DataFrame(rows, columns=list(got.columns))
    assert len(exp) > 0 and diff(got, exp) is None, diff(got, exp)


def test_prepare_ledger_takes_bare_csv_and_latest_copy(spark):
    import datetime as dt

    # Made-up downloads for the test: the same quarter as a bare CSV (fetched
    # later) and inside a ZIP (fetched earlier), plus another quarter.
    old = "DT;REG;C;D;I;F\n2024-01-01;1;\"411\";\"x\";\"1,00\";\"2,00\"\n".encode("latin-1")
    new = "DT;REG;C;D;I;F\r\n2024-01-01;1;\"411\";\"S\xe3o\";\"1,50\";\"2,50\"\r\n".encode("latin-1")
    other = b"DT;REG;C;D;I;F\n2024-04-01;2;1;y;3;4"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("dados/1T2024.csv", old)
        zf.writestr("2T2024.CSV", other)
    t0 = dt.datetime(2025, 1, 1)
    rows = [("d/r1/a.zip", "u", t0, buf.getvalue()), ("d/r2/1T2024.csv", "u", t0 + dt.timedelta(days=1), new)]
    files = spark.createDataFrame(rows, "path string, url string, fetched_at timestamp, content binary")
    got = sorted((r["file_path"], r["registro_ans"], r["descricao"], str(r["saldo_final"]), r["ok"])
                 for r in downloads.ledger_from_archives(files).collect())
    assert got == [("1T2024.csv", 1, "S\xe3o", "2.50", True), ("2T2024.CSV", 2, "y", "4.00", True)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_bundle_plan_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    got = downloads.bundle_downloads_by_year(spark, d).toPandas()
    exp = duck(d).execute(downloads.BUNDLE_DOWNLOADS_BY_YEAR_SQL).df()
    assert len(got) > 0 and diff(got, exp) is None, diff(got, exp)
