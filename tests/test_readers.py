"""Raw file readers: numbered lines across file splits, binary files."""

from __future__ import annotations

import os

import pandas as pd

from compare import diff
from conftest import data_root
from ledgerflow.operators import csvfiles
from ledgerflow.sources.readers import read_files, read_lines


def expected_lines(files: dict[str, bytes]) -> pd.DataFrame:
    rows = []
    for name, data in files.items():
        parts = data.split(b"\n")
        if parts and parts[-1] == b"":
            parts = parts[:-1]
        rows += [(name, i, p) for i, p in enumerate(parts)]
    return pd.DataFrame(rows, columns=["file", "line_no", "raw"])


def test_read_lines_across_splits(spark, tmp_out):
    # Made-up files for the test: Latin-1 bytes, CRLF, blank lines, no final newline.
    files = {
        "a/1T2024.csv": b"DT;REG\r\n" + b"\n".join(b"2024-01-01;%d;S\xe3o" % i for i in range(3000)) + b"\n",
        "b/2t2023.csv": b"h\n\n  \nx\r\ny",
        "c/empty.csv": b"",
    }
    for name, data in files.items():
        os.makedirs(os.path.join(tmp_out, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(tmp_out, name), "wb") as fh:
            fh.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, tmp_out, "*.csv").toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got["file"] = got.file_path.str.split(tmp_out + "/").str[-1]
    assert diff(got[["file", "line_no", "raw"]], expected_lines(files)) is None


def test_csv_lines_round_trip(spark, tmp_out):
    src = pd.read_parquet(os.path.join(data_root(), "sf0.01", "csv_lines.parquet"))
    files = {}
    for path, g in src.groupby("file_path"):
        files[path] = b"\n".join(bytes(r) for r in g.sort_values("line_no").raw)
        dst = os.path.join(tmp_out, path)
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        with open(dst, "wb") as fh:
            fh.write(files[path])
    got = read_lines(spark, tmp_out).toPandas()
    got["file"] = got.file_path.str.split(tmp_out + "/").str[-1]
    assert diff(got[["file", "line_no", "raw"]], expected_lines(files)) is None
    typed = csvfiles.load_csv(spark, tmp_out)
    assert typed.where("ok").count() > 0


def test_quoted_line_breaks_belong_to_the_value(spark, tmp_out):
    import csv
    import io
    import random

    # Made-up files for the test: values with line breaks, quotes and separators, at any place of a chunk.
    rng = random.Random(3)
    tables, lines = {}, []
    for name in ("a", "b", "c"):
        tables[name] = [["".join(rng.choice('x;"\n\r ') for _ in range(rng.randint(1, 6))) for _ in range(2)] for _ in range(40)]
        out = io.StringIO()
        csv.writer(out, delimiter=";", lineterminator="\n").writerows(tables[name])
        lines += [(name, i, line) for i, line in enumerate(out.getvalue().split("\n")[:-1])]
    lines += [("open", 0, "h"), ("open", 1, 'a;"b'), ("open", 2, "c")]
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    for chunk in (1, 7, 100_000):
        rows = csvfiles.join_quoted_lines(df, chunk).withColumn("v", csvfiles.parse_csv_fields("line")).collect()
        got = {(r.file_path, r.record_no): r.v for r in rows if r.closed}
        assert got == {(name, i): v for name, table in tables.items() for i, v in enumerate(table)}
        assert [r.line for r in sorted(rows, key=lambda r: r.line_no) if not r.closed] == ["h", 'a;"b', "c"]
    with open(os.path.join(tmp_out, "1T2024.csv"), "wb") as fh:
        fh.write(b'h\n"2024-01-01";"7";"41";"Two\nlines; one value";"1,5";"2"\n"2024-01-01";"8";"41";"x";"1";"2"\n')
    rows = sorted((r.line_no, r.registro_ans, r.descricao, r.ok) for r in csvfiles.load_csv(spark, tmp_out).collect())
    assert rows == [(1, 7, "Two\nlines; one value", True), (3, 8, "x", True)]


def test_read_files(spark, tmp_out):
    with open(os.path.join(tmp_out, "x.zip"), "wb") as fh:
        fh.write(b"PK\x05\x06" + b"\0" * 18)
    with open(os.path.join(tmp_out, "y.txt"), "wb") as fh:
        fh.write(b"no")
    rows = read_files(spark, tmp_out, "*.zip").collect()
    assert len(rows) == 1 and bytes(rows[0]["content"]).startswith(b"PK")


def test_text_sink_refuses_escaping_names(spark, tmp_out):
    from ledgerflow.sources.files import write_text_files

    # Made-up rows for the test, one with a name that escapes the folder.
    df = spark.createDataFrame([("a", 0, "x", "ok/a.txt"), ("a", 1, "y", "ok/a.txt"),
                                ("b", 0, "z", "../b.txt")], "k string, i int, t string, n string")
    rows = {r["key"]: r for r in write_text_files(df, "k", ["i"], "t", tmp_out, name="n").collect()}
    assert rows["a"]["error"] is None and open(rows["a"]["path"], "rb").read() == b"x\ny\n"
    assert rows["b"]["path"] is None and "unsafe" in rows["b"]["error"]
    assert not os.path.exists(os.path.join(os.path.dirname(tmp_out), "b.txt"))


def test_write_csv_reads_back(spark, tmp_out):
    import csv
    import io

    from ledgerflow.sources.shared_files import write_csv

    # Made-up rows for the test: separators, quotes, newlines and nulls in values.
    rows = [("a", 2, 'x;y'), ("a", 1, 'say "hi"'), ("b", 1, None), ("a", 3, "two\nlines")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    manifest = {r["key"]: r for r in write_csv(df, tmp_out, key="k", order=["n"]).collect()}
    raw = open(manifest["a"]["path"], "rb").read()
    assert raw.startswith(b"\xef\xbb\xbf") and raw.endswith(b"\n")
    parsed = list(csv.reader(io.StringIO(raw.decode("utf-8-sig"), newline=""), delimiter=";"))
    assert parsed == [["n", "v"], ["1", 'say "hi"'], ["2", "x;y"], ["3", "two\nlines"]]
    parsed_b = list(csv.reader(io.StringIO(open(manifest["b"]["path"], encoding="utf-8-sig").read()),
                               delimiter=";"))
    assert parsed_b == [["n", "v"], ["1", ""]]


def test_files_of_many_tasks_equal_those_of_one(spark, tmp_out):
    from ledgerflow.sources.files import write_text_files
    from ledgerflow.sources.shared_files import join_blocks, write_shared_text_files

    # Made-up lines for the test: one file with most rows, accents, nulls, a null key and refused names.
    name = "CASE WHEN i % 10 < 7 THEN 'a/large.txt' WHEN i % 10 < 9 THEN 'b.txt' ELSE '../c.txt' END"
    df = spark.range(60_000).selectExpr("id AS i", "repeat('é', int(id % 50)) || id AS t").selectExpr(
        "i", f"{name} AS n", f"nullif({name}, 'b.txt') AS k", "CASE WHEN i % 1000 > 0 THEN t END AS t")
    want = {r.key: r for r in write_text_files(df, "k", ["i"], "t", f"{tmp_out}/one", name="n", bom=True).collect()}
    tasks = join_blocks(df, "k", ["i"], "t", tmp_out, "n", "\n").where("key = 'a/large.txt'").select("task").distinct()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert tasks.count() > 1
        got = {r.key: r for r in write_shared_text_files(df, "k", ["i"], "t", f"{tmp_out}/many", name="n", bom=True).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got.keys() == want.keys() == {"a/large.txt", None, "../c.txt"}
    for key, row in want.items():
        assert (got[key].n_records, got[key].n_bytes, got[key].error) == (row.n_records, row.n_bytes, row.error)
        if row.path:
            assert open(got[key].path, "rb").read() == open(row.path, "rb").read()
    assert sorted(os.listdir(f"{tmp_out}/many")) == ["a", "b.txt"] and os.listdir(f"{tmp_out}/many/a") == ["large.txt"]
