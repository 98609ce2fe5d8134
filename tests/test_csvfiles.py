"""CSV-line jobs against plain-Python versions written from their definitions."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from compare import diff
from conftest import data_root
from ledgerflow.operators import csvfiles
from ledgerflow.plans import ingest

FOLDERS = ["sf0.01", "odd"]


def lines_of(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root(), folder, "csv_lines.parquet"))


def is_ledger(p: str) -> bool:
    return "/demonstracoes_contabeis/" in p and p.lower().endswith(".csv")


def clean_ref(lines: pd.DataFrame) -> list[tuple]:
    out = []
    for p, n, raw in lines[["file_path", "line_no", "raw"]].itertuples(index=False):
        if not is_ledger(p):
            continue
        s = bytes(raw).decode("latin-1").strip()
        if n != 0:
            if s == "":
                continue
            parts = s.split(";")
            if len(parts) >= 3:
                for i in (len(parts) - 2, len(parts) - 1):
                    parts[i] = parts[i].replace('"', "").replace(",", ".")
                s = ";".join(parts)
        out.append((p, n, s))
    return out


def parse_fields(s: str) -> list:
    # Quoted empty is '', unquoted empty is None.
    fields = []
    for m in re.finditer(r';("(?:[^"]|"")*"(?=;|$)|[^;]*)', ";" + s):
        raw = m.group(1)
        if re.fullmatch(r'"(?:[^"]|"")*"', raw):
            fields.append(raw[1:-1].replace('""', '"'))
        elif raw == "":
            fields.append(None)
        else:
            fields.append(raw)
    return fields


def amount(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return False, None
    d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return (abs(d) < Decimal(10) ** 16), d


def date(v):
    import datetime as dt
    if v is None:
        return True, None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False, None
    try:
        return True, dt.date.fromisoformat(v)
    except ValueError:
        return False, None


def bigint(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"[0-9]+", v) or int(v) >= 2 ** 63:
        return False, None
    return True, int(v)


def ledger_ref(lines):
    out = []
    for p, n, s in clean_ref(lines):
        if n == 0:
            continue
        f = parse_fields(s)
        ok = len(f) == 6
        vals = [None] * 6
        if ok:
            checks = [date(f[0]), bigint(f[1]),
                      (f[2] is None or len(f[2]) <= 50, f[2]), (True, f[3]),
                      amount(f[4]), amount(f[5])]
            ok = all(c[0] for c in checks)
            vals = [c[1] for c in checks] if ok else vals
        out.append((p, n, *vals, ok))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode(spark, folder):
    got = ingest.decode_csv_lines(spark, os.path.join(data_root(), folder)).toPandas()
    lines = lines_of(folder)
    exp = pd.DataFrame([(p, n, bytes(r).decode("latin-1")) for p, n, r in
                        lines[["file_path", "line_no", "raw"]].itertuples(index=False)],
                       columns=["file_path", "line_no", "line"])
    assert diff(got, exp) is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_lines(spark, folder):
    got = csvfiles.clean_ledger_lines(spark.read.parquet(
        os.path.join(data_root(), folder, "csv_lines.parquet"))).toPandas()
    exp = pd.DataFrame(clean_ref(lines_of(folder)), columns=["file_path", "line_no", "line"])
    assert diff(got, exp) is None, diff(got, exp)


def test_clean_lines_writes_one_file_per_input(spark, sf001, tmp_out):
    clean = csvfiles.clean_ledger_lines(spark.read.parquet(os.path.join(sf001, "csv_lines.parquet")))
    manifest = ingest.export_clean_ledger_files(clean, tmp_out).collect()
    ref = clean_ref(lines_of("sf0.001"))
    by_file = {}
    for p, n, s in sorted(ref, key=lambda r: (r[0], r[1])):
        by_file.setdefault(p, []).append(s)
    assert len(manifest) == len(by_file)
    for row in manifest:
        with open(row["path"], "rb") as fh:
            assert fh.read() == "".join(s + "\n" for s in by_file[row["key"]]).encode("utf-8")


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_ledger(spark, folder):
    lines = spark.read.parquet(os.path.join(data_root(), folder, "csv_lines.parquet"))
    got = csvfiles.load_ledger_lines(lines).drop("error").toPandas()
    exp = pd.DataFrame(ledger_ref(lines_of(folder)), columns=list(got.columns))
    assert diff(got, exp) is None, diff(got, exp)


def test_profile(spark, sf01):
    got = csvfiles.profile_files(spark.read.parquet(os.path.join(sf01, "csv_lines.parquet"))).toPandas()
    lines = lines_of("sf0.01")
    rows = []
    for p, g in lines.groupby("file_path"):
        raws = [bytes(r) for r in g.sort_values("line_no")["raw"]]
        first = bytes(g[g.line_no == 0]["raw"].iloc[0]) if (g.line_no == 0).any() else b""

        def valid(b):
            try:
                b.decode("utf-8")
                return True
            except UnicodeDecodeError:
                return False
        rows.append((p, len(g), sum(1 for r in raws if r.decode("latin-1").strip() == ""),
                     all(valid(r) for r in raws), first.startswith(b"\xef\xbb\xbf"),
                     sum(1 for r in raws if r.endswith(b"\r")), first.decode("latin-1").strip(),
                     int(g.line_no.max())))
    exp = pd.DataFrame(rows, columns=list(got.columns))
    assert diff(got, exp) is None, diff(got, exp)


def test_registry_parse_and_violations(spark):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.1", "csv_lines.parquet"))
    parsed = csvfiles.parse_registry_lines(lines)
    rows = parsed.collect()
    assert rows, "registry exports expected in the sample"
    for r in rows:
        if r["ok"]:
            assert r["uf"] is None or len(r["uf"]) <= 2
        else:
            assert r["registro_ans"] is None and r["error"]
    viol = {(r["file_path"], r["registro_ans"]): r["n_lines"]
            for r in csvfiles.registry_key_violations(parsed).collect()}
    counts = {}
    for r in rows:
        if r["ok"]:
            counts[(r["file_path"], r["registro_ans"])] = counts.get((r["file_path"], r["registro_ans"]), 0) + 1
    exp = {k: v for k, v in counts.items() if k[1] is None or v > 1}
    assert viol == exp


def test_csv_parser_edge_cases(spark):
    # Made-up ledger lines for the test: quoting, empties, field counts.
    rows = [
        ("a/demonstracoes_contabeis/1T2024.csv", 0, b"DT;REG;CONTA;DESC;INI;FIM"),
        ("a/demonstracoes_contabeis/1T2024.csv", 1, b'2024-01-01;"0009000123";"411";"A;B ""x""";"1.234,56";"-0,005"'),
        ("a/demonstracoes_contabeis/1T2024.csv", 2, b'2024-01-01;;"411";"";"1,00";'),
        ("a/demonstracoes_contabeis/1T2024.csv", 3, b'01/01/2024;1;"411";"x";"1,00";"2,00"'),
        ("a/demonstracoes_contabeis/1T2024.csv", 4, b'2024-01-01;1;"411";"1,00";"2,00"'),
        ("a/demonstracoes_contabeis/1T2024.csv", 5, b'   \r'),
        ("a/demonstracoes_contabeis/1T2024.csv", 6, b'2024-01-01;"";"411";"x";"1,00";"2,00"\r'),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, raw binary")
    got = {r["line_no"]: r for r in csvfiles.load_ledger_lines(df).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    r1 = got[1]
    # "1.234,56" becomes 1.234.56, which is not a number, so the line is rejected.
    assert not r1["ok"] and r1["error"] == "bad saldo_inicial"
    assert got[2]["ok"] and got[2]["registro_ans"] is None and got[2]["descricao"] == "" \
        and got[2]["saldo_final"] is None
    assert not got[3]["ok"] and "data_referencia" in got[3]["error"]
    assert not got[4]["ok"] and got[4]["error"] == "field count 5"
    assert not got[6]["ok"] and got[6]["error"] == "bad registro_ans"


def test_registry_edge_cases(spark):
    # Made-up registry export lines for the test.
    head = ";".join(f"c{i}" for i in range(20)).encode()
    good = '"0009000123";"12.345.678/0001-90";"Nome S\xe3o";;;;;;;;"sp";;;;;;;;"1";"2001-02-03"\r'
    bad_uf = good.replace('"sp"', '"SPX"')
    short = ";".join(["1"] * 19)
    rows = [("d/r1/Relatorio_cadop.csv", 0, head),
            ("d/r1/Relatorio_cadop.csv", 1, good.encode("latin-1")),
            ("d/r1/Relatorio_cadop.csv", 2, bad_uf.encode("latin-1")),
            ("d/r1/Relatorio_cadop.csv", 3, short.encode()),
            ("d/r1/Relatorio_cadop.csv", 4, good.replace('"0009000123"', '"9000123"').encode("latin-1")),
            ("d/r1/other.csv", 1, good.encode("latin-1"))]
    df = spark.createDataFrame(rows, "file_path string, line_no long, raw binary")
    parsed = {r["line_no"]: r for r in csvfiles.parse_registry_lines(df).collect()}
    assert set(parsed) == {1, 2, 3, 4}
    assert parsed[1]["ok"] and parsed[1]["registro_ans"] == 9000123
    assert parsed[1]["razao_social"] == "Nome S\xe3o" and parsed[1]["uf"] == "sp"
    assert str(parsed[1]["data_registro_ans"]) == "2001-02-03"
    assert not parsed[2]["ok"] and parsed[2]["error"] == "bad uf"
    assert not parsed[3]["ok"] and parsed[3]["error"] == "field count 19"
    viol = [tuple(r) for r in csvfiles.registry_key_violations(csvfiles.parse_registry_lines(df)).collect()]
    assert viol == [("d/r1/Relatorio_cadop.csv", 9000123, 2)]


def test_rejects_by_reason(spark, sf01):
    lines = spark.read.parquet(os.path.join(sf01, "csv_lines.parquet"))
    parsed = csvfiles.load_ledger_lines(lines)
    got = csvfiles.rejects_by_reason(parsed).collect()
    bad = parsed.where("NOT ok").collect()
    assert sum(r["n_lines"] for r in got) == len(bad) > 0
    for r in got:
        lines_of_group = [b["line_no"] for b in bad if b["file_path"] == r["file_path"] and b["error"] == r["error"]]
        assert (r["first_line"], r["last_line"], r["n_lines"]) == (min(lines_of_group), max(lines_of_group),
                                                                   len(lines_of_group))


def test_named_date_formats_and_encoding(spark):
    # Made-up ledger lines for the test: a day-first date and a UTF-8 file.
    rows = [("a/demonstracoes_contabeis/1T2024.csv", 0, b"h"),
            ("a/demonstracoes_contabeis/1T2024.csv", 1, '01/10/2023;1;"1";"Saúde";1;2'.encode("utf-8")),
            ("a/demonstracoes_contabeis/1T2024.csv", 2, b'2023-1-05;1;"1";"x";1;2'),
            ("a/demonstracoes_contabeis/1T2024.csv", 3, b'2023-10-01;1;"1";"x";1;2')]
    df = spark.createDataFrame(rows, "file_path string, line_no long, raw binary")
    iso = {r["line_no"]: r for r in csvfiles.load_ledger_lines(df).collect()}
    assert not iso[1]["ok"] and not iso[2]["ok"] and iso[3]["ok"]
    named = {r["line_no"]: r for r in csvfiles.load_ledger_lines(
        df, encoding="UTF-8", date_formats=("yyyy-MM-dd", "dd/MM/yyyy")).collect()}
    assert str(named[1]["data_referencia"]) == "2023-10-01" and named[1]["descricao"] == "Saúde"
    assert not named[2]["ok"]
