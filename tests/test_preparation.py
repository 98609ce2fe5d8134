"""Preparations from portal pages to tables, with results worked out by hand. Pages and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from conftest import data_root
from ledgerflow.operators import csvfiles
from ledgerflow.plans import preparation
from ledgerflow.session import job_dir

SITE = "http://h.example/FTP/PDA/demonstracoes_contabeis/"
REGISTRY = "http://h.example/operadoras_de_plano_de_saude_ativas/"
ROL = "http://h.example/rol/2024/"
HEAD = b"DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"


def line(account: str, amount: str) -> bytes:
    return f'"2024-01-01";"0007";"{account}";"conta";"1,00";"{amount}"\r\n'.encode()


def entry(number: str, name: str = "A", fields: int = 20) -> str:
    return ";".join([number, "1", name, *[""] * (fields - 3)])


def packed(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, data in members.items():
            zf.writestr(name.replace("_", "."), data)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("site"))
    day = lambda n: dt.datetime(2025, 1, n)
    pages = [
        (SITE, day(1), 200, "text/html", "<a href='1T2024.csv'>f</a><a href='2T2023.zip'>f</a><a href='2024/'>2024</a>"),
        (SITE + "2024/", day(1), 200, "text/html",
         "<a href='1t2024.zip'>f</a><a href='3T2024.zip'>f</a><a href='4T2024.csv'>f</a>"),
        (REGISTRY, day(1), 200, "text/html", "<a href='Relatorio_cadop.csv'>f</a>"),
        (ROL, day(1), 200, "text/html", "<a href='http://h.example/2.pdf'>Anexo II</a>"
         "<a href='http://h.example/1.pdf'>Anexo I</a>"),
        (ROL + "b c", day(1), 200, "text/html", "<a href='x.pdf'>Anexo I</a><a href='http://h.example/3.pdf'>Anexo II</a>"),
    ]
    cadop = REGISTRY + "Relatorio_cadop.csv"
    text = lambda *lines: "\n".join(["h", *lines]).encode("latin-1")
    files = [
        (SITE + "1T2024.csv", day(1), 200, HEAD + line("1", "5,00")),
        (SITE + "2T2023.zip", day(1), 200, packed(x_txt=b"no", **{"2T2023_CSV": HEAD + line("2", "6,50") + b"\r\n" + line("3", "x")})),
        # The same quarter again, later in the listing.
        (SITE + "2024/1t2024.zip", day(1), 200, packed(**{"1t2024_csv": HEAD + line("4", "7,00") + line("4", "7,00")})),
        (SITE + "2024/3T2024.zip", day(1), 200, b"not a zip"),
        (SITE + "2024/4T2024.csv", day(1), 200, HEAD + line("9", "1,00")), (SITE + "2024/4T2024.csv", day(2), 503, b""),
        (cadop, day(1), 200, text(entry("01"), entry("2"), entry("3"), entry("5", fields=19))),
        (cadop, day(2), 200, b"<html>busy</html>"), (cadop, day(3), 404, text(entry("9"))),
        (cadop, day(4), 200, text('"1";"1";"A"' + ";" * 17 + "\r", entry("4", "é"), entry("2", "old"), entry("2", "B"))),
        (cadop, day(5), 200, text(entry("4", "é"), entry("1"), entry("2", "B"))),
        ("http://h.example/1.pdf", day(1), 200, b"one"), ("http://h.example/2.pdf", day(1), 204, b""),
        ("http://h.example/3.pdf", day(1), 200, b"old"), ("http://h.example/3.pdf", day(2), 404, b"gone"),
    ]
    spark.createDataFrame(pages, "url string, fetched_at timestamp, status int, content_type string, html string") \
        .write.parquet(f"{out}/web_pages.parquet")
    spark.createDataFrame([(u, t, s, "x", bytearray(c)) for u, t, s, c in files],
                          "url string, fetched_at timestamp, status int, content_type string, content binary") \
        .write.parquet(f"{out}/fetched_files.parquet")
    return out


def test_ledger(spark, folder):
    got = preparation.prepare_ledger_from_listings(spark, folder)
    assert got.columns == ["seed", "name", "line_no", *csvfiles.LEDGER_FIELDS]
    assert sorted((r.seed, r.name, r.line_no, r.registro_ans, r.cd_conta_contabil, float(r.saldo_final))
                  for r in got.collect()) == [(SITE, "1t2024.csv", 1, 7, "4", 7.0), (SITE, "1t2024.csv", 2, 7, "4", 7.0),
                                              (SITE, "2t2023.csv", 1, 7, "2", 6.5)]


def test_registry(spark, folder):
    got = preparation.prepare_registry_from_listings(spark, folder).collect()
    assert sorted((r.seed, r.registro_ans, r.razao_social) for r in got) == [
        (REGISTRY, 1, "A"), (REGISTRY, 2, "B"), (REGISTRY, 4, "é")]


def test_registry_changes(spark, folder):
    got = preparation.registry_changes_between_exports(spark, folder).collect()
    assert sorted((r.fetched_at.day, r.previous_at.day, r.registro_ans, r.change, r.changed_columns) for r in got) == [
        (4, 1, 2, "changed", ["razao_social"]), (4, 1, 3, "removed", []), (4, 1, 4, "added", [])]


def test_annexes(spark, folder):
    got = {(r.url, r.label): (r.saved, None if r.content is None else bytes(r.content), r.position)
           for r in preparation.bundle_annex_files(spark, folder).collect()}
    assert got == {(ROL, "Anexo_II.pdf"): (True, b"", 0), (ROL, "Anexo_I.pdf"): (True, b"one", 1),
                   (ROL + "b c", "Anexo_I.pdf"): (False, None, None), (ROL + "b c", "Anexo_II.pdf"): (False, None, None)}
    root = job_dir(spark, "bundle_annex_files")
    run = f"{root}/{max(os.listdir(root))}"
    archives = [n for n in os.listdir(run) if n.endswith(".zip")]
    assert len(archives) == 1
    with zipfile.ZipFile(f"{run}/{archives[0]}") as zf:
        assert zf.namelist() == ["Anexo_II.pdf", "Anexo_I.pdf"] and zf.read("Anexo_I.pdf") == b"one"


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, key", [
    ("prepare_ledger_from_listings", ["seed", "name", "line_no"]), ("prepare_registry_from_listings", ["seed", "registro_ans"]),
    ("registry_changes_between_exports", ["url", "fetched_at", "registro_ans"]), ("bundle_annex_files", ["url", "label"])])
def test_keys_are_unique_on_samples(spark, sample, job, key):
    got = getattr(preparation, job)(spark, os.path.join(data_root(), sample)).select(*key)
    assert 0 < got.count() == got.distinct().count()


def test_registry_history_keeps_every_version(spark):
    # Exports are made up for the test: a change, a number written with zeros, a leave and a return.
    def export(*entries):
        lines = ["REGISTRO_ANS;" + ";".join("x" * 19)]
        lines += [f"{number};{name}" + ";" * 18 for number, name in entries]
        return ("\n".join(lines) + "\n").encode()

    at = lambda day: dt.datetime(2024, 1, day)
    url = "http://made.up/Relatorio_cadop.csv"
    exports = [export((1, "a"), (2, "b")), export(("01", '"a"'), (2, "c")), b"broken", export((2, "c")),
               export((2, "c"), (1, "a")), export((1, ""), (1, "a"))]
    rows = [(url, at(i + 1), 200, body) for i, body in enumerate(exports)] + [(url, at(9), 503, exports[0])]
    fetched = spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, content binary")
    entries, _, _ = preparation.registry_entries(fetched)
    got = {(r.registro_ans, r.valid_from.day, r.valid_to and r.valid_to.day, r.cnpj)
           for r in preparation.registry_versions(entries).collect()}
    assert got == {(1, 1, 4, "a"), (2, 1, 2, "b"), (2, 2, 6, "c"), (1, 5, None, "a")}


def test_registry_history_gives_back_each_export(spark, sf01):
    history = preparation.registry_history(spark, sf01).toPandas()
    entries, order, _ = preparation.registry_entries(spark.read.parquet(f"{sf01}/fetched_files.parquet"))
    exports = entries.toPandas()
    assert len(history) > 0 and not history.duplicated(["url", "registro_ans", "valid_from"]).any()
    for (url, at), export in exports.groupby(["url", "fetched_at"]):
        valid = history[(history.url == url) & (history.valid_from <= at) & ~(history.valid_to <= at)]
        assert sorted(zip(valid.registro_ans, valid.razao_social.fillna(""))) == sorted(
            (n, f[2]) for n, f in zip(export.registro_ans, export.fields))
