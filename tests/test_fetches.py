"""The ledger that follows fetched files: order, stops and replaced versions don't matter."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from compare import diff
from conftest import data_root
from ledgerflow.streaming.fetches import ROW, FetchedLedger, parsed_lines, refresh_ledger_from_fetches

SITE = "http://made.up/FTP/PDA/demonstracoes_contabeis/2023/"
FETCHES = "url string, fetched_at timestamp, status int, content binary"


def csv(*rows: tuple[str, int]) -> bytes:
    head = b"DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"
    return head + "".join(f'{d and chr(34) + d + chr(34)};"{n}";"41";"Sinistros";"0,00";"{n},50"\r\n' for d, n in rows).encode("latin-1")


def zipped(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, data in members.items():
            zf.writestr(name.replace("_", "."), data)
    return out.getvalue()


def test_only_the_latest_usable_fetch_of_each_file_counts(spark, tmp_out):
    # Files and replies are made up for the test.
    at = lambda day: dt.datetime(2024, 1, day)
    old = csv(("2023-01-01", 1), ("2023-04-01", 2))
    new = zipped(a_txt=b"x", b_CSV=csv(("2023-01-01", 3), ("", 4), ("bad", 5)))
    batches = [
        [(f"{SITE}1T2023.zip", at(2), 200, zipped(a_csv=old)), (f"{SITE}2t2023.CSV", at(1), 200, csv(("2023-04-01", 7)))],
        [(f"{SITE}1T2023.zip", at(5), 200, new), (f"{SITE}1T2023.zip", at(3), 200, zipped(a_csv=csv(("2023-07-01", 9))))],
        [(f"{SITE}1T2023.zip", at(1), 200, zipped(a_csv=csv(("2023-10-01", 8)))), (f"{SITE}2t2023.CSV", at(9), 503, b""),
         (f"{SITE}1T2023.zip", at(9), 200, b"PK broken"), ("http://made.up/other/1T2023.csv", at(9), 200, old)],
    ]
    want = {(f"{SITE}1T2023.zip", 1, 1, 3), (f"{SITE}1T2023.zip", 1, 2, 4), (f"{SITE}2t2023.CSV", 0, 1, 7)}
    for n, order in enumerate(([0, 1, 2], [2, 1, 0], [0, 0, 1, 2, 1])):
        ledger = FetchedLedger(spark, f"{tmp_out}/{n}")
        for i in order:
            before = ledger.rows.folders()
            ledger.consume(spark.createDataFrame(batches[i], FETCHES))
        rows = ledger.rows.read().collect()
        assert {(r.url, r.member_index, r.line_no, r.registro_ans) for r in rows} == want and len(rows) == 3
        reasons = {(r.fetched_at.day, r.url[-10:]): r.reason for r in ledger.log().collect()}
        assert len(reasons) == 7 and reasons[9, "2t2023.CSV"] == "HTTP 503" and reasons[5, "1T2023.zip"] is None
        assert [(r.line_no, r.error) for r in ledger.rejected().collect()] == [(3, "bad data_referencia")]
        if n == 0:  # the last batch brought nothing new, so no date was written again
            assert ledger.rows.folders() == before


def test_stored_ledger_equals_a_load_of_the_latest_fetches(spark, tmp_out):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.01", "fetched_files.parquet"))
    parts = source.randomSplit([0.5, 0.5], 3)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{tmp_out}/fetched_files.parquet")
        got = refresh_ledger_from_fetches(spark, tmp_out)
    good = source.where("status BETWEEN 200 AND 299 AND url LIKE '%/FTP/PDA/demonstracoes_contabeis/%' "
                        "AND (lower(url) LIKE '%.zip' OR lower(url) LIKE '%.csv')")
    lines = parsed_lines(good).where("ok").toPandas()
    last = lines.groupby("url")["fetched_at"].transform("max")
    assert len(lines) > got.count() > 0
    assert diff(got.toPandas(), lines[lines["fetched_at"] == last][ROW]) is None
