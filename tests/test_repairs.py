"""Repaired descriptions against a plain version of the rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from conftest import data_root
from ledgerflow.plans import repairs
from ledgerflow.session import job_dir
from ledgerflow.sources.tables import VersionedTable

LOST = "�"


def expected(texts: Counter) -> set[tuple]:
    decoded, sound = {t: repairs.decode_again(t) for t in texts}, Counter()
    for text, n in texts.items():
        if LOST not in decoded[text]:
            sound[decoded[text]] += n

    def repair(text: str) -> str:
        fits = [t for t in sound if len(t) == len(text)
                and all(a == b if b != LOST else ord(a) > 127 for a, b in zip(t, text))] if LOST in text else []
        return min(fits, key=lambda t: (-sound[t], t), default=text)

    return {(t, repair(decoded[t]), n) for t, n in texts.items()}


def test_decoding_is_undone_once():
    assert repairs.decode_again("MÃ\x89DICO Ãé é") == "MÉDICO Ãé é"
    assert repairs.decode_again("Ã\x83Â\x89") == "Ã\x89" and repairs.decode_again("€Ã\x89") == "€Ã\x89"


def test_made_up_descriptions(spark):
    rows = ["MÉDICO"] * 2 + ["MÈDICO"] * 3 + ["MÃ\x89DICO"] * 2 + [f"M{LOST}DICO", f"m{LOST}dico", "MEDICO", None, "", "50% É_\\",
                                                               f"50% {LOST}_\\", f"50x {LOST}_\\", f"É{LOST}", "ÉÇ", "ÈÇ", "ÈÇ"]
    got = repairs.repair_descriptions(spark.createDataFrame([(r,) for r in rows], "descricao string")).collect()
    assert {tuple(r) for r in got} == expected(Counter(r for r in rows if r is not None))
    assert {r.repaired for r in got if r.descricao in (f"M{LOST}DICO", f"É{LOST}")} == {"MÉDICO", "ÉÇ"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_descriptions(spark, folder):
    d = os.path.join(data_root(), folder)
    source = spark.read.parquet(f"{d}/ledger.parquet")
    texts = Counter(r.descricao for r in source.select("descricao").collect())
    texts.pop(None, None)
    got = {tuple(r) for r in repairs.repair_account_descriptions(spark, d).collect()}
    assert got == expected(texts)
    whole = VersionedTable(spark, f"{job_dir(spark, 'repair_account_descriptions')}/ledger").read()
    repaired = {t: r for t, r, _ in got}
    want = Counter((r.registro_ans, repaired.get(r.descricao), r.saldo_final) for r in source.collect())
    assert Counter((r.registro_ans, r.descricao, r.saldo_final) for r in whole.collect()) == want
