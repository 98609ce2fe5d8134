"""Results follow the data: changed files, long chains, quiet insurers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.functions.text import drop_one_cr
from ledgerflow.operators import audit
from ledgerflow.operators.estimates import forecast_next_quarter
from ledgerflow.operators.fetch import http_fetcher
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.ledger import claims_by_insurer_quarter, top_expenses_latest_quarter
from ledgerflow.plans import tables
from ledgerflow.plans.tables import upsert_ledger_loads
from ledgerflow.streaming import jobs
from ledgerflow.streaming.jobs import streaming_claims_history

LEDGER = ("data_referencia date, registro_ans bigint, cd_conta_contabil string, descricao string, "
          "saldo_inicial decimal(18,2), saldo_final decimal(18,2), source_file string, loaded_at timestamp")
CLAIM = "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS  DE ASSISTÊNCIA A SAÚDE MEDICO HOSPITALAR"


def write_ledger(spark, folder, balance):
    from decimal import Decimal

    row = (dt.date(2024, 1, 1), 7, "41", CLAIM, Decimal(1), Decimal(balance), "1T2024.csv", dt.datetime(2024, 5, 1))
    spark.createDataFrame([row], LEDGER).write.mode("overwrite").parquet(f"{folder}/ledger.parquet")


def test_changed_files_give_the_current_result(spark, tmp_out):
    for balance in (5, 900):
        write_ledger(spark, tmp_out, balance)
        for _ in range(2):
            assert [r.saldo_final for r in upsert_ledger_loads(spark, tmp_out).collect()] == [balance]
        assert [r.total_despesas for r in streaming_claims_history(spark, tmp_out).collect()] == [balance]


def test_only_added_files_are_read(spark, tmp_out, monkeypatch):
    read = []

    def counted(query, run=jobs.run_stream):
        read.append(run(query))
        return read[-1]

    monkeypatch.setattr(jobs, "run_stream", counted)
    monkeypatch.setattr(tables, "run_stream", counted)
    ledger = spark.read.parquet(os.path.join(data_root(), "sf0.001", "ledger.parquet"))
    os.makedirs(f"{tmp_out}/operadoras.parquet")
    registry = spark.createDataFrame([(r.registro_ans, "Old name") for r in ledger.select("registro_ans").distinct().collect()
                                      if r.registro_ans], "registro_ans long, razao_social string")
    registry.write.mode("overwrite").parquet(f"{tmp_out}/operadoras.parquet")
    old, new = ledger.where("registro_ans % 5 > 0"), ledger.where("registro_ans % 5 = 0 OR registro_ans IS NULL")
    old.coalesce(1).write.parquet(f"{tmp_out}/ledger.parquet")
    checks = {
        tables.upsert_ledger_loads: lambda rows: audit.merge_loads(None, rows),
        jobs.streaming_claims_history: claims_by_insurer_quarter,
        jobs.streaming_top_expenses_latest_quarter: lambda rows: top_expenses_latest_quarter(rows, registry),
    }
    for present, arrived in ((old, old.count()), (old, 0), (ledger, new.count())):
        if present is ledger:
            new.coalesce(1).write.mode("append").parquet(f"{tmp_out}/ledger.parquet")
        for job, batch in checks.items():
            read.clear()
            got, want = job(spark, tmp_out), batch(present)
            assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
            assert read == [arrived]
    # The registry changes, the ledger doesn't.
    registry.withColumn("razao_social", F.lit("New name")).write.mode("overwrite").parquet(f"{tmp_out}/operadoras.parquet")
    assert {r.razao_social for r in jobs.streaming_top_expenses_latest_quarter(spark, tmp_out).collect()} == {"New name"}


def test_a_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(150)] + [(500, 501), (9, 9)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(151)} | {500: 500, 501: 500}


def test_insurers_silent_for_years_get_a_forecast(spark):
    rows = [(dt.date(2020, 1, 1), 1, CLAIM, 10.0), (dt.date(2024, 10, 1), 2, CLAIM, 20.0)]
    ledger = spark.createDataFrame(rows, "data_referencia date, registro_ans long, descricao string, saldo_final double")
    assert {r.registro_ans: r.forecast for r in forecast_next_quarter(ledger).collect()} == {1: 10.0, 2: 20.0}


def test_malformed_urls_are_errors_and_one_carriage_return_goes(spark):
    assert http_fetcher()("http://localhost/a b")[2].startswith("InvalidURL")
    assert spark.createDataFrame([("x\r\r",)], "v string").select(drop_one_cr("v")).first()[0] == "x\r"
