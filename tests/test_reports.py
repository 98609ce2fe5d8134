"""Ledger reports against the SQL stating their results, run on DuckDB, on two data sets:
the regular sample and a copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff
from conftest import data_root, duck
from ledgerflow.operators import audit
from ledgerflow.plans import reports
from ledgerflow.sources.tables import dealt_by

REPORT_SQL = sorted(n for n in dir(reports) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("const", REPORT_SQL)
def test_report_matches_sql(spark, folder, const):
    data_dir = os.path.join(data_root(), folder)
    job = getattr(reports, const[: -len("_SQL")].lower())
    got = job(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(getattr(reports, const)).df()
    assert diff(got, expected) is None, diff(got, expected)


def test_flagship_plan_is_jvm_only_and_top_k(spark, sf01):
    df = reports.top_expenses_latest_quarter(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_nulls_first_then_key(spark):
    from ledgerflow.operators.ledger import top_expenses_latest_quarter

    # Made-up ledger and registry rows for the test.
    ledger = spark.createDataFrame(
        [("2024-10-01", 3, "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS MEDICO HOSPITALAR", None),
         ("2024-10-01", 2, "eventos/ sinistros conhecidos ou avisados x medico hospitalar", "5.00"),
         ("2024-10-01", 1, "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS MEDICO HOSPITALAR", "5.00"),
         ("2024-10-01", 4, "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS MÉDICO HOSPITALAR", "9.00"),
         ("2024-10-01", 5, "EVENTOS/SINISTROS CONHECIDOS OU AVISADOS MEDICO HOSPITALAR", "9.00"),
         ("2024-07-01", 6, "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS MEDICO HOSPITALAR", "99.00"),
         (None, 7, "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS MEDICO HOSPITALAR", "99.00")],
        "d string, registro_ans long, descricao string, v string",
    ).selectExpr("cast(d as date) data_referencia", "registro_ans", "descricao",
                 "cast(v as decimal(18,2)) saldo_final")
    registry = spark.createDataFrame([(i, f"N{i}") for i in range(1, 8)],
                                     "registro_ans long, razao_social string")
    rows = [tuple(r) for r in top_expenses_latest_quarter(ledger, registry).collect()]
    # Accented MEDICO and a missing space after the slash do not match.
    assert [r[0] for r in rows] == [3, 1, 2]
    assert rows[0][2] is None


def test_empty_or_undated_ledger(spark):
    from ledgerflow.operators.ledger import max_date, top_expenses_latest_quarter, top_expenses_latest_year

    schema = "data_referencia date, registro_ans long, descricao string, saldo_final decimal(18,2)"
    registry = spark.createDataFrame([(1, "N1")], "registro_ans long, razao_social string")
    # Made-up ledgers for the test: one empty, one whose only row has no date.
    empty = spark.createDataFrame([], schema)
    undated = spark.createDataFrame(
        [(None, 1, "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS MEDICO HOSPITALAR", None)], schema)
    for ledger in (empty, undated):
        assert [tuple(r) for r in max_date(ledger).collect()] == [(None, None)]
        assert top_expenses_latest_quarter(ledger, registry).count() == 0
        assert top_expenses_latest_year(ledger, registry).count() == 0


def test_missing_reports_need_a_latest_date(spark):
    from ledgerflow.operators.audit import missing_reports_latest_quarter

    registry = spark.createDataFrame([(1, "N1"), (2, "N2")], "registro_ans long, razao_social string")
    # Made-up ledgers for the test.
    undated = spark.createDataFrame([(None, 1)], "data_referencia date, registro_ans long")
    assert missing_reports_latest_quarter(undated, registry).count() == 0
    dated = spark.createDataFrame([("2024-10-01", 1), ("2024-07-01", 2)], "d string, registro_ans long") \
        .selectExpr("cast(d as date) AS data_referencia", "registro_ans")
    rows = [tuple(r) for r in missing_reports_latest_quarter(dated, registry).collect()]
    assert [(k, n, str(d)) for k, n, d in rows] == [(2, "N2", "2024-07-01")]


def test_whole_ledger_rows_are_dealt_out_before_they_are_grouped(spark, sf01):
    ledger = spark.read.parquet(f"{sf01}/ledger.parquet")
    for job in (audit.ledger_quality_by_file, audit.claims_development):
        plan = job(ledger)._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" not in plan.split("REPARTITION_BY_NUM")[1]
    dealt = dealt_by(spark.range(1000), "id", most=20)
    assert dealt.rdd.getNumPartitions() == 50 and dealt.distinct().count() == 1000
