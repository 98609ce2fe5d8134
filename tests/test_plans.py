"""Physical plans of the reports, and properties of the text functions."""

from __future__ import annotations

import csv
import io
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions import text
from ledgerflow.operators.ledger import top_expenses_latest_quarter, top_expenses_latest_year
from ledgerflow.plans.tables import store_ledger


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_reports_prune_the_stored_ledger(spark, sf01, tmp_out):
    stored = store_ledger(spark, spark.read.parquet(os.path.join(sf01, "ledger.parquet")), tmp_out)
    registry = spark.read.parquet(os.path.join(sf01, "operadoras.parquet"))
    for job in (top_expenses_latest_quarter, top_expenses_latest_year):
        df = job(stored, registry)
        plan = executed_plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        formatted = formatted_plan(spark, df)
        assert "PartitionFilters: [isnotnull(data_referencia" in formatted and "Subquery subquery" in formatted
        assert "ReadSchema: struct<registro_ans:bigint,descricao:string,saldo_final:decimal(18,2)>" in formatted


def test_flagship_reads_four_columns_and_broadcasts_registry(spark, sf01):
    ledger = spark.read.parquet(os.path.join(sf01, "ledger.parquet"))
    registry = spark.read.parquet(os.path.join(sf01, "operadoras.parquet"))
    df = top_expenses_latest_quarter(ledger, registry)
    plan = executed_plan(df)
    assert "BroadcastHashJoin" in plan
    formatted = formatted_plan(spark, df)
    assert ("ReadSchema: struct<data_referencia:date,registro_ans:bigint,descricao:string,"
            "saldo_final:decimal(18,2)>") in formatted
    assert "PushedFilters: [IsNotNull(data_referencia), EqualTo(data_referencia,ScalarSubquery" in formatted


# Property tests run in one Spark job per example batch: strings are
# collected into a small DataFrame and the column function applied there.
texts = st.text(alphabet=st.sampled_from(list(" \t\r\n\x0b\x0c\x1c\x1f\x85\xa0 　ab;\",.éÃ​")),
                max_size=12)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_ustrip_equals_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.ustrip("s")).collect()]
    assert got == [v.strip() for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_amount_fields_touch_only_the_last_two(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.normalize_amount_fields("s")).collect()]
    for v, g in zip(values, got):
        parts = v.split(";")
        if len(parts) >= 3:
            parts[-2:] = [p.replace('"', "").replace(",", ".") for p in parts[-2:]]
        assert g == ";".join(parts)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=5), min_size=1, max_size=10))
def test_csv_records_read_back(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "cells array<string>")
    records = [r[0] for r in df.select(text.csv_record("cells")).collect()]
    for cells, rec in zip(rows, records):
        parsed = next(csv.reader(io.StringIO(rec, newline=""), delimiter=";"), [])
        assert parsed == ["" if c is None else c for c in cells] or (cells in ([""], [None]) and parsed == [])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), texts.filter(lambda s: "\n" not in s and "\r" not in s)),
                         min_size=1, max_size=5), min_size=1, max_size=10))
def test_csv_fields_parse_back(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "cells array<string>")
    got = [list(r[0]) for r in df.select(text.parse_csv_fields(text.csv_record("cells"))).collect()]
    # An empty value and a null both render as an empty unquoted field, read back as null.
    assert got == [[None if c in (None, "") else c for c in cells] for cells in rows]
