"""Claims reports per site: against the single-ledger reports, and their records of what is missing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.operators import ledger as ops
from ledgerflow.plans import sites
from ledgerflow.session import job_dir
from ledgerflow.sources.tables import VersionedTable

CLAIM = "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS DE ASSISTENCIA MEDICO HOSPITALAR"


def test_sites_have_latest_dates_of_their_own(spark):
    # Amounts and names are made up for the test.
    day = dt.date
    ledger = spark.createDataFrame([
        ("a", "1t2023.csv", day(2023, 1, 1), 1, CLAIM, 5), ("a", "4t2023.csv", day(2023, 10, 1), 1, CLAIM, 7),
        ("a", "4t2023.csv", day(2023, 10, 1), 1, CLAIM, 7), ("a", "4t2023.csv", day(2023, 10, 1), 2, CLAIM, None),
        ("a", "4t2023.csv", day(2023, 10, 1), 9, CLAIM, 99),
        # The latest date counts even without claims, and then leaves the quarter's report empty.
        ("b", "1t2024.csv", day(2024, 1, 1), 1, CLAIM, 3), ("b", "2t2024.csv", day(2024, 4, 1), 1, "other", 4),
        ("c", "1t2024.csv", day(2024, 1, 1), 1, CLAIM, 3),
    ], "site string, name string, data_referencia date, registro_ans long, descricao string, saldo_final int") \
        .withColumn("saldo_final", F.col("saldo_final").cast("decimal(18,2)"))
    registry = spark.createDataFrame([("a", 1, "A"), ("a", 2, None), ("b", 1, "B"), ("b", 9, "X")],
                                     "site string, registro_ans long, razao_social string")
    reports = sites.site_reports(ledger, registry)
    got = {(r.site, r.report, r["rank"]): (r.registro_ans, r.razao_social, r.total and int(r.total)) for r in reports.collect()}
    assert got == {("a", "quarter", 1): (2, None, None), ("a", "quarter", 2): (1, "A", 14),
                   ("a", "year", 1): (2, None, None), ("a", "year", 2): (1, "A", 19), ("b", "year", 1): (1, "B", 3)}
    known = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "site string")
    failed = spark.createDataFrame([("c", "HTTP 404")], "site string, error string")
    missing = sites.missing_reports(known, reports, ledger, registry, failed).collect()
    assert {(r.site, r.report): r.reason for r in missing} == {
        ("b", "quarter"): "no claims of registered insurers",
        **{("c", r): "no registry: HTTP 404" for r in sites.REPORTS},
        **{("d", r): "no ledger; no registry: no export listed" for r in sites.REPORTS}}
    lacking = sites.missing_quarters(known, ledger).groupBy("site").count().collect()
    assert {r.site: r["count"] for r in lacking} == {"a": 6, "b": 6, "c": 7, "d": 8}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_each_site_equals_the_single_ledger_reports(spark, sample):
    reports = sites.top_expenses_from_listings(spark, os.path.join(data_root(), sample)).collect()
    ledger = sites.by_site(VersionedTable(
        spark, f"{job_dir(spark, 'prepare_ledger_from_listings')}/ledger").read(), sites.LEDGER_LISTING)
    registry = sites.by_site(VersionedTable(
        spark, f"{job_dir(spark, 'prepare_registry_from_listings')}/registry").read(), sites.SITE_REGISTRY)
    names = sorted({r.site for r in reports})
    assert names
    for site in names[:2]:
        mine = F.col("site") == site
        for report, job in (("quarter", ops.top_expenses_latest_quarter), ("year", ops.top_expenses_latest_year)):
            want = [tuple(r) for r in job(ledger.where(mine), registry.where(mine)).collect()]
            got = sorted((r["rank"], r.registro_ans, r.razao_social, r.total) for r in reports
                         if (r.site, r.report) == (site, report))
            assert [r[1:] for r in got] == want and [r[0] for r in got] == list(range(1, len(want) + 1))
