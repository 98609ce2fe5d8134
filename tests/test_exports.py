"""Exported ledger files: sizes against SQL, and the files against the ledger."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_root, duck
from ledgerflow.plans import exports
from ledgerflow.session import job_dir
from ledgerflow.sources import shared_files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_ledger(spark, folder):
    d = os.path.join(data_root(), folder)
    got = exports.export_ledger_csv(spark, d).toPandas()
    assert diff(got, duck(d).execute(exports.EXPORT_LEDGER_CSV_SQL).df()) is None
    root = job_dir(spark, "export_ledger_csv")
    newest = max((os.path.join(root, n) for n in os.listdir(root)), key=os.path.getmtime)
    ledger = spark.read.parquet(os.path.join(d, "ledger.parquet"))
    fields = exports.LEDGER_FIELDS
    back = spark.read.csv(f"{newest}/*.csv", ledger.select(fields).schema, sep=";", header=True, multiLine=True, quote='"',
                          escape='"', encoding="UTF-8")
    # A CSV cannot tell an empty text from a missing one.
    texts = [F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in ledger.select(fields).dtypes]
    assert back.exceptAll(ledger.select(texts)).count() == 0 == ledger.select(texts).exceptAll(back).count()


def test_few_blocks_are_in_memory_at_once(spark):
    sizes = spark.range(0, 100, 1, 1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with shared_files.rows_at_once(spark, 8):
        rows = sizes.mapInPandas(lambda batches: (b.assign(id=len(b)) for b in batches), "id long").collect()
    assert len(rows) == 100 and max(r.id for r in rows) == 8
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
