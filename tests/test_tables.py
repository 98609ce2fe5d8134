"""Stored ledger tables: full refresh, denormalized copy, merged loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import diff
from conftest import data_root, duck
from ledgerflow.operators import audit
from ledgerflow.plans import tables
from ledgerflow.sources.tables import PartitionedTable, VersionedTable
from ledgerflow.streaming.jobs import merge_into_dates

COLS = audit.LEDGER_COLUMNS

UPSERT_SQL = tables.UPSERT_LEDGER_LOADS_SQL
WITH_REGISTRY_SQL = tables.LEDGER_WITH_REGISTRY_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replace_and_denormalize(spark, folder, tmp_out):
    d = os.path.join(data_root(), folder)
    ledger = spark.read.parquet(os.path.join(d, "ledger.parquet"))
    first = tables.store_ledger(spark, ledger, tmp_out)
    again = tables.store_ledger(spark, ledger, tmp_out)
    src = duck(d).execute("SELECT * FROM ledger").df()
    assert diff(first.toPandas(), src) is None
    assert diff(again.toPandas(), src) is None
    assert len(VersionedTable(spark, tmp_out).versions()) == 2
    got = tables.ledger_with_registry(spark, d).toPandas()
    assert diff(got, duck(d).execute(WITH_REGISTRY_SQL).df()) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_one_by_one_equals_all_at_once(spark, folder, tmp_out):
    d = os.path.join(data_root(), folder)
    ledger = spark.read.parquet(os.path.join(d, "ledger.parquet"))
    expected = duck(d).execute(UPSERT_SQL).df()
    schema = ledger.schema
    all_at_once = tables.current_ledger(spark, f"{tmp_out}/a", schema)
    merge_into_dates(all_at_once, ledger)
    assert diff(all_at_once.read().toPandas(), expected) is None
    stepwise = tables.current_ledger(spark, f"{tmp_out}/b", schema)
    times = sorted(r[0] for r in ledger.select("loaded_at").distinct().collect())
    step = -(-len(times) // 5)
    # Newest loads first: their order doesn't matter.
    for first in reversed(range(0, len(times), step)):
        merge_into_dates(stepwise, ledger.where(ledger.loaded_at.isin(times[first:first + step])))
    assert diff(stepwise.read().toPandas(), expected) is None
    # Merging a load again leaves the table as it is.
    merge_into_dates(stepwise, ledger.where(ledger.loaded_at == times[0]))
    assert diff(stepwise.read().toPandas(), expected) is None


def test_a_load_rewrites_only_its_dates(spark, sf01, tmp_out):
    ledger = spark.read.parquet(os.path.join(sf01, "ledger.parquet"))
    table = tables.current_ledger(spark, tmp_out, ledger.schema)
    merge_into_dates(table, ledger)
    before = table.folders()
    quarter = ledger.where("data_referencia = DATE'2023-04-01'")
    merge_into_dates(table, quarter)
    after = table.folders()
    assert {v for v in after if after[v] != before[v]} == {"2023-04-01"} and len(after) > 10
    assert diff(table.read().toPandas(), duck(sf01).execute(UPSERT_SQL).df()) is None
    # A value left without rows leaves the table; an unfinished write is not seen.
    table.replace(quarter.limit(0), {"2023-04-01"})
    quarter.write.partitionBy("data_referencia").parquet(f"{tmp_out}/rows/_write=unfinished")
    assert table.folders() == {v: w for v, w in before.items() if v != "2023-04-01"}
    assert table.read().where("data_referencia = DATE'2023-04-01'").count() == 0


def test_written_dates_are_told_without_reading_rows(spark, tmp_out):
    # Made up for the test: files that no reader could open.
    for folder in ("day=2024-01-01", "day=__HIVE_DEFAULT_PARTITION__", "_temporary"):
        os.makedirs(f"{tmp_out}/{folder}")
        with open(f"{tmp_out}/{folder}/part-0.parquet", "w") as f:
            f.write("not Parquet")
    table = PartitionedTable(spark, tmp_out, "day", spark.createDataFrame([], "n int, day date").schema)
    assert table.written_values(tmp_out) == {"2024-01-01", None}


def test_only_replaced_dates_change(spark, tmp_out):
    def rows(*pairs):
        return spark.createDataFrame([(n, day and dt.date(2024, 1, day)) for n, day in pairs], "n int, day date")

    table = PartitionedTable(spark, tmp_out, "day", rows().schema)
    table.replace(rows((1, 1), (2, 2), (3, None), (3, None)), {"2024-01-01", "2024-01-02", None})
    table.replace(rows((4, 1)), {"2024-01-01", "2024-01-02"})
    assert sorted(map(str, table.read().collect())) == sorted(map(str, rows((4, 1), (3, None), (3, None)).collect()))
    table.replace(rows(), {"2024-01-01", None})
    assert table.folders() == {} and table.read().collect() == []


def test_new_dates_are_merged_with_nothing(spark, sf001, tmp_out, monkeypatch):
    merged_with = []

    def noted(current, loads, merge=audit.merge_loads):
        merged_with.append(current and {str(r[0]) for r in current.select("data_referencia").distinct().collect()})
        return merge(current, loads)

    monkeypatch.setattr(audit, "merge_loads", noted)
    ledger = spark.read.parquet(os.path.join(sf001, "ledger.parquet"))
    table = tables.current_ledger(spark, tmp_out, ledger.schema)
    first, second = (str(r[0]) for r in ledger.select("data_referencia").dropna().distinct().limit(2).collect())
    for dates in ([first], [second], [first]):
        merge_into_dates(table, ledger.where(ledger.data_referencia.isin(dates)))
    assert merged_with == [None, None, {first}]
    expected = audit.current_rows(ledger.where(ledger.data_referencia.isin(first, second)))
    assert sorted(map(str, table.read().collect())) == sorted(map(str, expected.collect()))
