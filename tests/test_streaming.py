"""Streaming jobs: fed in pieces, stopped and restarted, they end equal to
the batch jobs over the whole table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from compare import diff
from conftest import data_root
from ledgerflow.operators import archives, csvfiles
from ledgerflow.operators.ledger import claims_by_insurer_quarter, top_expenses_latest_quarter
from ledgerflow.sources.tables import VersionedTable
from ledgerflow.streaming import jobs


def split_table(src: str, dst: str, name: str, parts: int, seed: int = 7) -> list[str]:
    """Write ``parts`` shuffled slices of a table as separate files; return their paths."""
    table = pq.read_table(src)
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    paths = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dst, f"part{i:03d}", f"{name}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged(tmp_out, name, folder="sf0.01", parts=4):
    """Slices written to a holding folder; moved into the watched folder in two waves."""
    hold = os.path.join(tmp_out, "hold")
    watched = os.path.join(tmp_out, "in")
    os.makedirs(watched)
    paths = split_table(os.path.join(data_root(), folder, f"{name}.parquet"), hold, name, parts)

    def release(idx):
        for i in idx:
            os.rename(paths[i], os.path.join(watched, f"{name}-{i:03d}.parquet"))
    return watched, release


def test_ledger_file_loads_resume(spark, tmp_out):
    watched, release = staged(tmp_out, "csv_lines")
    out, ck = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")
    release([0, 1])
    jobs.run_stream(jobs.load_ledger_stream(spark, jobs.table_stream(spark, watched, "csv_lines", 1), out, ck))
    release([2, 3])
    jobs.run_stream(jobs.load_ledger_stream(spark, jobs.table_stream(spark, watched, "csv_lines", 1), out, ck))
    got = jobs.read_loaded_lines(spark, out).drop("error").toPandas()
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.01", "csv_lines.parquet"))
    exp = csvfiles.load_ledger_lines(lines).drop("error").toPandas()
    assert diff(got, exp[got.columns]) is None
    assert len(got) == len(got[["file_path", "line_no"]].drop_duplicates())


def test_archive_unpack_resume(spark, tmp_out):
    watched, release = staged(tmp_out, "archives", "sf0.1", parts=3)
    out, ck = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")
    release([0])
    jobs.run_stream(jobs.unpack_stream(spark, jobs.table_stream(spark, watched, "archives"), out, ck))
    release([1, 2])
    jobs.run_stream(jobs.unpack_stream(spark, jobs.table_stream(spark, watched, "archives"), out, ck))
    got = spark.read.parquet(out).drop("error").toPandas()
    files = spark.read.parquet(os.path.join(data_root(), "sf0.1", "archives.parquet"))
    exp = archives.unpack(files).drop("error").toPandas()
    assert diff(got, exp[got.columns]) is None


def test_claims_history_and_top_expenses_resume(spark, tmp_out):
    watched, release = staged(tmp_out, "ledger", parts=5)
    ledger = spark.read.parquet(os.path.join(data_root(), "sf0.01", "ledger.parquet"))
    registry = spark.read.parquet(os.path.join(data_root(), "sf0.01", "operadoras.parquet"))
    hist = VersionedTable(spark, os.path.join(tmp_out, "hist"))
    state = VersionedTable(spark, os.path.join(tmp_out, "state"))
    report = VersionedTable(spark, os.path.join(tmp_out, "report"))
    ck1, ck2 = os.path.join(tmp_out, "ck1"), os.path.join(tmp_out, "ck2")

    def run_both():
        jobs.run_stream(jobs.claims_history_stream(spark, jobs.table_stream(spark, watched, "ledger", 1), hist, ck1))
        jobs.run_stream(jobs.top_expenses_stream(spark, jobs.table_stream(spark, watched, "ledger", 1),
                                           registry, state, report, ck2))

    release([0, 1])
    run_both()
    release([2, 3, 4])
    run_both()
    got = hist.read().toPandas()
    exp = claims_by_insurer_quarter(ledger).toPandas()
    assert diff(got, exp[got.columns]) is None
    got = [tuple(r) for r in jobs.read_report(spark, report).collect()]
    exp = [tuple(r) for r in top_expenses_latest_quarter(ledger, registry).collect()]
    assert got == exp


def test_streams_over_empty_input_give_empty_results(spark, tmp_out):
    import pyarrow as pa

    # Made-up empty tables for the test, with the real schemas.
    for name in ("csv_lines", "archives", "ledger"):
        schema = pq.read_schema(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        pq.write_table(pa.Table.from_batches([], schema=schema), os.path.join(tmp_out, f"{name}.parquet"))
    pq.write_table(pq.read_table(os.path.join(data_root(), "sf0.001", "operadoras.parquet")),
                   os.path.join(tmp_out, "operadoras.parquet"))
    assert jobs.stream_ledger_file_loads(spark, tmp_out).count() == 0
    assert jobs.stream_archive_unpack(spark, tmp_out).count() == 0
    assert jobs.streaming_claims_history(spark, tmp_out).count() == 0
    assert jobs.streaming_top_expenses_latest_quarter(spark, tmp_out).count() == 0
