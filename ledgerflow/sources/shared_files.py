"""Text files that many tasks write together.

A file's rows are sorted over the cluster and joined into blocks. The running
sum of the block sizes says where in the file each block belongs, and every
task then writes its blocks there. A repeated task writes the same bytes to the
same places. The file gets its name once all of it is there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import csv_record, file_name
from ledgerflow.session import run_id
from ledgerflow.sources.filestore import mounted_path
from ledgerflow.sources.files import MANIFEST_SCHEMA, UnsafeName, safe_join, store_manifest, write_text_files
from ledgerflow.sources.tables import stored

BLOCKS = "key string, path string, task int, block int, data binary, n_records long, error string"
BOM = "\ufeff".encode()
BLOCKS_AT_ONCE = 8


@contextmanager
def rows_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Jobs run inside pass at most ``most`` rows at once to Python, for rows as large as blocks of a file."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def join_blocks(df: DataFrame, key: str, order: list[str], text: str, out_dir: str, name: str,
                line_end: str) -> DataFrame:
    """Blocks of joined lines; ordered by ``task, block`` they make up each file."""
    lines = df.select(F.col(key).cast("string").alias("_k"), F.col(name).alias("_n"),
                      F.coalesce(text, F.lit("")).alias("_t"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    places = ["_k", *[f"_o{i}" for i in range(len(order))]]
    ordered = lines.repartitionByRange(*places).sortWithinPartitions(*places).select("_k", "_n", "_t")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for (k, n), group in batch.groupby(["_k", "_n"], sort=False, dropna=False):
                k, n = (None if pd.isna(v) else v for v in (k, n))
                try:
                    path, error = safe_join(out_dir, n), None
                    data = (line_end.join(group["_t"]) + line_end).encode()
                except UnsafeName:
                    path, error, data = None, f"unsafe name {n!r}", b""
                rows.append((k, path, task, block, data, 0 if error else len(group), error))
                block += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in BLOCKS.split(", ")])

    return ordered.mapInPandas(run, BLOCKS)


def write_shared_text_files(df: DataFrame, key: str, order: list[str], text: str, out_dir: str,
                            name: str | None = None, bom: bool = False, line_end: str = "\n") -> DataFrame:
    """The files and manifest of :func:`write_text_files`, each file written by several tasks.

    This needs a folder that every executor mounts, since other stores cannot
    write into the middle of a file; there, one task writes each file.
    """
    if mounted_path(out_dir) is None:
        return write_text_files(df, key, order, text, out_dir, name, bom, line_end)
    blocks = stored(join_blocks(df, key, order, text, out_dir, name or key, line_end), "text-blocks")
    before = Window.partitionBy("path").orderBy("task", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row per block, not per line.
    starts = blocks.where("path IS NOT NULL").select("path", "task", "block", F.octet_length("data").alias("size")) \
        .select("task", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    head, suffix = BOM if bom else b"", f".tmp-{run_id()}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, data in zip(batch["path"], batch["start"], batch["data"]):
                target = mounted_path(path) + suffix
                os.makedirs(os.path.dirname(target), exist_ok=True)
                with open(os.open(target, os.O_CREAT | os.O_WRONLY, 0o666), "wb") as file:
                    if start == 0:
                        file.write(head)
                    file.seek(len(head) + start)
                    file.write(data)
            yield batch[["path"]].assign(n_bytes=[len(data) for data in batch["data"]])

    with rows_at_once(df.sparkSession, BLOCKS_AT_ONCE):
        written = stored(blocks.join(starts, ["task", "block"]).select("path", "start", "data")
                         .mapInPandas(write, "path string, n_bytes long"), "written-blocks")
    sizes = written.groupBy("path").agg((F.sum("n_bytes") + len(head)).alias("n_bytes"))
    files = blocks.groupBy("key", "path", "error").agg(F.sum("n_records").alias("n_records")).join(sizes, "path", "left")

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size in zip(batch["path"], batch["n_bytes"]):
                if not pd.isna(path):
                    name_file(mounted_path(path), suffix, size)
            yield batch

    return files.select("key", "path", "n_records", F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"), "error") \
        .mapInPandas(publish, MANIFEST_SCHEMA)


def name_file(final: str, suffix: str, size: int) -> None:
    """Give a whole file its name; an earlier attempt may have done so already."""
    present = final + suffix if os.path.exists(final + suffix) else final
    if not os.path.exists(present) or os.path.getsize(present) != size:
        raise OSError(f"{final} is incomplete: do all executors mount its folder?")
    os.replace(present, final)


def write_csv(df: DataFrame, out_dir: str, key: str | None = None, order: list[str] | None = None,
              sep: str = ";", bom: bool = True) -> DataFrame:
    """Write ``df`` as semicolon CSV: a header, then one record per row in
    ``order``; fields quoted only when they hold the separator, a quote, CR
    or LF; nulls empty; UTF-8, optionally with a byte-order mark; LF ends.

    With ``key``, one file ``<key value>.csv`` per value (the key column is
    not written); without, a single ``data.csv``. Returns the manifest.
    """
    columns = [c for c in df.columns if c != key]
    order = list(order or [])
    name = F.concat(file_name(F.col(key).cast("string")), F.lit(".csv")) if key else F.lit("data.csv")
    group = F.col(key).cast("string") if key else F.lit("data")
    header = csv_record(F.array(*[F.lit(c) for c in columns]), sep)
    body = csv_record(F.array(*[F.col(c).cast("string") for c in columns]), sep)
    rows = df.select(group.alias("_g"), name.alias("_name"), F.lit(1).alias("_part"),
                     *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], body.alias("_rec"))
    heads = rows.groupBy("_g", "_name").agg(F.lit(0).alias("_part")).select(
        "_g", "_name", "_part", *[F.lit(None).cast(df.schema[c].dataType).alias(f"_o{i}")
                                  for i, c in enumerate(order)], header.alias("_rec"))
    records = heads.unionByName(rows)
    manifest = write_shared_text_files(records, key="_g", order=["_part"] + [f"_o{i}" for i in range(len(order))],
                                       text="_rec", out_dir=out_dir, name="_name", bom=bom)
    return store_manifest(manifest, out_dir)
