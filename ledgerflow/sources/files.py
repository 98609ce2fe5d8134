"""Byte-exact file sinks run inside Spark tasks.

Spark's own writers choose file names and line handling; these sinks are for
outputs whose bytes matter (a byte-order mark, LF record ends, stored ZIP
members, files named after their source). Each task streams its sorted rows
into the target files, writing under a temporary name and renaming at the
end, so a retried or speculative task never leaves a partial file behind.

The target is a folder every executor mounts at the same path, or the URI of
an object store or HDFS (see :mod:`ledgerflow.sources.filestore`). A target
in a store that tasks cannot write to fails the job.
"""

from __future__ import annotations

import os
import warnings
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.filestore import OutputFile

# Fixed member timestamp for ZIPs we write, so reruns give equal bytes.
ZIP_EPOCH = (1980, 1, 1, 0, 0, 0)

MANIFEST_SCHEMA = "key string, path string, n_records long, n_bytes long, error string"


class UnsafeName(ValueError):
    """A member or file name that would land outside its target folder."""


def safe_join(root: str, name: str) -> str:
    """``root/name``, refusing absolute names and ``..`` steps."""
    if not name or name.startswith(("/", "\\")) or "\x00" in name:
        raise UnsafeName(name)
    parts = name.replace("\\", "/").split("/")
    if any(p in ("..", "") for p in parts) or parts[-1] == ".":
        raise UnsafeName(name)
    return "/".join([root.rstrip("/"), *(p for p in parts if p != ".")])


class _TextFile:
    """One output text file being written under a temporary name."""

    def __init__(self, key, final: str, bom: bool):
        self.key, self.count = key, 0
        self.file = OutputFile(final)
        if bom:
            self.file.write("\ufeff".encode())

    def write(self, text: str | None, line_end: str) -> None:
        self.file.write((("" if text is None else text) + line_end).encode())
        self.count += 1

    def publish(self, zip_member: bool) -> tuple:
        """Close, move into place and optionally pack as the single deflated
        member of ``<final>.zip``; returns the manifest row."""
        final, size = self.file.final, self.file.publish()
        if zip_member:
            packed = OutputFile(f"{final}.zip")
            info = zipfile.ZipInfo(final.rsplit("/", 1)[-1], date_time=ZIP_EPOCH)
            info.compress_type = zipfile.ZIP_DEFLATED
            with zipfile.ZipFile(packed.handle, "w") as zf, self.file.reopen() as src, \
                    zf.open(info, "w", force_zip64=True) as dst:
                while chunk := src.read(1 << 20):
                    dst.write(chunk)
            packed.publish()
        return (self.key, final, self.count, size, None)


def write_text_files(df: DataFrame, key: str, order: list[str], text: str, out_dir: str,
                     name: str | None = None, bom: bool = False, line_end: str = "\n",
                     zip_members: bool = False) -> DataFrame:
    """Write one UTF-8 text file per ``key``: ``text`` values in ``order``,
    each followed by ``line_end``, optionally starting with a byte-order mark
    and optionally packed as the single deflated member of a ZIP.

    ``name`` (default ``key``) is the file's relative path under ``out_dir``.
    Returns a manifest with one row per file. Rows are hash-partitioned by
    key and sorted within partitions, so a file is written by one task as a
    stream and memory stays bounded by one batch.
    """
    name = name or key
    cols = [F.col(key).alias("_k"), F.col(name).alias("_n"), F.col(text).alias("_t")]
    prepared = (df.select(*cols, *order).repartition(F.col("_k"))
                .sortWithinPartitions("_k", *order).select("_k", "_n", "_t"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        current = None       # the file being written
        skipped = object()   # key of a refused name, whose rows are dropped
        for batch in batches:
            for k, n, t in zip(batch["_k"], batch["_n"], batch["_t"]):
                if k == skipped:
                    continue
                if current is None or current.key != k:
                    if current is not None:
                        out.append(current.publish(zip_members))
                        current = None
                    try:
                        current = _TextFile(k, safe_join(out_dir, n), bom)
                    except UnsafeName:
                        out.append((k, None, 0, 0, f"unsafe name {n!r}"))
                        skipped = k
                        continue
                current.write(t, line_end)
        if current is not None:
            out.append(current.publish(zip_members))
        yield pd.DataFrame(out, columns=["key", "path", "n_records", "n_bytes", "error"])

    return prepared.mapInPandas(run, MANIFEST_SCHEMA)


def write_binary_files(df: DataFrame, name: str, content: str, out_dir: str,
                       key: str | None = None) -> DataFrame:
    """Store each row's ``content`` byte for byte as ``out_dir/<name>``.

    Names that escape the folder are refused and reported, not written.
    The caller decides which row wins a name; rows should be unique by name.
    """
    key = key or name
    prepared = df.select(F.col(key).alias("_k"), F.col(name).alias("_n"), F.col(content).alias("_c"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, n, c in zip(batch["_k"], batch["_n"], batch["_c"]):
                try:
                    final = safe_join(out_dir, n)
                except UnsafeName:
                    out.append((k, None, 0, 0, f"unsafe name {n!r}"))
                    continue
                file = OutputFile(final)
                file.write(bytes(c))
                out.append((k, final, 1, file.publish(), None))
            yield pd.DataFrame(out, columns=["key", "path", "n_records", "n_bytes", "error"])

    return prepared.mapInPandas(run, MANIFEST_SCHEMA)


def write_zip_bundles(df: DataFrame, bundle: str, member: str, content: str, order: list[str],
                      out_dir: str, compression: int = zipfile.ZIP_STORED) -> DataFrame:
    """Write one ZIP per ``bundle`` value with rows as members in ``order``.

    Members carry a fixed timestamp, so rerunning gives the same bytes. Rows
    of a bundle arrive sorted in one task and are streamed into the archive
    one member at a time.
    """
    prepared = (df.select(F.col(bundle).alias("_b"), F.col(member).alias("_m"),
                          F.col(content).alias("_c"), *order)
                .repartition(F.col("_b")).sortWithinPartitions("_b", *order)
                .select("_b", "_m", "_c"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        state = None  # [bundle, output file, archive, count]

        def close(st):
            b, file, zf, count = st
            zf.close()
            out.append((b, file.final, count, file.publish(), None))

        for batch in batches:
            for b, m, c in zip(batch["_b"], batch["_m"], batch["_c"]):
                if state is None or state[0] != b:
                    if state is not None:
                        close(state)
                    file = OutputFile(safe_join(out_dir, b))
                    state = [b, file, zipfile.ZipFile(file.handle, "w", allowZip64=True), 0]
                info = zipfile.ZipInfo(m, date_time=ZIP_EPOCH)
                info.compress_type = compression
                with warnings.catch_warnings():
                    # Two members may share a name on purpose; both are kept.
                    warnings.simplefilter("ignore", UserWarning)
                    state[2].writestr(info, bytes(c))
                state[3] += 1
        if state is not None:
            close(state)
        yield pd.DataFrame(out, columns=["key", "path", "n_records", "n_bytes", "error"])

    return prepared.mapInPandas(run, MANIFEST_SCHEMA)


def store_manifest(manifest: DataFrame, out_dir: str) -> DataFrame:
    """Run a sink by storing its manifest as a table in ``out_dir/_manifest``
    (one action; no per-file rows pass through the driver) and return it."""
    from ledgerflow.sources.tables import replace_and_read

    return replace_and_read(manifest.sparkSession, os.path.join(out_dir, "_manifest"), manifest)
