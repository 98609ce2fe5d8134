"""Downloaded files: routing, unpacking, picking the surviving copies,
storing and bundling.

Input rows are ``(path, url, fetched_at, content)``. An archive in a cell is
unpacked by the task that holds it, members yielded one small batch at a time.
Archives stored as files are split: their directories are read first, and
members are then dealt to tasks that each read only their own byte ranges.
Everything else (routing, winners, positions) is plain column work and
aggregation.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import basename
from ledgerflow.sources.filestore import open_input

UNPACK_SCHEMA = ("path string, member_index int, member string, content binary, "
                 "ok boolean, error string")

# Default cap on the bytes unpacked from one archive (4 GiB).
DEFAULT_MAX_UNPACKED = 4 << 30

# The most bytes that fit one binary cell.
MAX_CELL = (1 << 31) - (1 << 20)

# Unpacked bytes that a task is dealt of one stored archive, unless a single member has more.
PART_BYTES = 128 << 20

UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError, NotImplementedError,
              RuntimeError, ValueError)


def route(files: DataFrame) -> DataFrame:
    """Kind by file name only: ``zip`` to unpack, ``csv`` to clean, else ``other``."""
    low = F.lower("path")
    kind = F.when(low.endswith(".zip"), "zip").when(low.endswith(".csv"), "csv").otherwise("other")
    return files.select("path", kind.alias("kind"), F.length("content").cast("long").alias("n_bytes"))


def member_escapes(name: str) -> bool:
    """True when a member name would land outside the folder it is unpacked to."""
    return name.startswith("/") or ".." in name.split("/")


def refusal(info: zipfile.ZipInfo, total: int, max_unpacked: int, max_cell: int) -> str | None:
    """Why a member is not unpacked after ``total`` bytes of its archive, if so."""
    if member_escapes(info.filename):
        return "member name escapes the target folder"
    if info.file_size > max_cell:
        return "member is too large for a cell"
    return "archive exceeds the unpacked size cap" if total + info.file_size > max_unpacked else None


def read_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[bytes | None, str | None]:
    """The member's bytes, or the reason why it has none."""
    try:
        return zf.read(info), None
    except UNREADABLE as exc:
        return None, f"unreadable member: {exc}"


def unpack_zip(path: str, content: bytes, max_unpacked: int = DEFAULT_MAX_UNPACKED,
               max_cell: int = MAX_CELL) -> Iterator[tuple]:
    """Rows ``(path, member_index, member, content, ok, error)`` of one archive."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except UNREADABLE as exc:
        yield (path, -1, None, None, False, f"not a readable zip: {exc}")
        return
    total = 0
    for i, info in enumerate(infos):
        error, data = refusal(info, total, max_unpacked, max_cell), None
        if error is None:
            data, error = read_member(zf, info)
        total += len(data or b"")
        yield (path, i, info.filename, data, error is None, error)


def unpack(files: DataFrame, max_unpacked: int = DEFAULT_MAX_UNPACKED) -> DataFrame:
    """One row per central-directory entry of every ``.zip`` file; unreadable
    archives and members become error rows instead of stopping the job."""
    zips = files.where(F.lower("path").endswith(".zip")).select("path", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["path", "member_index", "member", "content", "ok", "error"]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                size = 0
                for row in unpack_zip(path, bytes(content), max_unpacked):
                    rows.append(row)
                    size += len(row[3] or b"")
                    if size > (64 << 20):
                        yield pd.DataFrame(rows, columns=cols)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=cols)

    return zips.mapInPandas(run, UNPACK_SCHEMA)


def list_members(files: DataFrame, max_unpacked: int = DEFAULT_MAX_UNPACKED, max_cell: int = MAX_CELL,
                 part_bytes: int = PART_BYTES) -> DataFrame:
    """The directory of every stored archive (``path, file``): ``path, file,
    member_index, member, part, error``.

    Only the end of each file is read. Members without ``error`` can be
    unpacked; ``part`` numbers runs of them with about ``part_bytes`` each.
    The size cap counts the sizes that the directory states.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["path", "file", "member_index", "member", "part", "error"]
        for batch in batches:
            for path, file in zip(batch["path"], batch["file"]):
                rows, total = [], 0
                try:
                    with open_input(file) as source, zipfile.ZipFile(source) as zf:
                        for i, info in enumerate(zf.infolist()):
                            error = refusal(info, total, max_unpacked, max_cell)
                            rows.append((path, file, i, info.filename, total // part_bytes, error))
                            total += 0 if error else info.file_size
                except UNREADABLE as exc:
                    rows = [(path, file, -1, None, 0, f"not a readable zip: {exc}")]
                yield pd.DataFrame(rows, columns=cols)

    return files.select("path", "file").mapInPandas(
        run, "path string, file string, member_index int, member string, part long, error string")


def unpack_stored(files: DataFrame, max_unpacked: int = DEFAULT_MAX_UNPACKED, max_cell: int = MAX_CELL,
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """What :func:`unpack` gives, for archives stored as files (``path, file``).

    Several tasks read one archive, each only the members dealt to it, so
    neither an archive's size nor its share of all data bounds the job.
    """
    members = list_members(files, max_unpacked, max_cell, part_bytes)
    # The listing is small however much it stands for, so its partitions are counted here, not merged by size.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = members.repartition(tasks, "path", "part").sortWithinPartitions("path", "part", "member_index")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, group in batch.groupby("file", sort=False):
                if group["error"].notna().all():
                    yield group[["path", "member_index", "member", "error"]].assign(content=None, ok=False)
                    continue
                with open_input(file) as source, zipfile.ZipFile(source) as zf:
                    infos = zf.infolist()
                    for path, i, member, error in zip(*(group[c] for c in ("path", "member_index", "member", "error"))):
                        data, error = read_member(zf, infos[i]) if pd.isna(error) else (None, error)
                        yield pd.DataFrame({"path": [path], "member_index": [i], "member": [member], "content": [data],
                                            "ok": [error is None], "error": [error]})

    return dealt.mapInPandas(run, UNPACK_SCHEMA)


def latest_members(files: DataFrame, members: DataFrame) -> DataFrame:
    """For every member base name (ignoring case), the copy that survives
    unpacking all downloads into one folder: latest archive (by fetch time,
    then path), and within it the last entry."""
    fetched = files.select("path", "fetched_at")
    ok = (members.where(F.col("ok"))
          .select("path", "member_index", F.lower(basename("member")).alias("name"),
                  F.length("content").cast("long").alias("size"))
          .join(fetched, "path"))
    best = ok.groupBy("name").agg(F.max(F.struct("fetched_at", "path", "member_index", "size")).alias("w"))
    return best.select("name", F.col("w.path").alias("path"), F.col("w.member_index").alias("member_index"),
                       F.col("w.size").alias("size"))


def store_plan(files: DataFrame) -> DataFrame:
    """Which download each base name keeps (latest fetch, then greatest path),
    its size, and how many other downloads it overwrote."""
    named = files.select(basename("path").alias("name"), "path", "fetched_at",
                         F.length("content").cast("long").alias("n_bytes"))
    best = named.groupBy("name").agg(F.max(F.struct("fetched_at", "path", "n_bytes")).alias("w"),
                                     F.count(F.lit(1)).alias("n"))
    return best.select("name", F.col("w.path").alias("path"), F.col("w.n_bytes").alias("n_bytes"),
                       (F.col("n") - 1).alias("n_overwritten"))


def year_of_url(url: str = "url"):
    """The url path segment just before the file name, when it is four digits."""
    path = F.expr(f"try_parse_url({url}, 'PATH')")
    seg = F.try_element_at(F.split(path, "/"), F.lit(-2))
    return F.when(seg.rlike("^[0-9]{4}$"), seg)


def bundle_plan(files: DataFrame) -> DataFrame:
    """Members of one ZIP per reporting-year folder, in fetch order."""
    dated = files.select("path", "fetched_at", F.length("content").cast("long").alias("size"),
                         year_of_url("url").alias("year")).where(F.col("year").isNotNull())
    w = Window.partitionBy("year").orderBy("fetched_at", "path")
    return dated.select(F.concat(F.lit("downloads_"), "year", F.lit(".zip")).alias("bundle"),
                        basename("path").alias("member"),
                        (F.row_number().over(w) - 1).cast("int").alias("position"),
                        "size", "path")
