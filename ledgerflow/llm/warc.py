"""WARC archives: writing pages as records, and a splittable reader.

Each record is a gzip member of its own. Reading deals the archives into byte
ranges. A task looks for gzip's magic bytes inside its range, keeps a place
only if a WARC header can be decoded there, and from then on reads member by
member. It owns the records that start inside its range and reads the last
one to its end, so every record is read once, wherever the borders fall.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import run_id, shared_uri
from ledgerflow.sources.filestore import locate, publish
from ledgerflow.sources.tables import read_table, stored

MAGIC = b"\x1f\x8b\x08"
RANGE = 32 << 20  # bytes of an archive per reading task
BLOCK = 1 << 16
LEAST_SHARED = 100  # smaller payloads are always written in full
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def record(kind: str, name: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One gzip member holding a ``response``, or a ``revisit`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if kind == "response" else b"")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``); returns the stored list ``path, length``.

    Of records with equal payloads of at least ``LEAST_SHARED`` bytes, those
    with the smallest page_id are responses and the others revisit it. Each
    task writes one archive under a temporary name and then gives it the name
    of its partition, so a repeated task replaces its own file. Null html is
    an empty payload, a null url an empty one.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    copies = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(copies, "digest", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = locate(folder)
        task = TaskContext.get()
        store.create_dir(root, recursive=True)
        final = f"{root}/part-{task.partitionId():06d}.warc.gz"
        temporary, length = f"{final}.{task.taskAttemptId()}.tmp", 0
        with store.open_output_stream(temporary, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, digest, first in batch.itertuples(index=False):
                    revisit = first is not None and page_id != first
                    length += out.write(record(
                        "revisit" if revisit else "response", f"urn:page:{'' if page_id is None else page_id}",
                        url or "", payload, digest, f"urn:page:{first}" if revisit else None, date))
        if length:
            publish(store, temporary, final)
            yield pd.DataFrame({"path": [f"{folder}/part-{task.partitionId():06d}.warc.gz"], "length": [length]})
        else:
            store.delete_file(temporary)

    # Ids travel as text: a column of numbers with nulls would lose digits in pandas.
    columns = [F.col("page_id").cast("string"), "url", "payload", "digest", F.col("first").cast("string")]
    return stored(rows.select(*columns).mapInPandas(write, "path string, length long"), "archives")


def members(handle, start: int, stop: int) -> Iterator[bytes]:
    """The decoded gzip members of WARC records that begin in ``[start, stop)``."""
    handle.seek(start)
    data, at = handle.read(stop - start), 0
    while True:
        at = data.find(MAGIC, at)
        if at < 0 or start + at >= stop:
            # The magic may lie across the border.
            tail = max(0, stop - start - len(MAGIC) + 1)
            if len(data) == stop - start and len(data) > tail and (more := handle.read(len(MAGIC) - 1)):
                data, at = data + more, tail
                continue
            return
        decoder, parts, place, valid = zlib.decompressobj(31), [], at, True
        while not decoder.eof:
            if place >= len(data):
                more = handle.read(1 << 20)
                if not more:
                    break
                data += more
            chunk = data[place: place + BLOCK]
            try:
                parts.append(decoder.decompress(chunk))
            except zlib.error:
                valid = False
                break
            place += len(chunk)
            if place - at <= BLOCK and not b"".join(parts)[:7] == b"WARC/1."[: sum(map(len, parts))]:
                valid = False
                break
        if valid and decoder.eof:
            yield b"".join(parts)
            at = place - len(decoder.unused_data)
        else:
            at += 1


def parse(raw: bytes) -> tuple:
    """The fields of ``RECORDS`` from a decoded record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[: int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    declared = re.search(rb"(?im)^content-length: *(\d+)", http)
    kind = fields.get("WARC-Type")
    name, other = (v and v.strip("<>") for v in map(fields.get, ("WARC-Record-ID", "WARC-Refers-To")))
    return (name, kind, fields.get("WARC-Target-URI"), other,
            fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None,
            int(declared[1]) if kind == "revisit" and declared else len(payload),
            None if kind == "revisit" else payload)


def read_archives(files: DataFrame, size: int = RANGE) -> DataFrame:
    """The records of ``files`` (``path, length``), as columns ``RECORDS``.

    Broken members are passed over. A revisit has no payload; its size is
    what its HTTP header declares.
    """
    ranges = files.where("length > 0").select("path", "length", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + size, "length").alias("stop"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        for batch in batches:
            for path, start, stop in batch.itertuples(index=False):
                store, inside = locate(path)
                with store.open_input_file(inside) as handle:
                    rows, held = [], 0
                    for raw in members(handle, int(start), int(stop)):
                        rows.append(parse(raw))
                        if (held := held + len(raw)) > 1 << 24:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=names)

    # A fixed number of partitions: the rows are tiny, and adaptive execution would merge them into one task.
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives on the shared store, read them back and describe each record."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    records = read_archives(write_archives(pages, f"{shared_uri(spark)}/ledgerflow/warc/{run_id()}"))
    number = F.nullif(F.substring_index("record_id", ":", -1), F.lit("")).cast("long")
    return records.select(
        number.alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"))
