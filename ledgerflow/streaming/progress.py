"""State that a job keeps between runs, for as long as its input only grows.

A stream reads each file of its input once. That is right while files are
added. If a file that was read is replaced or removed, what was computed from
it can't be taken back, so the job must start over. A log of consumed files,
with their sizes and times, tells the two cases apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import job_dir, run_id, source_key
from ledgerflow.sources.tables import VersionedTable, list_files, materialize

FILE = ["path", "length", "modificationTime"]


@contextmanager
def kept_state(spark: SparkSession, job: str, folder: str, table: str) -> Iterator[str]:
    """The state folder of ``job`` over the files of ``table`` in ``folder``.

    It is the one of the last run if every file in its log is still there
    unchanged, else a new one. Files are logged before they are read, so a
    stopped run can't have read a file that the log lacks; those that arrive
    meanwhile are added afterwards.
    """
    root = job_dir(spark, "streams", job, source_key(folder))
    log = VersionedTable(spark, f"{root}/consumed_files")
    present = materialize(list_files(spark, folder, table))
    state = run_id()
    if log.exists():
        seen = log.read()
        last = seen.select("state").first()
        if last and not seen.join(present, FILE, "left_anti").limit(1).count():
            state = last.state
    log.replace(present.withColumn("state", F.lit(state)).coalesce(1))
    yield f"{root}/{state}"
    late = list_files(spark, folder, table).join(present, "path", "left_anti")
    if late.limit(1).count():
        log.replace(present.unionByName(late.select(*FILE)).withColumn("state", F.lit(state)).coalesce(1))
