"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (coalescing and skew
# splitting), UTC timestamps, and Arrow batches capped in bytes, so a batch
# of whole-file cells (archives, documents, pages) stays bounded in memory.
DEFAULT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own; a cluster session
    without it is refused, since a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        path = configured
    else:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="ledgerflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.removeprefix("file:")


def shared_uri(spark: SparkSession) -> str:
    """The shared folder as the session names it, with its scheme if it has one."""
    fallback = shared_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or fallback).rstrip("/")


def ship_package(spark: SparkSession) -> str:
    """Make this package importable on every executor.

    The Python functions run inside tasks (HTML, ZIP, PDF and HTTP work)
    live in this package, so executors must import it. The package is
    zipped into the shared folder once per call and added to the session's
    Python path. Not needed where the package is installed on every node.
    """
    import io
    import zipfile

    from ledgerflow.sources.filestore import OutputFile

    package_root = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_root)))
    target = f"{shared_uri(spark)}/ledgerflow/python/ledgerflow-{run_id()}.zip"
    out = OutputFile(target)
    out.write(packed.getvalue())
    out.publish()
    spark.sparkContext.addPyFile(target)
    return target.removeprefix("file:")


def source_key(path: str) -> str:
    """A short stable name for an input folder, to key state kept across runs."""
    import hashlib

    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def run_id() -> str:
    """A fresh, time-ordered folder name for one run of a job."""
    import time
    import uuid

    return f"run-{time.time_ns()}-{uuid.uuid4().hex[:6]}"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, for one job's tables and files."""
    path = os.path.join(shared_dir(spark), "ledgerflow", *parts)
    return path
