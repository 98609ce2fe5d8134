"""Reading the service's tables and storing job outputs as replaceable tables."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables of the open-data service, one Parquet dataset each.
TABLES = ("ledger", "operadoras", "csv_lines", "web_pages", "archives", "page_cells", "fetched_files")

# How Spark names the folder of rows whose partition column is null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, in any store Spark reads."""
    _, fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table: the part files of ``<name>.parquet``
    if that is a folder, else the files named ``<name>*.parquet``."""
    path = f"{folder}/{name}.parquet"
    return (path, "*.parquet") if is_folder(spark, path) else (folder, f"{name}*.parquet")


def list_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``path, length, modificationTime`` of a table's present files; their content is not read."""
    where, pattern = table_location(spark, folder, name)
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(where) \
        .select("path", "length", "modificationTime")


def layout_by(df: DataFrame, column: str) -> DataFrame:
    """Shuffle rows for a table partitioned by ``column``, into files of a
    reasonable size.

    A rebalance by the partition column keeps each value's rows together,
    and adaptive execution then splits a large value over several tasks and
    merges small ones (target ``spark.sql.adaptive.advisoryPartitionSizeInBytes``),
    so a quarter holding a large share of the ledger is neither written by
    one task nor scattered into tiny files. The split is deterministic, so a
    retried task writes the same rows.
    """
    return df.hint("rebalance", column)


def dealt_by(df: DataFrame, *columns: str, most: int = 250_000) -> DataFrame:
    """The rows with equal values of ``columns`` in one task each, about ``most`` rows a task.

    Grouping whole rows needs memory for nearly every row that a task reads,
    and a task that scans a well compressed file reads millions. Grouped by
    ``columns`` or more after this, rows are not shuffled again.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // most))
    return df.repartition(tasks, *columns)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are persisted, then checkpointed to the session's checkpoint
    folder (shared by the cluster, so a lost executor costs no recompute
    from the source), then unpersisted. Checkpointing alone would compute
    the input twice: once for the action, once for the checkpoint write.
    """
    from pyspark import StorageLevel

    from ledgerflow.session import shared_dir

    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared store and read it back.

    Later steps then start from files that every executor can read, so the
    work above is neither repeated nor lost with an executor. ``name`` only
    labels the folder.
    """
    from ledgerflow.session import run_id, shared_uri

    spark = df.sparkSession
    path = f"{shared_uri(spark)}/ledgerflow/steps/{name}-{run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A table folder whose content is replaced atomically.

    Each write goes to a new ``v-<time>-<id>`` folder. Spark's committer
    writes ``_SUCCESS`` only once all files are in place, and the current
    version is the newest folder that has it. Readers therefore see the old
    or the new table, never a half-written one; a rerun replaces the table
    instead of appending; a job that dies mid-write leaves the previous
    version current. Nothing is deleted or overwritten: earlier versions stay
    on storage until an operator removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        """Committed version folder names, oldest first."""
        jvm, fs, hroot = _fs(self.spark, self.root)
        if not fs.exists(hroot):
            return []
        names = []
        for status in fs.listStatus(hroot):
            name = status.getPath().getName()
            if name.startswith("v-") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(str(name))
        return sorted(names)

    def current_path(self) -> str | None:
        names = self.versions()
        return f"{self.root}/{names[-1]}" if names else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no table at {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
        """Write ``df`` as the new current version and return its folder."""
        name = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}"
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*(list(partition_by or []) + list(sort_within)))
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def replace_and_read(spark: SparkSession, root: str, df: DataFrame,
                     partition_by: list[str] | None = None,
                     sort_within: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new version of the table at ``root`` and read it back."""
    table = VersionedTable(spark, root)
    path = table.replace(df, partition_by=partition_by, sort_within=sort_within)
    # Reading with the written schema keeps partition columns typed as they
    # were (a date stays a date) and the column order unchanged.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


class PartitionedTable:
    """A table stored by the values of one column, each of which can be replaced alone.

    Every write goes to a folder of its own. A small manifest, itself a
    versioned table, names the folder that holds each value's rows now, so
    committing the manifest switches all values of a write at once, and
    values that it doesn't touch keep their files. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, schema: T.StructType,
                 sort_within: tuple[str, ...] = ()):
        self.spark, self.root, self.column = spark, root.rstrip("/"), column
        self.schema, self.sort_within = schema, list(sort_within)
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def folders(self) -> dict[str | None, str]:
        """The write folder that holds each value (as text) now."""
        return {r.value: r.write for r in self.manifest.read().collect()} if self.manifest.exists() else {}

    def read(self, values: set[str | None] | None = None) -> DataFrame:
        """The whole table, or only the rows of ``values`` (as text)."""
        held = {v: w for v, w in self.folders().items() if values is None or v in values}
        if not held:
            return self.spark.createDataFrame([], self.schema)
        # The write is a partition column too, so that one table can span several writes.
        schema = T.StructType([f for f in self.schema if f.name != self.column]
                              + [T.StructField("_write", T.StringType()), self.schema[self.column]])
        paths = [f"{self.root}/rows/_write={w}/{self.column}={NULL_FOLDER if v is None else v}"
                 for v, w in held.items()]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*paths) \
            .select(*self.schema.names)

    def written_values(self, path: str) -> set[str | None]:
        """The values (as text) that a write holds, told by its folders; no row is read."""
        _, fs, hpath = _fs(self.spark, path)
        names = [str(status.getPath().getName()) for status in fs.listStatus(hpath)]
        values = {name.partition("=")[2] for name in names if name.startswith(f"{self.column}=")}
        return {None if v == NULL_FOLDER else v for v in values}

    def replace(self, rows: DataFrame, values: set[str | None]) -> None:
        """Let ``rows`` be all rows of ``values``; values without any leave the table."""
        write = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/rows/_write={write}"
        layout_by(rows, self.column).sortWithinPartitions(self.column, *self.sort_within) \
            .write.partitionBy(self.column).parquet(path)
        kept = {v: w for v, w in self.folders().items() if v not in values}
        kept |= {v: write for v in self.written_values(path)}
        self.manifest.replace(self.spark.createDataFrame(list(kept.items()), "value string, write string").coalesce(1))


def distinct_values(df: DataFrame, column: str) -> set[str | None]:
    """The values of a column with few of them, such as reporting dates, as text."""
    return {r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()}
