"""Incremental jobs on Structured Streaming.

Sources are Parquet folders read as file streams, so new files are picked up
as they land, in any order and grouping of rows. Progress lives in the
query's checkpoint folder; a job stopped at any point and started again with
the same folders neither loses nor repeats input.

* Row-wise loads (CSV lines to typed ledger rows, archives to members) use
  the file sink, which commits each micro-batch exactly once. Rejected rows
  stay in the same table under ``ok=false``, the quarantine.
* Totals are a stateful aggregation without watermark: no row is ever late,
  a row for an old quarter simply updates that quarter. Each micro-batch
  upserts the changed totals (full values, not deltas, so replaying a batch
  after a failure writes the same table) into a replaceable table, and the
  top-ten report is recomputed from it.

Jobs over a data folder go on from where their last run stopped when files
were added (see :mod:`ledgerflow.streaming.progress`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.claims import CLAIMS_PATTERN, matches_claims
from ledgerflow.operators import archives, audit, csvfiles
from ledgerflow.operators.ledger import DATE, KEY, top_k
from ledgerflow.sources.tables import PartitionedTable, VersionedTable, distinct_values, read_table, table_location
from ledgerflow.streaming.progress import kept_state


# Rows of the streamed ledger load, as the file sink stores them.
LOADED_SCHEMA = ("file_path string, line_no bigint, data_referencia date, registro_ans bigint, "
                 "cd_conta_contabil string, descricao string, saldo_inicial decimal(18,2), "
                 "saldo_final decimal(18,2), error string, ok boolean")


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``folder``, with the schema taken
    from the files. With ``name``, the table is either the part files of the
    folder ``<name>.parquet`` or files named ``<name>*.parquet``."""
    folder, glob = table_location(spark, folder, name) if name else (folder, "*.parquet")
    batch = spark.read.option("pathGlobFilter", glob).parquet(folder)
    reader = spark.readStream.schema(batch.schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_stream(query) -> int:
    """Wait for the query's end and return how many input rows it read."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return sum(p["numInputRows"] for p in query.recentProgress)


# Version of the streams' state and output layout. Checkpointed state only
# fits the query that wrote it, so a change to a stream's plan bumps this and
# the stream starts over in new folders.
STATE_VERSION = 2


def load_ledger_stream(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Start the continuous typed load of ledger lines; returns the query."""
    parsed = csvfiles.load_ledger_lines(lines)
    writer = (parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("ok").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)


def read_loaded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The file sink's committed rows (none yet gives an empty table); ``ok``
    is a partition folder, typed by the schema."""
    return spark.read.schema(LOADED_SCHEMA).parquet(out_dir)


def unpack_stream(spark: SparkSession, files: DataFrame, out_dir: str, checkpoint: str,
                  available_now: bool = True):
    """Start unpacking archives as they arrive; returns the query."""
    members = archives.unpack(files)
    writer = (members.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)


def _upsert(spark: SparkSession, table: VersionedTable, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the rows of ``changed`` keys (nulls in keys match) and store a new version."""
    if table.exists():
        current = table.read().select(*changed.columns)
        cond = [current[k].eqNullSafe(changed[k]) for k in keys]
        kept = current.join(changed.select(*keys), cond, "left_anti")
        merged = kept.unionByName(changed)
    else:
        merged = changed
    table.replace(merged.coalesce(max(1, spark.sparkContext.defaultParallelism)))
    return table.read().select(*changed.columns)


def claims_history_stream(spark: SparkSession, ledger: DataFrame, table: VersionedTable,
                          checkpoint: str, pattern: str = CLAIMS_PATTERN, available_now: bool = True):
    """Start maintaining per-insurer, per-quarter claims totals; returns the query."""
    rows = ledger.where(matches_claims("descricao", pattern) & F.col(KEY).isNotNull()
                        & F.col(DATE).isNotNull())
    totals = rows.groupBy(KEY, DATE).agg(F.sum("saldo_final").alias("total_despesas"),
                                         F.count(F.lit(1)).alias("n_rows"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _upsert(spark, table, batch, [KEY, DATE])
        finally:
            batch.unpersist()

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def top_expenses_stream(spark: SparkSession, ledger: DataFrame, registry: DataFrame,
                        state: VersionedTable, report: VersionedTable, checkpoint: str,
                        k: int = 10, pattern: str = CLAIMS_PATTERN, available_now: bool = True):
    """Start keeping the latest-quarter top-k report current; returns the query.

    State is one row per (date, insurer) over all rows with a date, holding
    the claims total and claims row count; the latest date is the greatest
    date in the state, so it moves forward as new quarters land.
    """
    match = matches_claims("descricao", pattern)
    per_key = (ledger.where(F.col(DATE).isNotNull())
               .groupBy(DATE, KEY).agg(F.sum(F.when(match, F.col("saldo_final"))).alias("total_despesas"),
                                       F.count(F.when(match, F.lit(1))).alias("n_claims")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            current = _upsert(spark, state, batch, [DATE, KEY])
        finally:
            batch.unpersist()
        store_top_expenses(current, registry, report, k)

    writer = (per_key.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def store_top_expenses(totals: DataFrame, registry: DataFrame, report: VersionedTable, k: int = 10) -> None:
    """Rank the latest date of the kept ``totals`` and store it as the new report."""
    latest = totals.where(F.col(DATE) == totals.select(F.max(DATE)).scalar())
    ranked = top_k(latest.where(F.col("n_claims") > 0).join(registry.select(KEY, "razao_social"), KEY),
                   "total_despesas", k)
    report.replace(ranked.select(KEY, "razao_social", "total_despesas").coalesce(1))


def read_report(spark: SparkSession, report: VersionedTable) -> DataFrame:
    """The latest report ordered as ranked (total descending, nulls first, then key)."""
    if not report.exists():
        return spark.createDataFrame([], "registro_ans bigint, razao_social string, "
                                         "total_despesas decimal(28,2)")
    return report.read().orderBy(F.col("total_despesas").desc_nulls_first(), F.col(KEY).asc())


# Jobs over the service tables of a data folder: each runs the stream until
# the folder's current files are consumed, then returns the stored result.

def stream_ledger_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ledger rows loaded continuously from CSV lines (rejects under ok=false)."""
    with kept_state(spark, f"ledger_file_loads-v{STATE_VERSION}", data_dir, "csv_lines") as base:
        run_stream(load_ledger_stream(spark, table_stream(spark, data_dir, "csv_lines"), f"{base}/out", f"{base}/checkpoint"))
    return read_loaded_lines(spark, f"{base}/out").select(
        "file_path", "line_no", *csvfiles.LEDGER_FIELDS, "ok")


def stream_archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive members unpacked once each as downloads arrive."""
    with kept_state(spark, f"archive_unpack-v{STATE_VERSION}", data_dir, "archives") as base:
        run_stream(unpack_stream(spark, table_stream(spark, data_dir, "archives"), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(archives.UNPACK_SCHEMA).parquet(f"{base}/out").select(
        "path", "member_index", "member", "content", "ok")


def streaming_claims_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-insurer, per-quarter claims totals kept current from a ledger stream."""
    with kept_state(spark, f"claims_history-v{STATE_VERSION}", data_dir, "ledger") as base:
        table = VersionedTable(spark, f"{base}/totals")
        run_stream(claims_history_stream(spark, table_stream(spark, data_dir, "ledger"), table, f"{base}/checkpoint"))
    if not table.exists():
        return spark.createDataFrame([], "registro_ans bigint, data_referencia date, "
                                         "total_despesas decimal(28,2), n_rows bigint")
    return table.read().select(KEY, DATE, "total_despesas", "n_rows")


def streaming_top_expenses_latest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report kept current from a ledger stream; a changed
    registry shows in the report even if no ledger rows arrived."""
    registry = read_table(spark, data_dir, "operadoras")
    with kept_state(spark, f"top_expenses-v{STATE_VERSION}", data_dir, "ledger") as base:
        state, report = VersionedTable(spark, f"{base}/state"), VersionedTable(spark, f"{base}/report")
        read = run_stream(top_expenses_stream(spark, table_stream(spark, data_dir, "ledger"), registry, state, report,
                                        f"{base}/checkpoint"))
    if not read and state.exists():
        store_top_expenses(state.read(), registry, report)
    return read_report(spark, report)


def merge_into_dates(table: PartitionedTable, loads: DataFrame) -> None:
    """Merge ``loads`` into the stored current ledger. Only the reporting
    dates that they hold are read and written again. Loads of new dates, such
    as the next quarter's, are merged with nothing: joining even an empty ledger
    to them would find the latest load of each account twice."""
    loads = loads.select(*audit.LEDGER_COLUMNS).persist()
    try:
        dates = distinct_values(loads, DATE)
        if dates:
            held = dates & table.folders().keys()
            table.replace(audit.merge_loads(table.read(held) if held else None, loads), dates)
    finally:
        loads.unpersist()


def merge_ledger_stream(spark: SparkSession, ledger: DataFrame, table: PartitionedTable, checkpoint: str,
                        available_now: bool = True):
    """Start merging arriving loads into the current ledger; returns the query.

    A batch that is repeated after a stop changes nothing.
    """
    writer = ledger.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: merge_into_dates(table, batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
