"""A stored ledger that follows the quarterly files as they are fetched.

A file's URL may be fetched again with new content. Its rows then replace
those of the version before, and nothing else is loaded or written again
than the reporting dates that either version holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import archives, csvfiles
from ledgerflow.sources.tables import PartitionedTable, VersionedTable, stored
from ledgerflow.streaming.jobs import run_stream, table_stream
from ledgerflow.streaming.progress import kept_state

LEDGER_FOLDER = "/FTP/PDA/demonstracoes_contabeis/"
FETCH, ROW = ["url", "fetched_at"], ["url", "member_index", "line_no", "fetched_at", *csvfiles.LEDGER_FIELDS]
SCHEMA = ("url string, member_index int, line_no bigint, fetched_at timestamp, data_referencia date, "
          "registro_ans bigint, cd_conta_contabil string, descricao string, saldo_inicial decimal(18,2), "
          "saldo_final decimal(18,2)")
STATE_VERSION = 1


class FetchedLedger:
    """The stored ledger, the version of every file in it, the log of all
    consumed fetches and the rejected lines, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.rows = PartitionedTable(spark, f"{root}/ledger", "data_referencia",
                                     spark.createDataFrame([], SCHEMA).schema, ("registro_ans",))
        self.versions = VersionedTable(spark, f"{root}/versions")

    def loaded_versions(self) -> DataFrame:
        """``url, fetched_at, dates`` of the files whose rows are in the ledger."""
        return self.versions.read() if self.versions.exists() else self.spark.createDataFrame(
            [], "url string, fetched_at timestamp, dates array<string>")

    def log(self) -> DataFrame:
        """One row for each consumed fetch: ``url, fetched_at, n_lines, n_rejected, reason``;
        the reason is null if the fetch could be used."""
        return self.spark.read.parquet(f"{self.root}/log").dropDuplicates(FETCH)

    def rejected(self) -> DataFrame:
        """Lines that could not be loaded, with their reason."""
        return self.spark.read.parquet(f"{self.root}/rejected").dropDuplicates([*FETCH, "member_index", "line_no"])

    def consume(self, fetches: DataFrame) -> None:
        """Take in a batch of ``fetched_files`` rows; taking it in again changes nothing.

        Of each file the latest usable fetch counts, whenever it arrives.
        Usable means an answer of 200 to 299 with a line that can be loaded.
        """
        low = F.lower("url")
        files = fetches.where(F.col("url").contains(LEDGER_FOLDER) & (low.endswith(".zip") | low.endswith(".csv")))
        lines = stored(parsed_lines(files.where(F.col("status").between(200, 299))), "fetched-lines")
        date = F.coalesce(F.col("data_referencia").cast("string"), F.lit(""))
        found = stored(lines.groupBy(*FETCH).agg(
            F.count_if("ok").alias("n_lines"), F.count_if(~F.col("ok")).alias("n_rejected"),
            F.collect_set(F.when(F.col("ok"), date)).alias("dates")), "fetches")

        loaded = self.loaded_versions()
        last = found.where("n_lines > 0").groupBy("url").agg(F.max_by(F.struct("fetched_at", "dates"), "fetched_at").alias("v"))
        newer = stored(last.select("url", "v.*").join(loaded.select("url", F.col("fetched_at").alias("_at")), "url", "left")
                       .where("_at IS NULL OR fetched_at >= _at").drop("_at"), "new-versions")
        touched = newer.select("dates").unionByName(loaded.join(newer, "url", "left_semi").select("dates"))
        dates = {r.date or None for r in touched.select(F.explode("dates").alias("date")).distinct().collect()}
        if dates:
            kept = self.rows.read(dates).join(newer, "url", "left_anti")
            added = lines.where("ok").join(newer, FETCH, "left_semi").select(*ROW)
            self.rows.replace(kept.unionByName(added), dates)
            self.versions.replace(loaded.join(newer, "url", "left_anti").unionByName(newer).coalesce(1))

        answered = F.col("status").between(200, 299)
        reason = F.when(~answered, F.concat(F.lit("HTTP "), F.col("status").cast("string"))).when(
            F.coalesce("n_lines", F.lit(0)) == 0, "no line that can be loaded")
        files.select(*FETCH, "status").join(found, FETCH, "left").select(
            *FETCH, "n_lines", "n_rejected", reason.alias("reason")).write.mode("append").parquet(f"{self.root}/log")
        lines.where("NOT ok").select(*FETCH, "member_index", "line_no", "error").write.mode("append").parquet(
            f"{self.root}/rejected")


def parsed_lines(files: DataFrame) -> DataFrame:
    """Typed lines of fetched CSV files and of the CSV members of fetched archives."""
    # Several fetches of one URL can be in a batch, so the time is part of the name.
    named = files.select(*FETCH, "content", F.concat_ws(" ", F.unix_micros("fetched_at"), "url").alias("path"))
    members = archives.unpack(named).where(F.col("ok") & F.lower("member").endswith(".csv")) \
        .select("path", "member_index", "content").join(named.select("path", *FETCH), "path").drop("path")
    plain = named.where(F.lower("url").endswith(".csv")).select(F.lit(0).alias("member_index"), "content", *FETCH)
    every = members.unionByName(plain).withColumn("file", F.struct(*FETCH, "member_index"))
    lines = csvfiles.sanitize_lines(csvfiles.split_file_lines(every, "file", "content"))
    return csvfiles.parse_ledger_lines(lines).select("file_path.*", "*").drop("file_path")


def refresh_ledger_from_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all fetched quarterly files, kept between runs: a later
    run takes in only fetches that arrived since."""
    with kept_state(spark, f"fetched_ledger-v{STATE_VERSION}", data_dir, "fetched_files") as base:
        ledger = FetchedLedger(spark, f"{base}/tables")
        fetches = table_stream(spark, data_dir, "fetched_files").select(*FETCH, "status", "content")
        run_stream(fetches.writeStream.option("checkpointLocation", f"{base}/checkpoint")
                   .foreachBatch(lambda batch, _: ledger.consume(batch)).trigger(availableNow=True).start())
    return ledger.rows.read().select(*ROW)
