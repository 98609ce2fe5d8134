"""Whole preparations from the portal's pages to stored tables and files.

The links come from ``web_pages``; the replies to fetching them are in
``fetched_files`` (one row per fetch of a file's URL). A file is its latest
fetch, and only a 2xx reply counts. What could not be used is recorded next
to each result with its reason, and never stops the rest. A rerun replaces
the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import basename, drop_one_cr, parse_csv_fields
from ledgerflow.operators import archives, csvfiles
from ledgerflow.operators.links import latest_fetches
from ledgerflow.plans import web
from ledgerflow.session import job_dir, run_id
from ledgerflow.sources.tables import layout_by, read_table, replace_and_read, stored

# Quarterly files of the years the reports cover, by lower-cased name.
QUARTERS = "^[1-4]t(2023|2024)\\.csv\\z"


def latest_replies(wanted: DataFrame, fetched: DataFrame, url: str = "url") -> DataFrame:
    """``wanted`` plus ``content`` and ``error`` of the latest fetch of each ``url``.

    Exactly one of the two is set. The files' bytes are only read for URLs
    that are wanted.
    """
    scoped = fetched.join(wanted.select(F.col(url).alias("url")).distinct(), "url", "left_semi")
    last = latest_fetches(scoped).dropDuplicates(["url"]).select(
        F.col("url").alias("_url"), F.col("status").alias("_status"), "content")
    good = F.coalesce(F.col("_status").between(200, 299), F.lit(False))
    error = F.when(F.col("_url").isNull(), "never fetched").when(
        ~good, F.concat_ws(" ", F.lit("HTTP"), F.col("_status").cast("string")))
    joined = wanted.join(last, F.col(url) == F.col("_url"), "left")
    return joined.select(*wanted.columns, F.when(good, F.col("content")).alias("content"), error.alias("error"))


def bundle_annex_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the annex files of every publication page, and one ZIP per page.

    Returns every annex link with its file's bytes and place in the ZIP;
    links whose file is missing have neither, and their reason is stored.
    """
    annexes = web.harvest_annexes(spark, data_dir)
    replies = latest_replies(annexes, read_table(spark, data_dir, "fetched_files"), "href")
    reason = F.when(~F.col("absolute"), "relative link").otherwise(F.col("error"))
    files = stored(replies.withColumn("error", reason), "annexes")
    out = job_dir(spark, "bundle_annex_files", run_id())
    saved = files.where("error IS NULL")
    web.store_annexes(saved, out)
    files.where("error IS NOT NULL").drop("content").write.parquet(f"{out}/_not_saved")
    places = saved.select("url", "label", (F.row_number().over(Window.partitionBy("url").orderBy("first_pos")) - 1)
                          .alias("position"))
    return files.join(places, ["url", "label"], "left").select(
        "url", "label", "href", F.col("error").isNull().alias("saved"),
        F.when(F.col("error").isNull(), F.col("content")).alias("content"), "position")


def quarter_files(found: DataFrame, fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The quarterly CSV files behind ``found`` links (``seed, url, ord``).

    Returns ``(files, problems)``: ``seed, name, content`` with the last file
    of each name per seed, and ``url, member, error`` for what is unreadable.
    Archives are unpacked once, however many listings name them.
    """
    replies = stored(latest_replies(found.select("url").distinct(), fetched), "replies")
    usable = replies.where("error IS NULL").select(F.col("url").alias("path"), "content")
    plain = usable.where(~F.lower("path").endswith(".zip")).select(
        "path", F.lit(0).alias("member_index"), F.col("path").alias("member"), "content", F.lit(True).alias("ok"),
        F.lit(None).cast("string").alias("error"))
    members = archives.unpack(usable).unionByName(plain).withColumn("name", F.lower(basename("member")))
    members = stored(members.where(~F.col("ok") | F.col("name").rlike(QUARTERS)), "members")
    good = members.where("ok").select(F.col("path").alias("url"), "member_index", "name")
    last = found.join(good, "url").groupBy("seed", "name").agg(F.max(F.struct("ord", "member_index", "url")).alias("at"))
    files = last.select("seed", "name", F.col("at.url").alias("path"), F.col("at.member_index").alias("member_index")) \
        .join(members.where("ok").select("path", "member_index", "content"), ["path", "member_index"])
    problems = replies.where("error IS NOT NULL").select("url", F.lit(None).cast("string").alias("member"), "error") \
        .unionByName(members.where("NOT ok").select(F.col("path").alias("url"), "member", "error"))
    return files.select("seed", "name", "content"), problems


def prepare_ledger_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed ledger per site from the files its listings name.

    Stores the ledger table, the rejected lines and the unusable files.
    """
    found = web.crawl_ledger_listings(spark, data_dir).select("seed", "url", "ord")
    files, problems = quarter_files(found, read_table(spark, data_dir, "fetched_files"))
    root = job_dir(spark, "prepare_ledger_from_listings")
    replace_and_read(spark, f"{root}/unusable_files", problems)
    lines = csvfiles.split_file_lines(files.withColumn("file", F.struct("seed", "name")), "file", "content")
    parsed = csvfiles.parse_ledger_lines(csvfiles.sanitize_lines(lines)).select("file_path.*", "*").drop("file_path")
    parsed = replace_and_read(spark, f"{root}/lines", parsed, partition_by=["ok"])
    ledger = parsed.where("ok").select("seed", "name", "line_no", *csvfiles.LEDGER_FIELDS)
    return replace_and_read(spark, f"{root}/ledger", layout_by(ledger, "data_referencia"),
                            partition_by=["data_referencia"], sort_within=["registro_ans"])


def prepare_registry_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed insurer registry of every site from the export its listing names.

    An export with a missing or repeated registration number is not loaded.
    Stores the registry, the rejected lines and the reasons of sites without one.
    """
    exports = web.latest_registry_export_link(spark, data_dir)
    replies = stored(latest_replies(exports, read_table(spark, data_dir, "fetched_files")), "exports")
    root = job_dir(spark, "prepare_registry_from_listings")
    lines = csvfiles.split_file_lines(replies.where("error IS NULL"), "seed", "content")
    parsed = replace_and_read(spark, f"{root}/lines", csvfiles.parse_registry_text(lines), partition_by=["ok"])
    broken = csvfiles.registry_key_violations(parsed).groupBy(F.col("file_path").alias("seed")).agg(
        F.concat(F.lit("missing or repeated keys: "), F.count(F.lit(1)).cast("string")).alias("error"))
    failed = replace_and_read(spark, f"{root}/not_loaded", replies.where("error IS NOT NULL").select("seed", "error")
                              .unionByName(broken))
    loaded = parsed.where("ok").withColumnRenamed("file_path", "seed").join(failed, "seed", "left_anti")
    return replace_and_read(spark, f"{root}/registry", loaded.select("seed", *[n for n, _ in csvfiles.REGISTRY_FIELDS]))


def registry_entries(fetched: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entries of all registry exports, the exports in time order, and rejected lines.

    An entry is a line of 20 fields that starts with a registration number;
    of repeated numbers the last line counts. ``fields`` has its values as
    text, null like empty. An export is placed by ``previous_at`` and
    ``next_at``, the neighbouring exports of its URL; those without any entry
    are passed over.
    """
    names = [n for n, _ in csvfiles.REGISTRY_FIELDS]
    exports = fetched.where(F.col("status").between(200, 299)
                            & F.col("url").endswith(f"/{csvfiles.REGISTRY_EXPORT_NAME}"))
    lines = csvfiles.split_file_lines(exports.withColumn("file", F.struct("url", "fetched_at")), "file", "content")
    fields = parse_csv_fields(drop_one_cr("line"))
    number = F.get(F.col("fields"), 0)
    parsed = stored(
        lines.where("line_no > 0").select("file_path.*", "line_no", "line", fields.alias("fields"))
        .withColumn("registro_ans", F.when((F.size("fields") == len(names)) & number.rlike("^[0-9]+\\z"),
                                           number.try_cast("bigint"))), "registry-lines")
    entries = parsed.where("registro_ans IS NOT NULL").groupBy("url", "fetched_at", "registro_ans").agg(
        F.max_by(F.transform("fields", lambda v: F.coalesce(v, F.lit(""))), "line_no").alias("fields"))
    # A row per export, not per entry: each with the ones before and after it.
    in_time = Window.partitionBy("url").orderBy("fetched_at")
    order = parsed.where("registro_ans IS NOT NULL").select("url", "fetched_at").distinct().select(
        "url", "fetched_at", F.lag("fetched_at").over(in_time).alias("previous_at"),
        F.lead("fetched_at").over(in_time).alias("next_at"))
    placed = stored(entries.join(order, ["url", "fetched_at"]), "registry-entries")
    return placed, order, parsed.where("registro_ans IS NULL").select("url", "fetched_at", "line_no", "line")


def registry_changes(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Differences between successive registry exports of the same URL, and
    the lines that are no entries (see :func:`registry_entries`)."""
    names = [n for n, _ in csvfiles.REGISTRY_FIELDS]
    placed, order, rejected = registry_entries(fetched)
    later = placed.where("previous_at IS NOT NULL").select("url", "fetched_at", "registro_ans", F.col("fields").alias("new"))
    earlier = placed.where("next_at IS NOT NULL").select("url", F.col("next_at").alias("fetched_at"), "registro_ans",
                                                         F.col("fields").alias("old"))
    differing = F.filter(F.array(*[F.when(F.get("new", i) != F.get("old", i), F.lit(n))
                                   for i, n in enumerate(names) if i]), lambda n: n.isNotNull())
    both = later.join(earlier, ["url", "fetched_at", "registro_ans"], "full").select(
        "url", "fetched_at", "registro_ans",
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        F.coalesce(differing, F.array().cast("array<string>")).alias("changed_columns"))
    changes = both.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)) \
        .join(order.select("url", "fetched_at", "previous_at"), ["url", "fetched_at"])
    return changes.select("url", "fetched_at", "previous_at", "registro_ans", "change", "changed_columns"), rejected


def registry_versions(entries: DataFrame) -> DataFrame:
    """Every version of each insurer's entry with the time it was valid.

    A version lasts while successive exports hold the same entry:
    ``valid_from`` is the time of the first of them, ``valid_to`` that of the
    first export without it, null if there is none. An insurer that left and
    came back has a new version.
    """
    in_time = Window.partitionBy("url", "registro_ans").orderBy("fetched_at")
    same = (F.lag("fetched_at").over(in_time) == F.col("previous_at")) & (F.lag("fields").over(in_time) == F.col("fields"))
    rest = F.slice("fields", 2, len(csvfiles.REGISTRY_FIELDS) - 1)
    rows = entries.withColumn("fields", rest) \
        .withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)) \
        .withColumn("_version", F.sum("_new").over(in_time))
    versions = rows.groupBy("url", "registro_ans", "_version").agg(
        F.min("fetched_at").alias("valid_from"), F.max(F.struct("fetched_at", "next_at")).alias("_last"),
        F.first("fields").alias("fields"))
    return versions.select("url", "registro_ans", "valid_from", F.col("_last.next_at").alias("valid_to"), *[
        F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(n) for i, (n, _) in enumerate(csvfiles.REGISTRY_FIELDS[1:])])


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insurer registry over time, so that insurers that left stay known; stored with the rejected lines."""
    entries, _, rejected = registry_entries(read_table(spark, data_dir, "fetched_files"))
    root = job_dir(spark, "registry_history")
    replace_and_read(spark, f"{root}/rejected_lines", rejected)
    return replace_and_read(spark, f"{root}/history", registry_versions(entries))


def registry_changes_between_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurers that joined, left or changed between registry exports; lines that are no entries are stored aside."""
    changes, rejected = registry_changes(read_table(spark, data_dir, "fetched_files"))
    replace_and_read(spark, f"{job_dir(spark, 'registry_changes_between_exports')}/rejected_lines", rejected)
    return changes
