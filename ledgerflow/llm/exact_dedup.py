"""Exact deduplication through an extendible-hash index whose tasks own ranges of keys.

Texts are equal when they are the same bytes once every run of ASCII white
space is one space. A text's place in the index is its 64-bit hash key. The
directory maps the leading bits of keys to buckets. It doubles until no bucket
holds more bytes than its capacity, not counting its largest key, which more
bits cannot split; halves that fit together stay one bucket.

One task owns each bucket. It sorts the bucket by key, chains the texts that
share a key and compares their bytes, so texts whose hashes collide stay apart.
A bucket with a large group of copies has several pages, each with a task of
its own. Such a task finds one text per chain, and only these are compared again
across pages.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table, stored

# Bytes of text that a bucket may hold before it is split, and each of its pages.
CAPACITY = 64 << 20


def normalised(text: str | Column = "text") -> Column:
    """The text that is compared: null as empty, runs of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")


def hash_key(body: Column) -> Column:
    return F.xxhash64(body)


def _slot(depth: int) -> Column:
    """The bucket number of ``key`` in a directory of ``2 ** depth``: its leading bits."""
    return F.shiftrightunsigned("key", 64 - depth)


def grow_directory(keys: DataFrame, capacity: int = CAPACITY) -> tuple[int, DataFrame]:
    """The global depth and one row ``slot, bucket, pages`` for each directory slot in use.

    ``keys`` has one row ``key, size`` per key. A bucket over capacity is split
    by the next bit of its keys until what it holds beside its largest key fits.
    Smaller directories than the first one tried have an overfull bucket in any case.
    """
    total, largest = keys.agg(F.sum("size"), F.max("size")).first()
    depth = max(1, int(log2(max(1, ((total or 0) - (largest or 0)) / capacity))))
    while True:
        slots = keys.groupBy(_slot(depth).alias("slot")).agg(F.sum("size").alias("n"), F.max("size").alias("largest"))
        if depth == 64 or not slots.where(F.col("n") - F.col("largest") > capacity).limit(1).count():
            break
        depth += 1
    # The shallowest prefix of a slot whose texts fit names its bucket.
    prefixes = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("d")) \
        .withColumn("prefix", F.expr(f"shiftrightunsigned(slot, {depth} - d)"))
    fits = prefixes.groupBy("d", "prefix").agg(F.sum("n").alias("total")) \
        .where((F.col("total") <= capacity) | (F.col("d") == depth))
    return depth, prefixes.join(fits, ["d", "prefix"]).groupBy("slot").agg(
        F.min(F.struct("d", "prefix", "total")).alias("at")).select(
        "slot", F.format_string("%02d-%d", "at.d", "at.prefix").alias("bucket"),
        F.greatest(F.lit(1), F.ceil(F.col("at.total") / capacity)).cast("int").alias("pages"))


def chain_texts(docs: DataFrame, capacity: int = CAPACITY, key=hash_key) -> DataFrame:
    """The rows of ``docs`` at their places in the index, chained by the tasks that own them.

    Gives ``_row`` (the whole row), ``doc_id, body, key, bucket, pages, page`` and
    ``heads``, true for the first row of each text in its page, which has the
    smallest doc_id there.
    """
    body = normalised()
    sizes = stored(docs.select(key(body).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"))
                   .groupBy("key").agg(F.sum("size").alias("size")), "keys")
    depth, directory = grow_directory(sizes, capacity)
    # In one file its size is known, so that it is broadcast while it is small.
    directory = stored(directory.coalesce(1), "directory")
    placed = docs.select(F.struct("*").alias("_row"), F.col("doc_id"), key(body).alias("key")) \
        .withColumn("slot", _slot(depth)).join(directory, "slot").drop("slot") \
        .withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages"))
    owned = placed.repartition("bucket", "page").withColumn("body", normalised("_row.text"))
    before = F.lag("body").over(Window.partitionBy("bucket", "page", "key").orderBy("body", F.col("doc_id").asc_nulls_last()))
    return owned.withColumn("heads", before.isNull() | (before != F.col("body")))


def find_copies(docs: DataFrame, capacity: int = CAPACITY, key=hash_key) -> DataFrame:
    """For every row of ``docs`` (``doc_id, text``): ``doc_id, keep_id,
    group_size, kept, text_sha256``.

    Of equal texts the row with the smallest doc_id is kept; rows repeating
    both that id and the text are marked alike. Null and empty texts are
    equal to each other. An empty table gives an empty result.
    """
    in_chain = Window.partitionBy("bucket", "page", "key").orderBy("body", F.col("doc_id").asc_nulls_last())
    chained = chain_texts(docs.select("doc_id", "text"), capacity, key).withColumn(
        "chain", F.sum(F.col("heads").cast("int")).over(in_chain.rowsBetween(Window.unboundedPreceding, 0)))
    place = ["bucket", "page", "key", "chain"]
    # Only texts that must be compared across pages are stored.
    index = stored(chained.select(
        *place, "pages", "doc_id", F.sha2("body", 256).alias("text_sha256"),
        F.when(F.col("heads") & (F.col("pages") > 1), F.col("body")).alias("body"))
        .withColumn("keep_id", F.min("doc_id").over(Window.partitionBy(*place)))
        .withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy(*place))), "index")
    same = Window.partitionBy("key", "body")
    across = index.where("body IS NOT NULL").select(
        *place, F.min("keep_id").over(same).alias("keep_id"), F.sum("group_size").over(same).alias("group_size"))
    split = index.where("pages > 1").drop("keep_id", "group_size").join(across, place)
    return index.where("pages = 1").select("doc_id", "keep_id", "group_size", "text_sha256") \
        .unionByName(split.select("doc_id", "keep_id", "group_size", "text_sha256")) \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the smallest doc_id."""
    firsts = stored(chain_texts(docs).where("heads").select(
        "_row", "doc_id", "key", "pages", F.when(F.col("pages") > 1, F.col("body")).alias("body")), "first-copies")
    first = F.row_number().over(Window.partitionBy("key", "body").orderBy(F.col("doc_id").asc_nulls_last()))
    across = firsts.where("pages > 1").withColumn("_n", first).where("_n = 1")
    return firsts.where("pages = 1").select("_row.*").unionByName(across.select("_row.*"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and of which."""
    return find_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
