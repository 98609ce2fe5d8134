"""SimHash near-duplicates with a pigeonring filter.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes do. Two fingerprints link when they differ in at most three
bits. They are cut into a ring of four segments: if two differ in three bits
or fewer, then from some segment on every run of 1, 2, 3 or 4 segments stays
within its share of the budget (0, 1, 2, 3 bits). So that segment is equal
and the next differs in at most one bit, which leaves one of its halves equal:
a join key of 24 bits. Pairs found by it must pass the whole ring of runs and
then the full count.

Copies share a fingerprint and are one row before any join. Links are
contracted to components on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components
from ledgerflow.sources.tables import read_table, stored

SEGMENTS, WIDTH = 4, 16
_A_Z = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, size: int = 3) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").translate(_A_Z).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # a very long text takes no more memory than this
        block = hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column = "text", size: int = 3) -> Column:
    """Fingerprint column of whole texts, as a signed long."""
    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, size) for t in texts], dtype=np.uint64).astype(np.int64))

    return of_batches(text)


def _segment(number: Column, i: int) -> Column:
    return F.shiftrightunsigned(number, WIDTH * (i % SEGMENTS)).bitwiseAND(F.lit((1 << WIDTH) - 1).cast("long"))


def _keys(number: Column) -> Column:
    """The join keys of a fingerprint: for each segment, it and either half of the next one.

    A key starts with its place, twice the segment's number plus that of the half.
    """
    half = WIDTH // 2
    return F.array(*[
        F.lit((2 * i + h) << (WIDTH + half)).cast("long") + F.shiftleft(_segment(number, i), half)
        + F.shiftright(_segment(number, i + 1), half * h).bitwiseAND(F.lit((1 << half) - 1))
        for i in range(SEGMENTS) for h in range(2)])


def near_pairs(prints: DataFrame, most: int = 3) -> DataFrame:
    """Pairs ``a, b`` of the distinct ``fingerprint`` values that differ in at most ``most`` bits.

    ``most`` may be 0 to 3; a pair can appear up to eight times.
    """
    if not 0 <= most < SEGMENTS:
        raise ValueError("the join keys hold for up to three differing bits")
    one = F.col("fingerprint")
    keyed = prints.select(one.alias("a"), F.explode(_keys(one)).alias("key"))
    # The planner takes a table for as small as before its keys were listed, and would broadcast them.
    pairs = keyed.hint("merge").join(keyed.withColumnRenamed("a", "b"), "key").where("a < b").select(
        "a", "b", F.shiftright("key", WIDTH + WIDTH // 2 + 1).alias("start"), F.expr("a ^ b").alias("differs"))
    runs = F.lit(True)
    total = F.lit(0)
    for length in range(1, SEGMENTS + 1):
        at = (F.col("start") + (length - 1)) % SEGMENTS * WIDTH
        total = total + F.bit_count(F.call_function("shiftrightunsigned", F.col("differs"), at.cast("int"))
                                    .bitwiseAND(F.lit((1 << WIDTH) - 1).cast("long")))
        runs = runs & (total * SEGMENTS <= length * most)
    return pairs.where(runs).where(F.bit_count("differs") <= most).select("a", "b")


def near_groups(docs: DataFrame, size: int = 3, most: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links. Texts
    without words (null ones too) have fingerprint 0 and link like others.
    """
    rows = stored(docs.select("doc_id", fingerprints("text", size).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(near_pairs(prints.select("fingerprint"), most)) \
        .withColumnRenamed("id", "fingerprint")
    groups = prints.join(linked, "fingerprint", "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest doc_id (null ones last).

    Rows with equal texts count as one document.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    groups = near_groups(docs.select(name.alias("doc_id"), "text"))
    # Equal texts share a group, so the text's key alone finds them, and texts are shuffled once for both steps.
    first = groups.where("doc_id = component_id").select(F.col("doc_id.text_key").alias("key"))
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("_key"))
    place = F.struct(F.col("_row.doc_id").isNull(), "_row.doc_id")
    return rows.join(first, F.expr("_key = key"), "left_semi").groupBy("_key") \
        .agg(F.min_by("_row", place).alias("_row")).select("_row.*")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
