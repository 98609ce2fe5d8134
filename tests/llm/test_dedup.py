"""Exact and near duplicates against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile

from pyspark.sql import functions as F

from ledgerflow.llm import exact_dedup, simhash

DOCS = "doc_id long, text string"
TEXTS = [(5, "a  b\tc"), (3, "a b c"), (3, "a b c"), (9, None), (8, ""), (7, " a b c"), (None, "only"), (4, "x" * 200_000),
         (2, "x" * 200_000), (11, "A b c")]


def test_exact_copies_match_brute_force(spark):
    docs = spark.createDataFrame(TEXTS, DOCS)
    groups: dict = {}
    for i, t in TEXTS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = sorted((i is not None, i or 0, min((x for x in ids if x is not None), default=None), len(ids),
                   hashlib.sha256(body.encode()).hexdigest()) for body, ids in groups.items() for i in ids)
    # Splitting buckets at one entry, and hashes that nearly all collide, change nothing.
    for capacity, key in ((1000, exact_dedup.hash_key), (1, exact_dedup.hash_key),
                          (2, lambda body: F.shiftleft(F.length(body).cast("long") % 2, 61))):
        got = exact_dedup.find_copies(docs, capacity, key).collect()
        assert sorted((r[0] is not None, r[0] or 0, r[1], r[2], r[4]) for r in got) == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_directory_splits_overfull_buckets(spark):
    # One key holds a third of all bytes; only pages can split it.
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"), F.when(F.col("id") == 7, 2000).otherwise(1).alias("size"))
    depth, directory = exact_dedup.grow_directory(keys, 300)
    slots = keys.select(F.shiftrightunsigned("key", 64 - depth).alias("slot"), "size").join(directory, "slot")
    buckets = slots.groupBy("bucket").agg(F.sum("size").alias("n"), F.max("size").alias("largest"), F.max("pages").alias("pages"))
    rows = buckets.collect()
    assert sum(r.n for r in rows) == 5999 and all(r.n - r.largest <= 300 for r in rows if r.largest > 1)
    assert all(r.n <= 300 * r.pages for r in rows) and sorted(r.pages for r in rows)[-2:] == [1, max(r.pages for r in rows)]
    assert max(r.pages for r in rows) in (7, 8)


def test_dropping_copies_keeps_clashing_columns_and_one_row_each(spark):
    rows = [(i, t, n) for n, (i, t) in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_sha256 int")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["11", "2", "3", "7", "8", "None"]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(300)) for _ in range(6)]
    rows = [(i, base[i % 6] + " tail" * (i // 12)) for i in range(60)] + [(90, None), (80, " \n"), (70, "One two")]
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    parent = {i: i for i in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                lo, hi = sorted((find(a), find(b)))
                parent[hi] = lo
    got = simhash.near_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{p:016x}", find(i)) for i, p in prints.items()}


def test_pairs_at_every_distance(spark):
    rng = random.Random(5)
    numbers = {0}
    for _ in range(200):
        x = rng.getrandbits(64)
        numbers |= {x, x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))}
    signed = [(n - (1 << 64) if n >> 63 else n,) for n in numbers]
    got = simhash.near_pairs(spark.createDataFrame(signed, "fingerprint long")).distinct().count()
    assert got == sum(a < b and (a ^ b).bit_count() <= 3 for a in numbers for b in numbers)


def test_keys_of_pairs_are_never_broadcast(spark):
    prints = spark.createDataFrame([(0,), (1,), (1 << 40,)], "fingerprint long")
    path = tempfile.mkdtemp(prefix="ledgerflow-prints-") + "/prints"
    prints.write.parquet(path)  # from a file, whose small size the planner knows
    plan = simhash.near_pairs(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" in plan


def test_one_of_each_near_group_stays(spark):
    docs = spark.createDataFrame([(2, "a b c d"), (1, "a b c d"), (None, "w x y z"), (5, "q r s t u"), (5, "q r s t u")], DOCS)
    assert sorted(str(r.doc_id) for r in simhash.keep_one_each(docs).collect()) == ["1", "5", "None"]
