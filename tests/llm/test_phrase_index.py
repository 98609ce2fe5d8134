"""Phrase search against a scan of all word positions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from ledgerflow.llm import phrase_index

DOCS, ITEMS = "doc_id long, text string, n_words string, shard int", "item_id long, text string, exact int"


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, width=10) -> list[tuple]:
    out = []
    for doc_id, text, *_ in docs:
        have, hit, found = words(text), set(), set()
        for item_id, passage, *_ in items:
            want = words(passage)
            for phrase in [want[i:i + width] for i in range(max(1, len(want) - width + 1))] if want else []:
                for at in range(len(have) - len(phrase) + 1):
                    if have[at:at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        found.add("" if item_id is None else str(item_id))
        names = ",".join(sorted(found)).encode()
        out.append((str(doc_id), len(have), len(hit), len(found), hashlib.sha256(names).hexdigest(), bool(hit)))
    return sorted(out)


def made_up(seed: int = 1):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["a", "B", "c1", "dé", "E-f"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 30]) if i % 7 else 25), 1) for i in range(12, 40)]
    items = [x for x in items if len(words(x[1])) > 6] + [(None, None, 1), (5, " ;", 1), (6, "Only  here", 1), (6, "c1 c1 c1 c1 c1 c1 c1 c1", 1)]
    docs = [(i, text(rng.randint(0, 80)) + ("! " + rng.choice(items)[1] if i % 3 else "") , "x", 1) for i in range(60) if i % 3 == 0]
    docs += [(100 + i, f"x{i}, {t or ''} only\there, y", "x", 1) for i, (_, t, _) in enumerate(items)]
    return docs + [(None, None, None, None), (7, "", "x", 1), (7, "", "x", 1), (2**60 + 1, "zz " * 400_000 + "only here", "x", 1)], items


def test_matches_equal_a_plain_scan(spark):
    docs, items = made_up()
    tables = spark.createDataFrame(docs, DOCS).coalesce(2), spark.createDataFrame(items, ITEMS)
    got = phrase_index.find_contamination(*tables).collect()
    assert sorted((str(r.doc_id), *r[1:6]) for r in got) == expected(docs, items)
    # Small shards and one item at a time find the same.
    index = phrase_index.build_index(tables[0], shard_words=50)
    assert index.count() > 10
    one = phrase_index.search(index, tables[1], block_chars=1).where("exact").selectExpr("sum(end - start)").first()[0]
    assert one == phrase_index.search(phrase_index.build_index(tables[0]), tables[1]).where("exact").selectExpr(
        "sum(end - start)").first()[0]


def test_near_matches_hold_all_words_in_a_short_stretch(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice("abcdefgh") for _ in range(40))) for i in range(80)]
    item = "h g a b"
    index = phrase_index.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    near = phrase_index.search(index, spark.createDataFrame([(1, item)], "item_id long, text string"), slack=1).where("NOT exact")
    found = {(r.doc, i) for r in near.join(index.select("shard", "ids"), "shard").collect() for i in [r.ids[r.doc]]}
    want = {i for i, t in docs if any(set(item.split()) <= set(t.split()[k:k + 5]) for k in range(40))}
    assert {i for _, i in found} == want and 0 < len(want) < 80


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], ITEMS)
    assert phrase_index.find_contamination(docs, items).first()[:4] == (1, 2, 0, 0)
    assert phrase_index.find_contamination(docs.limit(0), items).count() == 0
