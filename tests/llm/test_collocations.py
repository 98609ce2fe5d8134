"""Phrase mining against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import collocations

DOCS = "lang string, text string, rank string, phrase int"


def expected(docs, least, top) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text, *_ in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inner = Counter()
    for (lang, words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                key = lang, words[i:i + n]
                inner[key] = max(inner[key], a)
    rows = []
    for (lang, words), a in candidates.items():
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        if 100 * inner[lang, words] < 80 * a:
            rows.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    out = set()
    for lang in totals:
        best = sorted(r for r in rows if r[0] == lang)[:top]
        out |= {(lang, i + 1, r[3].decode(), -r[2], r[4], r[5], totals[lang], -r[1]) for i, r in enumerate(best)}
    return out


@pytest.mark.parametrize("top, sizes", [(2000, {}), (15, {"shard_words": 300, "range_phrases": 100})])
def test_phrases_match_plain_counting(spark, top, sizes):
    rng = random.Random(4)
    vocabulary = ["New", "york", "the", "of", "é", "x\x01", "x", "-", "city", "united", "states", "a.b"]
    docs = [(rng.choice(["en", "und", None, "de"]), " ".join(
        rng.choice(["united States of", "new York\tcity", "x\x01 x", *vocabulary]) + rng.choice(["", "", ",", "\n"])
        for _ in range(rng.randint(0, 60))), "r", 1) for _ in range(400)]
    docs += [("en", None, None, None), ("fr", "", "r", 1), ("fr", "un deux", "r", 1), ("es", "uno dos tres cuatro cinco " * 30_000, "r", 1)]
    got = collocations.mine_collocations(spark.createDataFrame(docs, DOCS), top=top, **sizes).collect()
    want = expected(docs, 30, top)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 30


@pytest.mark.parametrize("bits", [2, 5, 16, 20, 32])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    high, low = (rng.integers(0, 1 << 2 * bits, 3000, np.uint64, endpoint=False) if bits < 32 else
                 rng.integers(0, (1 << 64) - 1, 3000, np.uint64) for _ in range(2))
    plain = Counter(zip(high.tolist(), low.tolist()))
    there = collocations.permute(high, low, bits)
    assert [x.tolist() for x in collocations.permute(*there, bits, back=True)] == [high.tolist(), low.tolist()]
    high, low, counts = collocations.tally(*there, np.ones(len(high), np.int64), bits)
    lead, found = 3, Counter()
    for part in range(8):
        mine = high >> np.uint64(2 * bits - lead) == part
        cells = collocations.pack_filter(high[mine], low[mine], counts[mine], bits, lead)
        h, l, n = collocations.unpack_filter(part, *cells, bits, lead)
        found.update(dict(zip(zip(*(x.tolist() for x in collocations.permute(h, l, bits, back=True))), n.tolist())))
    assert found == plain


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], DOCS)).count() == 0
