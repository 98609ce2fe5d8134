"""The manifest against a plain tree built node by node, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from ledgerflow.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, received string, root string, place int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    fields = [row[0], row[3], row[2], row[4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each node the siblings before and after it, level by level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            first = i - i % 8
            path.append(("".join(level[first:i]), "".join(level[i + 1:first + 8])))
        level, at = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], paths


def expected(rows) -> set[tuple]:
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: climb([leaf(r, r[1]) for r in trees[name]]) for name in names}
    root, tops = climb([built[name][0] for name in names])
    out = set()
    for name, top in zip(names, tops):
        for row, path in zip(trees[name], built[name][1]):
            node = leaf(row, row[5])
            for before, after in path + top:
                node = digest(before, node, after)
            proof = digest(*[s for step in path + top for s in step])
            out.add((row[0], leaf(row, row[1]), built[name][0], root, proof, node, node == root))
    return out


@pytest.mark.parametrize("langs", [["en"], [None, "", "en", "dé"], [f"l{i}" for i in range(20)]])
def test_manifest_matches_a_plain_tree(spark, langs):
    rows = [(i * 7 % 5003, f"Text {i}", langs[i % len(langs) if i % 3 else 0], "s", i, f"Text {i}" if i % 5 else "Tampered", "x", 1)
            for i in range(1300)]
    rows += [(None, None, None, None, None, None, None, None), (2**60 + 1, "", "only", "é", None, "", "x", 1),
             (2**60 + 2, "Long é " * 50_000, "en", None, 3, "Long é " * 50_000, "x", 1)]
    got = manifest.verify_copies(spark.createDataFrame(rows, DOCS), "received").collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows)
    assert sum(not r.verified for r in got) == 260


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a", "en", "s", 1, "a", "x", 1)] * 3 + [(1, "b", "en", "s", 1, "B", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = manifest.verify_copies(docs, "received").collect()
    assert [r.verified for r in got].count(True) == 3 and {tuple(r) for r in got} == expected(rows)
    assert manifest.verify_copies(docs.limit(0)).count() == 0
