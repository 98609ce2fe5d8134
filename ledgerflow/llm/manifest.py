"""Merkle manifest of a dataset: one digest that vouches for every document.

Documents are the leaves of one tree for each language, in the order of their
ids; the trees' tops are the leaves of a last tree, whose top is the root.
Every node is the SHA-256 of up to eight below it, written as hex text.

Only every third level is stored. The levels between are cheap to compute
again: a stored node covers an aligned subtree of at most 512 nodes of the
stored level below, so one group of that size gives back its missing nodes,
hands each of its leaves the siblings on its way up, and forgets them. A
proof is that list of siblings. A document whose copy was changed anywhere
folds up to another root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.ordering import number_rows
from ledgerflow.sources.tables import stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FAN, STEP, HEX = 8, 3, 64
SPAN = FAN ** STEP


def leaf_digest(text: str = "text") -> Column:
    """Digest of a document's fields, each led by its length in bytes, ``-`` for null."""
    parts = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-"))
                             for p in parts]), 256)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree of ``nodes`` (``tree, place, total,
    digest`` and more): its nodes in order, ``runs_<k>`` with the joined
    digests of every run of level ``k``, and the digest ``top``."""
    rows = nodes.groupBy("tree", "total", F.expr(f"place div {SPAN}").alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "total")])))
        .alias("nodes")).withColumn("level_0", F.col("nodes.digest"))
    for k in range(STEP):
        level = F.col(f"level_{k}")
        runs = F.transform(F.sequence(F.lit(0), F.expr(f"cast((size(level_{k}) - 1) div {FAN} AS int)")),
                           lambda r: F.array_join(F.slice(level, r * FAN + 1, F.lit(FAN)), ""))
        # A level with one node in the whole tree is its top.
        rows = rows.withColumn(f"runs_{k}", F.when(F.col("total") > FAN ** k, runs))
        rows = rows.withColumn(f"level_{k + 1}", F.coalesce(F.transform(f"runs_{k}", lambda run: F.sha2(run, 256)), level))
    return rows.withColumn("top", F.get(f"level_{STEP}", F.lit(0))).drop(*[f"level_{k}" for k in range(STEP + 1)])


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and every third level above, up to one node for each tree."""
    levels = [leaves]
    while levels[-1].where("total > 1").limit(1).count():
        above = _subtrees(levels[-1]).select(
            "tree", F.col("part").alias("place"), F.expr(f"(total + {SPAN - 1}) div {SPAN}").alias("total"),
            F.col("top").alias("digest"))
        levels.append(stored(above, "manifest-level"))
    return levels


def _step(k: int) -> Column:
    """The siblings of the node at ``at`` in its run of level ``k``, those before and those after it."""
    run = F.get(f"runs_{k}", F.expr(f"cast(at div {FAN ** (k + 1)} AS int)"))
    skip = F.expr(f"cast(at div {FAN ** k} % {FAN} * {HEX} AS int)")
    return F.when(run.isNotNull(), F.struct(F.substring(run, F.lit(1), skip).alias("before"),
                                            F.substring(run, skip + (HEX + 1), F.lit(FAN * HEX)).alias("after")))


def proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first level's rows with ``path``, the siblings on the way up, and
    the further columns of ``tops`` (``tree, path`` of the trees' own tops)."""
    kept = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1] or levels):
        opened = _subtrees(nodes).join(above.withColumnRenamed("place", "part"), ["tree", "part"]) \
            .select("tree", "path", *kept, *[f"runs_{k}" for k in range(STEP)], F.posexplode("nodes").alias("at", "node"))
        own = F.filter(F.array(*[_step(k) for k in range(STEP)]), lambda s: s.isNotNull())
        above = opened.select("tree", "node.*", *kept, F.concat(own, "path").alias("path"))
    return above


def fold(digest: Column, path: str | Column = "path") -> Column:
    """The root that ``digest`` leads to over the siblings of ``path``."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def verify_copies(docs: DataFrame, received: str = "text") -> DataFrame:
    """Manifest of ``docs`` and, for every row, whether its copy proves to be the original.

    ``received`` names the column with the text as it came back from a copy;
    other fields are taken as they are. Gives ``doc_id, leaf, subroot, root,
    proof_sha256`` of the originals, the ``folded_root`` that the copy leads
    to, and ``verified``. Null fields are valid values. Rows that repeat an
    id are ordered by their digests. An empty table gives an empty result.
    """
    # Null languages come first, and no other name can equal theirs.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    digests = stored(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"),
                                 leaf_digest(received).alias("copy")), "manifest-digests")
    leaves = stored(number_rows(digests, "tree", ["doc_id", "digest", "copy"]), "manifest-leaves")
    levels = stored_levels(leaves)

    subroots = levels[-1].select(F.lit("root").alias("tree"), F.col("tree").alias("name"), "digest")
    trees = stored_levels(stored(number_rows(subroots, "tree", ["name"]), "manifest-subroots"))
    root = trees[-1].select("tree", F.col("digest").alias("root"),
                            F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    tops = proofs(trees, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")

    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return proofs(levels, tops).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("copy")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
