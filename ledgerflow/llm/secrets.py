"""Secret scans: candidate strings judged by a random forest.

Every long run of key-like characters with a digit is a candidate, and so is
every value assigned to a credential's name, whatever it looks like. Most are
harmless: mail addresses, numbers, checksums. A random forest tells them
apart by their length, how unusual their character transitions are for this
corpus, how much of them dictionary words cover, the path they come from and
the words around them.

The forest learns from labelled findings. Where none are given, findings
whose nature is plain label themselves: keys in a provider's documented
format and values assigned to a credential's name on one side, addresses and
plain numbers on the other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table, stored

LABELLED = 20_000  # most labelled findings used for training
TREES, DEPTH = 30, 6
MASK = "[secret removed]"

CANDIDATE = re.compile(r"(?=[A-Za-z+/_.@-]*[0-9])[A-Za-z0-9][A-Za-z0-9+/_.@-]{10,}[A-Za-z0-9+/_]={0,2}")
CREDENTIAL = "api apikey auth bearer credential credentials key passphrase passwd password private pwd secret token".split()
# A credential's name before = or :, what stands between, and the quoted or unbroken value after it. An unbroken
# value ends where the next name of a list or query begins.
NAME = rf"(?:{'|'.join(CREDENTIAL)})[\"'\]]*\s*"
_NAME = re.compile(NAME + "$", re.I)
_SEPARATOR = re.compile(r"[=:]+>?[ \t]*(?:\r?\n[ \t]*)?")
_VALUE = re.compile(rf"""(["'`])((?:\\.|(?!\1)[^\\\n])+)\1|["'`]?((?![\w.-]*{NAME}[=:])"""
                    r"""(?:(?![&;,?]["']?[\w.-]+["']?[=:])(?:[^\s"'`]|["'`](?=\w)))+)""", re.I)
HARMLESS = "build checksum commit digest etag id isbn issue md5 order phone revision sha sha1 sha256 uuid version".split()
SAMPLE_PATHS = "demo doc docs example examples fixture fixtures mock sample samples test tests".split()
# Formats that providers document for their keys.
PROVIDER_KEY = (r"^(?:AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[0-9A-Za-z]{36,}$|^AIza[0-9A-Za-z_-]{35}$"
                r"|^xox[abprs]-[0-9A-Za-z-]{10,}$|^sk_live_[0-9A-Za-z]{16,}$")

FINDINGS = ("doc_id string, text_key long, path string, start long, value string, before string, after string, "
            "features array<double>")
_CLASS = np.zeros(256, dtype=np.int64)  # 0 for white space and all bytes outside printable ASCII
_CLASS[33:127] = np.arange(1, 95)
CLASSES = 95


def character_transitions(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each character after another inside words, over all ``docs``.

    A fixed table of 95 x 95 classes, whatever the size of the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                at = _CLASS[np.frombuffer((value or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
                total += np.bincount(at[:-1] * CLASSES + at[1:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"pair": found, "n": total[found]})

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "pair long, n long") \
        .groupBy("pair").agg(F.sum("n").alias("n")).collect()
    table = np.ones(CLASSES * CLASSES)
    for pair, n in rows:
        table[pair] += n
    table = table.reshape(CLASSES, CLASSES)[1:, 1:]
    return np.log(table / table.sum(axis=1, keepdims=True))


@lru_cache(maxsize=2)
def dictionary(ranks: str) -> frozenset[str]:
    """The whole words, from four letters on, of a public tokenizer vocabulary in tiktoken's format."""
    import base64

    with open(ranks, "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]) for line in lines]
    return frozenset(t[1:].decode().lower() for t in tokens if re.fullmatch(rb" [A-Za-z]{4,}", t))


def coverage(value: str, words: frozenset[str]) -> float:
    """Share of ``value`` that dictionary words cover, taking the longest at each place."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value) - 3:
        size = next((n for n in range(min(14, len(value) - at), 3, -1) if value[at: at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def describe(value: str, before: str, after: str, path: str, transitions: np.ndarray, words: frozenset[str]) -> list:
    """The numbers the forest judges a finding by."""
    at = _CLASS[np.frombuffer(value.encode("utf-8", "surrogatepass"), dtype=np.uint8)] - 1
    inside = (at[:-1] >= 0) & (at[1:] >= 0)
    steps = transitions[at[:-1][inside], at[1:][inside]] if inside.any() else np.zeros(1)
    near = re.findall(r"[a-z0-9]+", before.lower())[-4:]
    around = set(near) | set(re.findall(r"[a-z0-9]+", after.lower())[:3])
    folders = set(re.findall(r"[a-z]+", path.lower()))
    _, counts = np.unique(at, return_counts=True)
    shares = counts / len(at)
    return [len(value), float(steps.mean()), float(steps.min()),
            coverage(value, words), float(-(shares * np.log2(shares)).sum()),
            sum(c.isdigit() for c in value) / len(value), sum(c.isupper() for c in value) / len(value),
            sum(not c.isalnum() for c in value) / len(value), float("@" in value),
            float(bool(near) and near[-1] in CREDENTIAL), float(len(around & set(CREDENTIAL))),
            float(len(around & set(HARMLESS))), float(bool(re.search(r"[=:]>?\s*[\"'`]?$", before))),
            float(before.endswith(("'", '"', "`"))),
            float(len(folders & set(SAMPLE_PATHS))), float(len(path))]


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``; a long run inside an assigned value is one of its own."""
    spans, last = {found.span() for found in CANDIDATE.finditer(text)}, 0
    for between in _SEPARATOR.finditer(text):
        at = between.start()
        if at >= last and _NAME.search(text, max(0, at - 30), at) and (found := _VALUE.match(text, between.end())):
            start, last = found.span(2) if found[2] else found.span(3)
            if not found[2]:
                last = start + len(found[3].rstrip(".,;:)]}>"))
            if last > start:
                spans.add((start, last))
    return sorted(spans)


def may_hold_candidates(text: str | Column = "text") -> Column:
    """True for every text in which ``candidates`` finds any, and for few others; false for null texts.

    Spark's own patterns tell it without Python. White space and letter case reach as far as in Python's.
    """
    text = F.col(text) if isinstance(text, str) else text
    assigned = rf"(?iU)[=:](?<=(?:{'|'.join(CREDENTIAL)})[\"'\]]{{0,30}}[\s\x1c-\x1f]{{0,30}}[=:])"
    return F.coalesce(text.rlike(CANDIDATE.pattern) | text.rlike(assigned), F.lit(False))


def find_candidates(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Candidates in the whole texts of ``docs`` (``doc_id, text, path``), as stored rows ``FINDINGS``.

    ``text_key`` is the text's hash; null texts have no candidates.
    """
    transitions = character_transitions(docs)
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, names = dictionary(ranks), [column.split()[0] for column in FINDINGS.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, key, path, text in batch.itertuples(index=False):
                for start, stop in candidates(text or ""):
                    value, path = text[start:stop], path or ""
                    before, after = text[max(0, start - 40): start], text[stop: stop + 30]
                    rows.append((doc_id, key, path, start, value, before, after,
                                 describe(value, before, after, path, transitions, words)))
            yield pd.DataFrame(rows, columns=names)

    # Ids travel as text: a column of numbers with nulls would lose digits in pandas.
    return stored(docs.where(F.col("text").isNotNull())
                  .select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("text_key"), "path", "text")
                  .mapInPandas(scan, FINDINGS)
                  .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "findings")


def plain_labels(findings: DataFrame) -> DataFrame:
    """``findings`` plus ``label``: 1 or 0 where the nature of a finding is plain, else null.

    Numbers assigned to a credential's name are not plain; a bare dictionary word there is prose.
    """
    value, before = F.col("value"), F.col("before")
    assigned = before.rlike(rf"(?i){NAME}[=:]+>?\s*[\"'`]?$")
    number = value.rlike(r"^[0-9.+/_-]+$")
    prose = ~before.rlike("[\"'`]$") & value.rlike(r"^\p{L}+$") & ((F.length(value) < 4) | (F.col("features")[3] > 0.99))
    return findings.withColumn("label", F.when(value.rlike(PROVIDER_KEY) | assigned & ~number & ~prose, 1.0)
        .when(assigned & number, None)
        .when(assigned | number | value.contains("@")
              | F.lower("before").rlike(rf"(?:{'|'.join(HARMLESS)})\s*[=:#]?\s*$"), 0.0))


def judge_findings(findings: DataFrame, labelled: DataFrame | None = None, most: int = LABELLED) -> DataFrame:
    """``findings`` plus ``score`` (0 to 1) and ``is_secret``.

    ``labelled`` has ``features, label``; at most ``most`` of its different
    rows, chosen by a hash of their features, train the forest. Half of them
    are of each label, or more where the other has fewer. Labels of one kind
    only cannot train; then just the findings that are plainly secret count as
    such. Keys in a provider's documented format are always secret.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    known = (plain_labels(findings) if labelled is None else labelled).where("label IS NOT NULL")
    known = stored(known.select("features", F.col("label").cast("double")).distinct(), "known")
    sizes = dict(known.groupBy("label").count().collect())
    no, yes = (known.where(F.col("label") == label).orderBy(F.xxhash64("features", "label")) for label in (0.0, 1.0))
    n_no, n_yes = sizes.get(0.0, 0), sizes.get(1.0, 0)
    if not n_no or not n_yes:
        return plain_labels(findings).withColumn("score", F.coalesce("label", F.lit(0.0))).drop("label") \
            .withColumn("is_secret", F.col("score") >= 0.5)
    half = most // 2
    sample = stored(no.limit(max(half, most - n_yes)).union(yes.limit(max(most - half, most - n_no))), "labelled")
    forest = RandomForestClassifier(featuresCol="_vector", numTrees=TREES, maxDepth=DEPTH, seed=7)
    model = forest.fit(sample.withColumn("_vector", array_to_vector("features")))
    judged = model.transform(findings.withColumn("_vector", array_to_vector("features")))
    score = F.when(F.col("value").rlike(PROVIDER_KEY), 1.0).otherwise(vector_to_array("probability")[1])
    return judged.select(*findings.columns, score.alias("score")) \
        .withColumn("is_secret", F.col("score") >= 0.5)


def remove_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK`` and ``n_chars`` brought up to date.

    The column ``source`` serves as path. All documents stay; null texts stay null.
    """
    judged = judge_findings(find_candidates(docs.select("doc_id", "text", F.col("source").alias("path"))))
    # Values unlike words are masked wherever they recur in the text, others only where they were found.
    recurs = (F.length("value") >= 6) & (F.col("value").rlike("[0-9]") | (F.col("features")[3] < 0.5))
    values = judged.where("is_secret").groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.length("value")).alias("stop")))).alias("_spans"),
        F.sort_array(F.collect_set(F.when(recurs, F.struct(F.length("value").alias("n"), "value"))), asc=False)
        .alias("_secrets"))
    # Only texts that may hold secrets are shuffled to meet them.
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("text_key"))
    held = may_hold_candidates("_row.text")
    rows = rows.where(held).join(values, "text_key", "left").unionByName(rows.where(~held), allowMissingColumns=True)
    text = F.col("_row.text")

    def mask(done: Column, span: Column) -> Column:
        between = F.substr(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.when(span["start"] >= done["at"], F.concat(done["out"], between, F.lit(MASK)))
                        .otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["stop"]).alias("at"))

    masked = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")), mask,
                         lambda done: F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int"))))
    clean = F.when(F.col("_spans").isNull(), text).otherwise(F.aggregate(
        "_secrets", masked, lambda rest, found: F.replace(rest, found["value"], F.lit(MASK))))
    rows = rows.select("_row", clean.alias("_text"))
    size = F.length("_text").cast("long")
    changed = {"text": F.col("_text"), "n_chars": size}
    return rows.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates of all documents with the forest's verdict; long values are shown by their ends, short ones not at all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.col("source").alias("path"))
    return judge_findings(find_candidates(docs)).select(
        "doc_id", "path", "start", F.length("value").alias("length"), "is_secret", "score",
        F.when(F.length("value") < 12, "...")
        .otherwise(F.concat(F.left("value", F.lit(4)), F.lit("..."), F.right("value", F.lit(2)))).alias("shown"))
