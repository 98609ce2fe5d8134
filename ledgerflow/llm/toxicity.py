"""Toxicity scores from an FTRL-proximal logistic regression.

Features are hashed words (also cut to their first letters, so inflected
forms share a weight), word pairs and pairs that skip a word, each counted
once per text. Training goes through a bounded sample of labelled
documents one by one: every weight has its own learning rate, and the L1 term
keeps weights at exactly zero until the evidence outweighs it. The few
weights that remain are small enough to broadcast, and every document is
scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

BITS = 20  # features are hashed to 2 ** BITS weights; weight 0 is the base rate
LABELLED = 20_000  # most labelled documents used for training
EPOCHS = 2
# Least log loss of 30 settings in a fourfold cross-validation on labelled training documents.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 1.0
THRESHOLD = 0.3
STEMS = (4, 5)  # letters of the cut forms

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                dtype=np.uint64)
_STRIP = ".,;:!?\"'()[]{}«»“”„…|*#"


class Hasher:
    """Turns texts into feature numbers; words seen before are looked up."""

    def __init__(self, most_words: int = 400_000):
        self.words: dict[str, int] = {}
        self.table = np.zeros((0, len(STEMS) + 1), dtype=np.uint64)
        self.most_words = most_words

    def learn(self, words: set[str]) -> None:
        """Hash new words and their stems (0 for words that are no longer than the stem)."""
        from xxhash import xxh64_intdigest

        if len(self.words) + len(words) > self.most_words:
            self.words, self.table = {}, self.table[:0]
        rows = []
        for number, word in enumerate(words, len(self.words)):
            bare = word.strip(_STRIP)
            forms = [bare, *(bare[:n] + "-" if len(bare) > n else "" for n in STEMS)]
            rows.append([f and xxh64_intdigest(f.encode("utf-8", "surrogatepass")) or 0 for f in forms])
            self.words[word] = number
        self.table = np.concatenate([self.table, np.array(rows, dtype=np.uint64)])

    def features(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Feature numbers of each whole text, with repeats."""
        for at in range(0, len(texts), 500):
            split = [(text or "").lower().split() for text in texts[at: at + 500]]
            if new := set().union(*split).difference(self.words):
                self.learn(new)
                if missing := set().union(*split).difference(self.words):  # the table was emptied
                    self.learn(missing)
            for words in split:
                forms = self.table[np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))]
                whole, stems = forms[:, 0], forms[:, 1:].ravel()
                pairs = whole[:-1] * _MIX[1] + whole[1:] * _MIX[2]
                skips = whole[:-2] * _MIX[3] + whole[2:] * _MIX[4]
                mixed = np.concatenate([whole, stems[stems != 0], pairs, skips]) * _MIX[0]
                yield (mixed >> np.uint64(64 - BITS)).astype(np.int32)


HASHER = Hasher()  # one per worker process


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def fit_weights(examples: Iterable[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the non-zero weights after ``epochs`` passes over ``(features, label)``."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        free = np.sign(pull) * np.maximum(np.abs(pull) - np.where(at == 0, 0.0, L1), 0.0)
        return -free / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            slope = float(sigmoid(w.sum())) - label
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope * slope
    everything = np.arange(1 << BITS)
    found = weights(everything)
    kept = np.flatnonzero(found)
    return kept, found[kept]


def train(labelled: DataFrame, most: int = LABELLED) -> dict[int, float]:
    """Weights by feature number from ``labelled`` (``doc_id, text, label`` 0 or 1).

    At most ``most`` documents take part, those whose hashed doc_id is
    smallest. Without any labelled document there are no weights.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(np.append(f, np.int32(0))) for f in HASHER.features(batch["text"])]
            yield pd.DataFrame({"turn": batch["turn"], "label": batch["label"], "features": found})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, values = fit_weights(((features, label) for batch in batches
                                  for features, label in zip(batch["features"], batch["label"])), epochs=1)
        yield pd.DataFrame({"feature": np.asarray(at, dtype=np.int32), "weight": np.asarray(values, dtype=np.float64)})

    # Spark sorts the documents of each epoch, so the one task that learns streams through them.
    rows = labelled.select(F.xxhash64("doc_id").alias("turn"), F.col("label").cast("int").alias("label"), "text") \
        .mapInPandas(extract, "turn long, label int, features array<int>") \
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(EPOCHS))))
    weights = rows.repartition(1).sortWithinPartitions("epoch", "turn", F.size("features")).select("features", "label") \
        .mapInPandas(fit, "feature int, weight double")
    return {row.feature: row.weight for row in weights.collect()}


def chosen_labels(labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """``doc_id, label`` of at most ``most`` labelled documents; toxic wins where labels differ."""
    return labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id") \
        .agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def score_texts(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) over the whole ``text``; null counts as empty.

    A column ``score`` that is there already is replaced."""
    table = np.zeros(1 << BITS, dtype=np.float32)
    table[list(weights)] = list(weights.values())
    active = docs.sparkSession.sparkContext.broadcast((np.flatnonzero(table), table[table != 0]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, values = active.value
        own = np.zeros(1 << BITS, dtype=np.float32)
        own[at] = values
        for texts in batches:
            sums = []
            for found in HASHER.features(texts):
                found = np.unique(np.append(found[own[found] != 0], np.int32(0)))
                sums.append(own[found].sum(dtype=np.float64))
            yield pd.Series(sigmoid(np.array(sums, dtype=np.float64)))

    return docs.withColumn("score", score("text"))


def held_out(doc_id: str = "doc_id"):
    """Documents never used for training: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = chosen_labels(read_table(spark, data_dir, "labels").where(~held_out()))
    # The labels are at most LABELLED short rows, so the texts need not be shuffled to meet them.
    weights = train(docs.join(F.broadcast(labels), "doc_id"))
    return score_texts(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
