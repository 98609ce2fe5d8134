"""The learner against a plain loop over single weights. All texts are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerflow.llm import toxicity as t


def plain_ftrl(examples, epochs) -> dict[int, float]:
    z, n = {}, {}

    def weight(i):
        free = abs(z.get(i, 0.0)) - (t.L1 if i else 0.0)
        return -math.copysign(free, z[i]) / ((t.BETA + math.sqrt(n[i])) / t.ALPHA + t.L2) if i in z and free > 0 else 0.0

    for _ in range(epochs):
        for features, label in examples:
            w = {i: weight(i) for i in features}
            slope = 1 / (1 + math.exp(-sum(w.values()))) - label
            for i in features:
                before = n.get(i, 0.0)
                n[i] = before + slope * slope
                z[i] = z.get(i, 0.0) + slope - (math.sqrt(n[i]) - math.sqrt(before)) / t.ALPHA * w[i]
    return {i: weight(i) for i in z if weight(i)}


def made_up_examples(count: int):
    rng = random.Random(8)
    for _ in range(count):
        bad = rng.random() < 0.3
        yield sorted({0, *rng.sample(range(10, 200), 12), *([5, 7] if bad else [])}), int(bad)


def test_weights_equal_those_of_a_plain_loop():
    examples = list(made_up_examples(600))
    at, values = t.fit_weights([(np.array(f, np.int32), y) for f, y in examples], epochs=2)
    want = plain_ftrl(examples, 2)
    assert dict(zip(at.tolist(), values)) == pytest.approx(want) and {5, 7} <= set(want) and len(want) < 150


def test_training_in_spark_scores_unseen_texts(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(rng.sample(words, 30) + ["awfulword"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(900)]
    weights = t.train(spark.createDataFrame(rows[:600], "doc_id long, text string, label int").repartition(5))
    assert weights == t.train(spark.createDataFrame(rows[:600], "doc_id long, text string, label int"))
    scored = t.score_texts(spark.createDataFrame(rows[600:], "doc_id long, text string, score int"), weights).collect()
    assert all((r.score >= t.THRESHOLD) == (r.doc_id % 4 == 0) for r in scored)
