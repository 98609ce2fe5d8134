"""Outlier verdicts against a plain version, and over growing groups. Rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import quality_rules as q

COUNTED = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in q.COUNTS)


def rows(rng, n, source, lang="en", first=0, length=300):
    out = []
    for i in range(n):
        words = int(rng.normal(length, 20))
        out.append((first + i, lang, source, words, words * 5 + int(rng.normal(0, 20)), int(rng.integers(0, 4)), 0, int(rng.integers(0, 9))))
    return out


def test_estimates_equal_plain_concentration_steps(spark):
    rng = np.random.default_rng(4)
    names = ["p_length", "p_word"]
    x = np.concatenate([rng.normal([5, 2], [0.5, 0.3], (300, 2)), rng.normal([9, 0], 0.1, (60, 2))])
    points = spark.createDataFrame([("g", *map(float, r)) for r in x], "g string, p_length double, p_word double")
    got = q.mcd_estimates(points, ["g"], names).first()
    low = lambda v, s: np.sort(v)[max(0, int(np.ceil(s * len(v))) - 1)]
    floor = np.array([q.POINT[n][1] for n in names])
    center = np.array([low(x[:, i], 0.5) for i in (0, 1)])
    cov = np.diag([((low(x[:, i], 0.75) - low(x[:, i], 0.25)) / 1.349 + floor[i]) ** 2 for i in (0, 1)])
    size = None
    for _ in range(20):
        d = np.einsum("ij,jk,ik->i", x - center, np.linalg.inv(cov), x - center)
        near = x[d <= low(d, 0.5)]
        center, cov = near.mean(0), np.cov(near.T, bias=True) + np.diag(floor ** 2)
        now = np.sqrt(np.linalg.det(cov))
        if size is not None and now >= 0.99 * size:
            break
        size = now
    assert [got.c_p_length, got.c_p_word] == pytest.approx(center, abs=0.02)
    factor = np.array([[got.l_0_0, 0], [got.l_1_0, got.l_1_1]])
    assert factor @ factor.T == pytest.approx(cov, abs=0.02)


def test_no_group_size_changes_the_rule(spark):
    distances = []
    for n in (150, 199, 200, 201, 260):
        rng = np.random.default_rng(1)
        data = rows(rng, 800, "large") + rows(np.random.default_rng(2), n, "small", first=5000, length=900)
        data.append((9999, "en", "small", 900, 4500, 3000, 0, 0))
        judged = q.judge_quality(spark.createDataFrame(data, COUNTED))
        assert not judged.where("doc_id = 9999").first().kept
        assert judged.where("NOT kept").count() == 1
        distances.append(judged.where("source = 'small' AND kept").agg(F.avg("distance")).first()[0])
    steps = [abs(a - b) for a, b in zip(distances, distances[1:])]
    assert max(steps[1:3]) < 0.1 * distances[1]
