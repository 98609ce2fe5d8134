"""Quality rules: text statistics and robust outliers per language and source.

Every document gets exact counts over its whole text. A document fails the
base rules when it is too short or mostly repeats itself. The others are
judged as points: their transformed statistics are compared with a
minimum-covariance-determinant (MCD) estimate of their own language and
source, and a document far outside it (by Mahalanobis distance) is dropped.

The estimate is found by concentration steps: start from the coordinate-wise
median and spread, keep the half of the points that lies closest, take its
mean and covariance, and repeat while the determinant shrinks. Each step is
one aggregation over the stored statistics (a few numbers per document), so
a source holding a third of all rows costs no more than its share.

Everything is DataFrame expressions. A group's estimate is mixed with that of
its language, and this with that of all documents. The share of the narrower
one grows with the number of its documents, so no group size changes the rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table, stored

SPACE = "[ \\t\\n\\x0B\\f\\r]"
SYMBOL = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Transformed statistics and the smallest spread each is given: differences
# below it are never held against a document, even where nearly all others
# share one value.
POINT = {
    "p_length": ("ln(n_words + 1)", 0.5),
    "p_word": ("ln(word_chars / greatest(n_words, 1) + 1)", 0.1),
    "p_symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.04),
    "p_lines": ("sqrt(n_dup_lines / greatest(n_words, 1))", 0.05),
    "p_repeats": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.15),
}

# Largest squared distance of a kept document, and how many documents a wider
# estimate counts for when a narrower one is mixed with it.
CUTOFF = 40.0
WIDER = 200


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of ``COUNTS`` added; null texts count as empty.

    Columns of the same names are replaced.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines
    holding a word that equal an earlier line, and ``n_repeat_words`` the
    words inside three-word windows found twice or more in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in COUNTS]
    rows = docs.select(
        *kept, F.array_remove(F.split(body, SPACE + "+"), "").alias("_words"),
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(SPACE.replace("[", "[^"))).alias("_lines"))
    windows = F.when(F.size("_words") > 2, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    rows = rows.select(
        *kept, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(windows, F.array().cast("array<bigint>")).alias("_windows"))
    # Only texts that repeat a window pay for finding its places.
    places = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.arrays_zip(F.col("_windows").alias("h"), F.sequence(F.lit(0), F.size("_windows") - 1).alias("i"))))
    rows = rows.select(*kept, *COUNTS[:4], places.alias("_places"))
    repeated = F.filter("_places", lambda x, i: (F.get("_places", i + 1)["h"] == x["h"])
                        | ((i > 0) & (F.get("_places", i - 1)["h"] == x["h"])))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return rows.select(*kept, *COUNTS[:4],
                       F.when(F.col("_places").isNull(), 0).otherwise(F.size(covered)).cast("long")
                       .alias("n_repeat_words"))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance to ``c_<name>`` under the factor ``l_<i>_<j>``
    (forward substitution, written out as one expression)."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = reduce(lambda x, j: x - F.col(f"l_{i}_{j}") * solved[j], range(i), F.col(name) - F.col(f"c_{name}"))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(lambda x, y: x + y, [z * z for z in solved])


def _factor(moments: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Cholesky factor of each group's covariance from its sums, one column at a time."""
    out = moments
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            cov = F.col(f"m_{i}_{j}") - F.col(f"c_{a}") * F.col(f"c_{b}")
            if i == j:
                cov = F.greatest(cov, F.lit(0.0)) + POINT[a][1] ** 2
            for k in range(j):
                cov = cov - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(cov, F.lit(1e-12))) if i == j
                                 else cov / F.col(f"l_{j}_{j}"))
    size = reduce(lambda x, y: x * y, [F.col(f"l_{i}_{i}") for i in range(len(names))])
    return out.select(*keys, *[f"c_{n}" for n in names],
                      *[f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)], size.alias("size"))


def _small(df: DataFrame) -> DataFrame:
    """A row for each group, stored in one file, whose true size the planner sees."""
    return stored(df.repartition(1), "estimates")


def mcd_estimates(points: DataFrame, keys: list[str], names: list[str], share: float = 0.5,
                  steps: int = 20) -> DataFrame:
    """MCD location (``c_<name>``) and covariance factor (``l_<i>_<j>``) per group of ``keys``.

    Stops when no group's determinant shrinks by a hundredth any more, at the
    latest after ``steps`` concentration steps.
    """
    mid = points.groupBy(*keys).agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names])
    # Estimates are stored as they are made: of a known small size they are broadcast, and points stay where they are.
    fit = _small(mid.select(*keys, *[F.col(n)[1].alias(f"c_{n}") for n in names],
                     *[((F.col(a)[2] - F.col(a)[0]) / 1.349 + POINT[a][1] if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
                       for i, a in enumerate(names) for j in range(i + 1)], F.lit(None).cast("double").alias("size")))
    for _ in range(steps):
        placed = points.join(fit.drop("size"), keys).select(*keys, *names, _distance(names).alias("d"))
        near = _small(placed.groupBy(*keys).agg(F.percentile_approx("d", share, 1000).alias("limit")))
        moments = placed.join(near, keys).where("d <= limit").groupBy(*keys).agg(
            *[F.avg(n).alias(f"c_{n}") for n in names],
            *[F.avg(F.col(a) * F.col(b)).alias(f"m_{i}_{j}")
              for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])])
        after = _small(_factor(moments, keys, names))
        moved = after.join(fit.select(*keys, F.col("size").alias("before")), keys) \
            .where("before IS NULL OR size < 0.99 * before").limit(1).count()
        fit = after
        if not moved:
            break
    return fit


def _mixed(groups: DataFrame, fit: DataFrame, wider: int) -> DataFrame:
    """``groups`` (``source, lang, every`` name the estimates of ``fit``) with one estimate each."""
    numbers = [c for c in fit.columns if c not in ("_group", "size", "n")]
    out = groups
    for name in ("source", "lang", "every"):
        out = out.join(fit.select(F.col("_group").alias(name), F.struct("n", *numbers).alias(f"of_{name}")), name)

    def mix(number: str) -> Column:
        value = F.col(f"of_every.{number}")
        for name in ("lang", "source"):
            own = F.col(f"of_{name}.n") / (F.col(f"of_{name}.n") + wider)
            value = own * F.col(f"of_{name}.{number}") + (1 - own) * value
        return value

    return out.select("_lang", "_source", *[mix(c).alias(c) for c in numbers])


def judge_quality(counted: DataFrame, cutoff: float = CUTOFF, wider: int = WIDER) -> DataFrame:
    """Rows of ``text_counts`` with ``base_failed``, ``distance`` and ``kept`` added.

    Needs the columns ``lang`` and ``source``; null ones form groups of their
    own. ``cutoff`` bounds the squared distance. Documents that fail the base
    rules take no part in the estimates and have no distance. The rows are
    stored first, so leave out columns that are not needed afterwards.
    """
    names, keys = list(POINT), ["_lang", "_source"]
    rows = counted.drop("base_failed", "distance", "kept").withColumns(
        {"base_failed": F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"),
         "_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))})
    rows = stored(rows, "counts").withColumns({name: F.expr(rule) for name, (rule, _) in POINT.items()})
    good = rows.where("NOT base_failed").select(*keys, *names)

    of = {"source": F.concat_ws("\x1f", F.lit("source"), *keys), "lang": F.concat_ws("\x1f", F.lit("lang"), "_lang"),
          "every": F.lit("all")}
    points = stored(good.select(F.explode(F.array(*of.values())).alias("_group"), *names), "points")
    sizes = points.groupBy("_group").agg(F.count(F.lit(1)).alias("n"))
    fit = _small(mcd_estimates(points, ["_group"], names).join(sizes, "_group"))
    groups = good.select(*keys).distinct().select(*keys, *[name.alias(level) for level, name in of.items()])
    estimates = _small(_mixed(groups, fit, wider))

    distance = F.when(~F.col("base_failed"), _distance(names))
    judged = rows.join(estimates, keys, "left").withColumn("distance", distance)
    columns = [c for c in rows.columns if c not in keys + names]
    return judged.select(*columns, "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
                         .alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    rows = docs.select(F.struct("*").alias("_row"), "text", "lang", "source")
    return judge_quality(text_counts(rows).drop("text")).where("kept").select("_row.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(text_counts(docs).drop("text")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "distance")
