"""Monitoring estimates and models over the ledger: approximate counts and
quantiles, heavy insurers, account-code prediction, forecasts and outliers.

All of it is aggregation and joins; sketches (HyperLogLog++, the
Greenwald-Khanna quantile summary) merge map-side, so no group is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.claims import CLAIMS_PATTERN
from ledgerflow.functions.text import collapse_space
from ledgerflow.operators.ledger import (
    DATE, KEY, claims_by_insurer_quarter, latest_date_value,
)
from ledgerflow.sources.tables import materialize


def approx_distinct_insurers(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct insurers per reporting date (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    return (ledger.where(F.col(DATE).isNotNull())
            .groupBy(DATE).agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("n_insurers_est")))


def approx_claims_quantiles(ledger: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000,
                            pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Approximate quantiles of per-insurer claims totals for each date of
    the latest year; rank error at most ``n / accuracy``."""
    totals = claims_by_insurer_quarter(ledger, pattern).where(F.col("total_despesas").isNotNull())
    d = latest_date_value(ledger)
    start = F.make_date(F.year(d), F.lit(1), F.lit(1))
    in_year = totals.where((F.col(DATE) >= start) & (F.col(DATE) < F.add_months(start, 12)))
    q = F.percentile_approx(F.col("total_despesas").cast("double"), list(quantiles), accuracy)
    out = in_year.groupBy(DATE).agg(F.count(F.lit(1)).alias("n_totals"), q.alias("q"))
    names = [f"q{int(round(x * 100))}" for x in quantiles]
    return out.select(DATE, "n_totals", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def heavy_insurers(ledger: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Insurers holding at least ``threshold`` of all ledger rows, with their share.

    Row counts per insurer are combined map-side, so even the heaviest
    insurer costs one partial count per task; the total is a scalar
    subquery over the same (reused) aggregation.
    """
    counts = ledger.groupBy(KEY).agg(F.count(F.lit(1)).alias("c"))
    total = counts.select(F.sum("c")).scalar()
    share = F.col("c") / total
    return (counts.where(F.col(KEY).isNotNull() & (share >= threshold))
            .select(KEY, share.cast("double").alias("share_est")))


def account_code_model(ledger: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lookup model from descriptions to account codes.

    Three levels, most specific first: the exact description's most frequent
    code; the most frequent code of descriptions equal after case and space
    folding (``key`` column); and, from the returned pair counts, the
    overall most frequent code. Ties go to the greatest code.
    """
    train = ledger.where(F.col("cd_conta_contabil").isNotNull() & F.col("descricao").isNotNull())
    pair = train.groupBy("descricao", "cd_conta_contabil").agg(F.count(F.lit(1)).alias("n"))
    exact = pair.groupBy("descricao").agg(F.max(F.struct("n", "cd_conta_contabil")).alias("b")) \
        .select("descricao", F.col("b.cd_conta_contabil").alias("code"))
    folded = (pair.withColumn("key", F.lower(collapse_space("descricao")))
              .groupBy("key", "cd_conta_contabil").agg(F.sum("n").alias("n"))
              .groupBy("key").agg(F.max(F.struct("n", "cd_conta_contabil")).alias("b"))
              .select("key", F.col("b.cd_conta_contabil").alias("code")))
    return exact, folded, pair


def predict_account_codes(ledger: DataFrame) -> DataFrame:
    """Predicted code for every description that occurs without a code."""
    exact, folded, pair = account_code_model(ledger)
    overall = (pair.groupBy("cd_conta_contabil").agg(F.sum("n").alias("n"))
               .select(F.max(F.struct("n", "cd_conta_contabil")).alias("b")).select("b.cd_conta_contabil")
               .scalar())
    missing = (ledger.where(F.col("cd_conta_contabil").isNull() & F.col("descricao").isNotNull())
               .select("descricao").distinct()
               .withColumn("key", F.lower(collapse_space("descricao"))))
    joined = (missing.join(exact.withColumnRenamed("code", "exact_code"), "descricao", "left")
              .join(folded.withColumnRenamed("code", "folded_code"), "key", "left"))
    return joined.select("descricao", F.coalesce("exact_code", "folded_code", overall).alias("predicted_code"))


def best_window(totals: DataFrame, windows: tuple[int, ...], backtest: int = 4) -> int:
    """How many earlier totals of an insurer best predict its next one by their median.

    Every total of the last ``backtest`` reporting dates is compared with the
    median of up to that many totals before it; the window with the smallest
    median error wins. ``totals`` has ``registro_ans, data_referencia, _y``.
    """
    in_time = Window.partitionBy(KEY).orderBy(DATE)
    start = F.add_months(totals.select(F.max(DATE)).scalar(), -3 * backtest)
    errors = totals.select(DATE, *[
        F.abs(F.col("_y") - F.percentile_approx("_y", 0.5).over(in_time.rowsBetween(-n, -1))).alias(f"e{n}") for n in windows])
    medians = errors.where(F.col(DATE) > start).agg(*[F.percentile_approx(f"e{n}", 0.5).alias(f"e{n}") for n in windows]).first()
    known = {n: medians[f"e{n}"] for n in windows if medians[f"e{n}"] is not None}
    return min(known, key=known.get) if known else windows[-1]


def forecast_next_quarter(ledger: DataFrame, windows: tuple[int, ...] = (4, 8, 12, 24),
                          pattern: str = CLAIMS_PATTERN) -> DataFrame:
    """Each insurer's claims total for the quarter after the latest date: the
    median of its last totals.

    How many of them is decided by how well each of ``windows`` would have
    predicted the latest known quarters. Totals vary by orders of magnitude
    from quarter to quarter, so a median predicts them better than a trend
    line, and it stays within what the insurer has reported. Insurers that
    stopped reporting long ago get a forecast too.
    """
    totals = claims_by_insurer_quarter(ledger, pattern).where(F.col("total_despesas").isNotNull()) \
        .select(KEY, DATE, F.col("total_despesas").cast("double").alias("_y"))
    totals = materialize(totals)
    window = best_window(totals, windows)
    recent = totals.withColumn("_i", F.row_number().over(Window.partitionBy(KEY).orderBy(F.desc(DATE)))) \
        .where(F.col("_i") <= window)
    target = F.add_months(latest_date_value(ledger), 3)
    return recent.groupBy(KEY).agg(
        F.median("_y").alias("forecast"), F.max_by("_y", DATE).alias("last_total"), F.count(F.lit(1)).alias("n_quarters")) \
        .select(KEY, target.alias("data_referencia"), "forecast", "last_total", "n_quarters",
                F.lit(f"median of up to {window} totals").alias("method"))


def balance_outliers(ledger: DataFrame, threshold: float = 4.0, pattern: str = CLAIMS_PATTERN,
                     accuracy: int = 10000) -> DataFrame:
    """Insurer-quarter claims totals far from the insurer's own history.

    Totals spread over orders of magnitude, so they are compared on a
    logarithmic scale that also takes negative values: ``x`` is the inverse
    hyperbolic sine of the total over the insurer's typical size. The robust
    z-score is 0.6745 * (x - median) / MAD, with the median absolute
    deviation at least 0.1 (about a tenth of the total), so a jump after
    equal totals stands out too. Totals with |z| above ``threshold`` are flagged.
    """
    totals = claims_by_insurer_quarter(ledger, pattern).where(F.col("total_despesas").isNotNull())
    size = totals.groupBy(KEY).agg(F.greatest(F.percentile_approx(F.abs(F.col("total_despesas").cast("double")), 0.5, accuracy),
                                              F.lit(1.0)).alias("_size"))
    placed = totals.join(size, KEY).withColumn("x", F.asinh(F.col("total_despesas").cast("double") / F.col("_size")))
    med = placed.groupBy(KEY).agg(F.percentile_approx("x", 0.5, accuracy).alias("median"))
    dev = placed.join(med, KEY).withColumn("absdev", F.abs(F.col("x") - F.col("median")))
    mad = dev.groupBy(KEY).agg(F.greatest(F.percentile_approx("absdev", 0.5, accuracy), F.lit(0.1)).alias("mad"))
    scored = dev.join(mad, KEY).withColumn("z", F.lit(0.6745) * (F.col("x") - F.col("median")) / F.col("mad"))
    return scored.select(KEY, DATE, "total_despesas", "x", "median", "mad", "z", (F.abs("z") > threshold).alias("is_outlier"))
