"""Checks and ratios over the current ledger: parents against their children,
opening against earlier closing balances, and claims against premiums.

Each starts from totals per account, so later joins see one row per date,
insurer and account however many ledger rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.audit import ACCOUNT_KEY, current_rows
from ledgerflow.operators.ledger import AMOUNT, DATE, KEY

ACCOUNT = "cd_conta_contabil"
# Top accounts of the chart: claims and premiums.
CLAIMS_ACCOUNT, PREMIUM_ACCOUNT = "41", "31"


def _total(amount: str | Column) -> Column:
    return F.sum(amount).cast("decimal(28,2)")


def keyed_rows(ledger: DataFrame) -> DataFrame:
    """Current ledger rows whose date, insurer and account are all known."""
    return current_rows(ledger.where(" AND ".join(f"{k} IS NOT NULL" for k in ACCOUNT_KEY)))


def account_rollup_check(ledger: DataFrame) -> DataFrame:
    """Each parent account's closing balance against the sum of its direct children.

    An account's parent is the longest proper prefix of its code that the
    insurer also reports on that date. Codes are short, so every account is
    listed under its few prefixes instead of being compared with other accounts.
    The matches are then brought together by date and insurer, at most one
    chart of accounts each, however many ledger rows there are.
    """
    totals = keyed_rows(ledger).groupBy(*ACCOUNT_KEY).agg(_total(AMOUNT).alias("total"))
    listed = totals.select(
        DATE, KEY, F.col(ACCOUNT).alias("child"), "total",
        F.explode(F.transform(F.sequence(F.lit(0), F.length(ACCOUNT)), lambda n: F.left(F.col(ACCOUNT), n))).alias(ACCOUNT))
    # Under a code that is reported, its own account comes first, before all longer codes.
    in_order = Window.partitionBy(*ACCOUNT_KEY).orderBy("child")
    prefixes = listed.withColumns({
        "first": F.first("child").over(in_order), "own_total": F.first("total").over(in_order)}) \
        .where((F.col("first") == F.col(ACCOUNT)) & (F.col("child") != F.col(ACCOUNT))).repartition(DATE, KEY)
    length = F.length(ACCOUNT)
    parents = prefixes.groupBy(DATE, KEY, "child", "total").agg(
        F.max(length).alias("length"), F.max_by("own_total", length).alias("own_total"))
    return parents.groupBy(DATE, KEY, F.left("child", F.col("length")).alias(ACCOUNT), "own_total").agg(
        F.count(F.lit(1)).alias("n_children"), _total("total").alias("children_total")) \
        .withColumn("difference", F.col("own_total") - F.col("children_total"))


def opening_balance_check(ledger: DataFrame) -> DataFrame:
    """Each account's opening balance against its closing balance three months earlier.

    The amounts of an insurer's account are brought together once. They are
    summed there by date, and the earlier total is looked up among those dates.
    """
    amounts = keyed_rows(ledger).select(*ACCOUNT_KEY, "saldo_inicial", AMOUNT).repartition(KEY, ACCOUNT)
    totals = amounts.groupBy(*ACCOUNT_KEY).agg(
        _total("saldo_inicial").alias("opening"), _total(AMOUNT).alias("closing"))
    earlier = f"""OVER (PARTITION BY {KEY}, {ACCOUNT} ORDER BY {DATE}
                        RANGE BETWEEN INTERVAL 3 MONTHS PRECEDING AND INTERVAL 3 MONTHS PRECEDING)"""
    return totals.withColumns({
        "reported": F.expr(f"count(*) {earlier}"), "previous_closing": F.expr(f"max(closing) {earlier}")}) \
        .where("reported > 0").select(
            KEY, ACCOUNT, DATE, "opening", "previous_closing",
            (F.col("opening") - F.col("previous_closing")).alias("difference"))


def loss_ratio_by_insurer_quarter(ledger: DataFrame, claims: str = CLAIMS_ACCOUNT,
                                  premiums: str = PREMIUM_ACCOUNT) -> DataFrame:
    """Claims as a share of premiums per insurer and date; null without positive premiums.

    Only the two accounts themselves count, since they already hold their children.
    """
    rows = keyed_rows(ledger.where(F.col(ACCOUNT).isin(claims, premiums)))
    sums = rows.groupBy(KEY, DATE).agg(
        _total(F.when(F.col(ACCOUNT) == claims, F.col(AMOUNT))).alias("claims"),
        _total(F.when(F.col(ACCOUNT) == premiums, F.col(AMOUNT))).alias("premiums"))
    return sums.withColumn("loss_ratio", F.when(
        F.col("premiums") > 0, F.col("claims").cast("double") / F.col("premiums").cast("double")))
