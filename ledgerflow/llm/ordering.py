"""Positions in a sorted table, found without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import stored


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``group`` by ``order``, and the group's ``total``.

    ``group`` must not be null. Rows are dealt by ranges, so a large group is
    spread over many tasks; each task's counts, a few per task, place its
    rows after those of earlier tasks. Rows equal in ``order`` follow each
    other in any order. Columns named ``place`` and ``total`` are replaced.
    """
    rows = rows.drop("place", "total")
    dealt = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ranges")
    counts = dealt.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(group, "_part", F.sum("_n").over(whole).alias("total"),
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return dealt.join(shifts, [group, "_part"]).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "total")
