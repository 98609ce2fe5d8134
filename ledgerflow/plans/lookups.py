"""A stored copy of the ledger for questions about few insurers, dates or descriptions.

* Rows are laid out along a Z-order curve over insurer and date, so each file
  covers a small block of both. A zone map keeps every file's least and
  greatest values, and a lookup opens only files that can hold its rows.
* Descriptions repeat on many rows. They are kept once in a dictionary, and a
  row has only its description's number, so a text pattern is tested once for
  each distinct text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.claims import CLAIMS_PATTERN, matches_claims
from ledgerflow.operators.ledger import DATE, KEY, sum_by_key
from ledgerflow.session import job_dir, run_id
from ledgerflow.sources.tables import read_table, stored

ZONES = [KEY, DATE]


def z_order(df: DataFrame, columns: list[str], bits: int = 8) -> Column:
    """Position of a row on a Z-order curve over ``columns`` (numbers or dates).

    A value's step is the share of rows below it, in ``2 ** bits`` parts, so
    columns with few and with many values count alike. The bits of the steps
    are interleaved. Nulls share the first step.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    number = {c: (F.unix_date(c) if dict(df.dtypes)[c] == "date" else F.col(c)).cast("double") for c in columns}
    cuts = df.select(*[F.percentile_approx(number[c], shares).alias(c) for c in columns]).first()
    halves = F.lit([1 << b for b in reversed(range(bits))])

    def step_bits(i: int, c: str) -> Column:
        """The bits of the number of cuts below the value, found by halving, at their places on the curve."""
        below = F.lit(cuts[c] or [0.0] * len(shares))
        return F.aggregate(
            halves, F.lit(0), lambda step, half: step + F.when(F.get(below, step + half - 1) < number[c], half).otherwise(0),
            lambda step: reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(step, b).bitwiseAND(F.lit(1)), b * len(columns) + i)
                                                   for b in range(bits)]))

    position = [F.when(F.col(c).isNull(), 0).otherwise(step_bits(i, c)) for i, c in enumerate(columns)]
    return reduce(Column.bitwiseOR, position)


def place_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` plus ``_place``, their ``z_order`` position over ``columns``.

    A value's bits are worked out once, not again for each row that has it.
    """
    position, out = z_order(rows, columns), rows
    for c in columns:
        # A null sets no bits, so with nulls in the other columns these are the bits of this one alone.
        others = {o: F.lit(None).cast(rows.schema[o].dataType) for o in columns if o != c}
        number = F.unix_date(c) if dict(rows.dtypes)[c] == "date" else F.col(c)
        bits = stored(rows.select(c).where(F.col(c).isNotNull()).distinct().withColumns(others)
                      .select(number.alias("_value"), position.alias(f"_of_{c}")), "places")
        out = out.join(bits, number == F.col("_value"), "left").drop("_value")
    parts = [f"_of_{c}" for c in columns]
    return out.withColumn("_place", reduce(Column.bitwiseOR, [F.coalesce(p, F.lit(0)) for p in parts])).drop(*parts)


class LookupLedger:
    """The stored rows, their zone map and the dictionary of descriptions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def write(cls, ledger: DataFrame, root: str, files: int | None = None) -> LookupLedger:
        """Store ``ledger`` below the new folder ``root``, in about ``files`` files if given."""
        spark = ledger.sparkSession
        counted = stored(ledger.groupBy("descricao").agg(F.count(F.lit(1)).alias("n_rows")), "descriptions")
        counted.withColumn("description", F.monotonically_increasing_id()).write.parquet(f"{root}/descriptions")
        texts = spark.read.parquet(f"{root}/descriptions").select(F.col("descricao").alias("_text"), "description")
        # A text on many rows makes a large join partition, which adaptive execution splits.
        rows = place_rows(ledger, ZONES).join(texts, F.col("descricao").eqNullSafe(F.col("_text"))).drop("descricao", "_text")
        order = ["_place", *ZONES, "cd_conta_contabil"]
        dealt = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
        dealt.drop("_place").sortWithinPartitions(*ZONES).write.parquet(f"{root}/rows")
        written = spark.read.parquet(f"{root}/rows")
        written.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            *[f(c).alias(f"{name}_{c}") for c in ZONES for name, f in (("min", F.min), ("max", F.max))],
            F.count(F.lit(1)).alias("n_rows")).coalesce(1).write.parquet(f"{root}/zones")
        return cls(spark, root)

    def descriptions(self) -> DataFrame:
        """``descricao, n_rows, description``: every distinct text and its number."""
        return self.spark.read.parquet(f"{self.root}/descriptions")

    def files(self, **ranges: tuple) -> list[str]:
        """Files that may hold rows whose columns lie in the given ranges (both ends included)."""
        zones = self.spark.read.parquet(f"{self.root}/zones")
        for column, (low, high) in ranges.items():
            zones = zones.where((F.col(f"min_{column}") <= F.lit(high)) & (F.col(f"max_{column}") >= F.lit(low)))
        return [r.file for r in zones.select("file").collect()]

    def rows(self, **ranges: tuple) -> DataFrame:
        """The rows in the given ranges, with their description's number."""
        rows = self.spark.read.parquet(f"{self.root}/rows")
        if ranges:
            files = self.files(**ranges)
            rows = self.spark.read.schema(rows.schema).parquet(*files) if files else rows.limit(0)
        for column, (low, high) in ranges.items():
            rows = rows.where(F.col(column).between(F.lit(low), F.lit(high)))
        return rows

    def claims(self, pattern: str = CLAIMS_PATTERN, **ranges: tuple) -> DataFrame:
        """Rows whose description matches ``pattern``, found through the dictionary."""
        matching = self.descriptions().where(matches_claims("descricao", pattern)).select("description")
        return self.rows(**ranges).join(matching, "description", "left_semi")


def stored_claims_by_insurer_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims totals per insurer and reporting date, from the stored copy."""
    ledger = LookupLedger.write(read_table(spark, data_dir, "ledger"), job_dir(spark, "lookup_ledger", run_id()))
    rows = ledger.claims().where(F.col(KEY).isNotNull() & F.col(DATE).isNotNull())
    return sum_by_key(rows, [KEY, DATE], "total_despesas", count_alias="n_rows")


STORED_CLAIMS_BY_INSURER_QUARTER_SQL = """
SELECT registro_ans, data_referencia, CAST(sum(saldo_final) AS DECIMAL(28,2)) AS total_despesas, count(*) AS n_rows
FROM ledger
WHERE lower(descricao) LIKE lower('%EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS%MEDICO HOSPITALAR%')
  AND registro_ans IS NOT NULL AND data_referencia IS NOT NULL
GROUP BY ALL
"""


def largest_insurer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and balance of every account and date of the insurer with the most
    ledger rows (the smallest number of several), looked up in the stored copy."""
    source = read_table(spark, data_dir, "ledger")
    ledger = LookupLedger.write(source, job_dir(spark, "lookup_ledger", run_id()))
    most = source.where(F.col(KEY).isNotNull()).groupBy(KEY).count().orderBy(F.desc("count"), KEY).first()
    rows = ledger.rows(**{KEY: (most[KEY], most[KEY])} if most else {})
    return sum_by_key(rows, [KEY, DATE, "cd_conta_contabil"], "saldo_final", count_alias="n_rows")


LARGEST_INSURER_HISTORY_SQL = """
SELECT registro_ans, data_referencia, cd_conta_contabil, CAST(sum(saldo_final) AS DECIMAL(28,2)) AS saldo_final,
       count(*) AS n_rows
FROM ledger
WHERE registro_ans = (SELECT registro_ans FROM ledger WHERE registro_ans IS NOT NULL
                      GROUP BY registro_ans ORDER BY count(*) DESC, registro_ans LIMIT 1)
GROUP BY ALL
"""
