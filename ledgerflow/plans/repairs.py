"""Account descriptions whose accents were broken by wrong decoding, repaired."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerflow.plans.tables import store_ledger
from ledgerflow.session import job_dir
from ledgerflow.sources.tables import read_table, replace_and_read, stored

LOST = "�"
_FOREIGN = re.compile("[^\x00-\x7f]+")


def decode_again(text: str) -> str:
    """UTF-8 bytes that were read as Latin-1 become the characters they spell, once."""
    def fix(run: re.Match) -> str:
        try:
            return run[0].encode("latin-1").decode("utf-8")
        except UnicodeError:
            return run[0]

    return _FOREIGN.sub(fix, text)


@F.pandas_udf(StringType())
def _decoded(texts: pd.Series) -> pd.Series:
    return texts.map(decode_again, na_action="ignore")


def repair_descriptions(ledger: DataFrame) -> DataFrame:
    """``descricao, repaired, n_rows`` for every distinct description that is not null.

    A replacement character stands for one lost non-ASCII character. Such a
    text becomes the sound text that equals it everywhere else and has a
    non-ASCII character there: the most frequent, then the smallest. Without
    one it keeps its replacement characters.
    """
    texts = stored(ledger.where("descricao IS NOT NULL").groupBy("descricao").agg(F.count(F.lit(1)).alias("n_rows"))
                   .withColumn("decoded", _decoded("descricao")), "descriptions")
    # Texts can only fit if they are equal once all their non-ASCII characters are masked.
    mask = F.regexp_replace("decoded", "[^\\x00-\\x7F]", LOST).alias("mask")
    lost = F.col("decoded").contains(LOST)
    broken = texts.where(lost).select("decoded", mask).distinct().withColumn(
        "pattern", F.replace(F.regexp_replace("decoded", r"([\\%_])", r"\\$1"), F.lit(LOST), F.lit("_")))
    sound = texts.where(~lost).groupBy("decoded").agg(F.sum("n_rows").alias("n")).select(F.col("decoded").alias("fit"), "n", mask)
    found = broken.join(sound, "mask").where("fit LIKE pattern").groupBy("decoded").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "fit"))["fit"].alias("fit"))
    return texts.join(found, "decoded", "left").select("descricao", F.coalesce("fit", "decoded").alias("repaired"), "n_rows")


def repair_account_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the ledger's descriptions. Stores the ledger with them, and those that could not be repaired."""
    ledger, root = read_table(spark, data_dir, "ledger"), job_dir(spark, "repair_account_descriptions")
    repaired = replace_and_read(spark, f"{root}/descriptions", repair_descriptions(ledger))
    replace_and_read(spark, f"{root}/not_repaired", repaired.where(F.col("repaired").contains(LOST)))
    whole = ledger.join(repaired.select("descricao", "repaired"), "descricao", "left") \
        .withColumn("descricao", F.col("repaired")).select(*ledger.columns)
    store_ledger(spark, whole, f"{root}/ledger")
    return repaired
