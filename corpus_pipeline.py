"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept and is written to the shared store,
so a stopped run loses one stage at most. The first four return the columns
of ``documents``:

1. documents that fail the quality rules go,
2. of equal texts one stays,
3. of near-duplicate texts one stays,
4. secrets inside texts are masked,
5. the texts are tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import exact_dedup, packing, quality_rules, secrets, simhash
from ledgerflow.sources.tables import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.remove_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_texts(docs)


STAGES = [("quality rules", quality), ("exact dedup", exact_copies), ("near dedup", near_copies),
          ("secret scan", secret_scan), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
