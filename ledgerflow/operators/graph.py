"""Connected components of linked records.

Links are contracted to stars: in turn, every record's larger neighbours are
linked to its smallest one, and then its smaller neighbours. Each round is a
few joins and map-side combined minimums over a set of links that never
grows, and long chains shorten by a constant factor, so the number of rounds
follows the logarithm of the longest chain. The loop ends when a round
changes nothing; it has no other limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import stored


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))"),
                    F.expr("bit_xor(xxhash64(lo, hi))")).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every record of ``links`` (two columns, each row
    linking two records); the component is its smallest record.

    Nulls and links of a record to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                   .distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least"))
        larger = links.join(least.withColumnRenamed("hi", "lo"), "lo") \
            .select("hi", F.least("lo", "least").alias("lo")).distinct()
        root = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = larger.join(root, "hi").where("lo != root").select(F.col("lo").alias("hi"),
                                                                     F.col("root").alias("lo"))
        links = stored(smaller.unionByName(root.withColumnRenamed("root", "lo")).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)


def name_key(name):
    """Legal-name link key: outer whitespace stripped, inner runs collapsed, lower case."""
    from ledgerflow.functions.text import collapse_space

    return F.lower(collapse_space(name))


def insurer_name_groups(registry: DataFrame) -> DataFrame:
    """Registry rows grouped transitively by equal legal name or equal tax id.

    Null or empty values never link. Returns ``registro_ans, group_id,
    group_size`` with the group's smallest registration number as its id.
    """
    keys = registry.select(
        "registro_ans",
        F.explode(F.array(F.concat(F.lit("n:"), name_key(F.col("razao_social"))),
                          F.concat(F.lit("c:"), F.regexp_replace("cnpj", "[^0-9]", "")))).alias("key"),
    ).where(F.col("key").isNotNull() & ~F.col("key").isin("n:", "c:"))
    first = keys.groupBy("key").agg(F.min("registro_ans").alias("first"))
    groups = connected_components(keys.join(first, "key").select("registro_ans", "first"))
    labels = registry.select("registro_ans").join(
        groups.withColumnRenamed("id", "registro_ans"), "registro_ans", "left") \
        .select("registro_ans", F.coalesce("component", "registro_ans").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("registro_ans", "group_id", "group_size")
