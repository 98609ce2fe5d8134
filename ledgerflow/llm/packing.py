"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised, closed by an end id and cut only where they are
longer than a sequence. The pieces are packed by a grouping genetic
algorithm: an individual is a set of sequences; crossover injects the well
filled sequences of one parent into the other, removes those that now hold a
document twice, and puts the displaced documents back by best fit.

Pieces are dealt into problems of bounded size. Each problem is evolved by
several islands at once, Spark tasks with their own populations. Between
epochs every island receives the best individual of its neighbour, and the
best of all islands is the result. A problem wastes at most part of a
sequence more than one huge problem would.
"""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table, stored

SEQUENCE = 2048
PROBLEM = 8192  # pieces in one packing problem
ISLANDS = 2
EPOCHS = 2
END_ID = 0
RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}  # the vocabulary's ids beside its ranks

PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id string, piece int, start long, length long, ids binary"


@lru_cache(maxsize=2)
def encoder(ranks: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids; loaded once per worker process.

    ``ranks`` is a byte-level BPE vocabulary in tiktoken's format. The string of
    a special token inside a text gives that token's id.
    """
    import base64

    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=table, special_tokens=SPECIAL)
    return partial(encoding.encode, allowed_special="all")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def tokenise(docs: DataFrame, ranks: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Pieces ``doc_id, piece, start, length, ids`` of every row of ``docs`` (``doc_id, text``).

    A text's ids are followed by one end id; null and empty texts are that id
    alone. Only documents longer than ``capacity`` are cut; their first piece
    takes what full pieces leave. ``ids`` are little-endian unsigned 32-bit.
    """
    ranks, columns = ranks or default_ranks(), ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), END_ID], dtype="<u4")
                ends = [*range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                if (held := held + len(ids)) > 1 << 22:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    # Ids travel as text: a column of numbers with nulls would lose digits in pandas.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES) \
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def best_fit(bins: list[list[int]], items: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put ``items`` in the given order into the fullest bins with room, opening new ones as needed."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has room r
    for b, held in enumerate(bins):
        left = capacity - sum(map(lengths.__getitem__, held))
        room[left].append(b)
        open_rooms |= 1 << left
    for item in items:
        n = lengths[item]
        if fitting := open_rooms >> n:
            left = n + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        room[left - n].append(b)
        open_rooms |= 1 << left - n
    return bins


def fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> tuple[int, float]:
    """Smaller is better: the number of bins, then how evenly they are filled."""
    return len(bins), -sum((sum(map(lengths.__getitem__, b)) / capacity) ** 2 for b in bins)


def crossover(taker: list[list[int]], giver: list[list[int]], lengths: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """A child of ``taker`` with some of the best filled bins of ``giver``."""
    filled = [b for b in giver if sum(map(lengths.__getitem__, b)) >= capacity - 1]
    injected = [b for b in filled if rng.random() < 0.5]
    inside = {item for b in injected for item in b}
    kept = [b for b in taker if inside.isdisjoint(b)]
    # The worst filled bins give way too, so that best fit gets documents to work with.
    kept.sort(key=lambda b: -sum(map(lengths.__getitem__, b)))
    kept = kept[: len(kept) - len(kept) // 20 - 1]
    placed = inside.union(*kept)
    displaced = [i for b in taker for i in b if i not in placed]
    displaced.sort(key=lambda i: -lengths[i] * rng.uniform(0.9, 1.0))
    return best_fit([list(b) for b in injected + kept], displaced, lengths, capacity)


def evolve(lengths: list[int], elites: list[list[list[int]]], capacity: int, seed: int, size: int = 4,
           generations: int = 8) -> list[list[int]]:
    """The best packing one island finds, starting from ``elites`` and fresh individuals."""
    rng = random.Random(seed)
    def score(bins: list[list[int]]) -> tuple[int, float]:
        return fitness(bins, lengths, capacity)

    everyone = range(len(lengths))
    herd = [*elites]
    while len(herd) < size:
        spread = 0.0 if not herd else 0.3
        order = sorted(everyone, key=lambda i: -lengths[i] * rng.uniform(1 - spread, 1.0))
        herd.append(best_fit([], order, lengths, capacity))
    least = -(-sum(lengths) // capacity)
    for _ in range(generations):
        herd.sort(key=score)
        if len(herd[0]) <= least:
            break
        taker, giver = herd[0], herd[rng.randrange(1, len(herd))]
        herd[-2:] = [crossover(taker, giver, lengths, capacity, rng), crossover(giver, taker, lengths, capacity, rng)]
    return min(herd, key=score)


def _as_bins(numbers: np.ndarray) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(int(max(numbers, default=-1)) + 1)]
    for item, b in enumerate(numbers):
        bins[b].append(item)
    return bins


def pack(pieces: DataFrame, capacity: int = SEQUENCE, problem: int = PROBLEM, islands: int = ISLANDS,
         epochs: int = EPOCHS) -> DataFrame:
    """``pieces`` (any columns with ``length``, 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Columns of those names are replaced. Full pieces are sequences of their
    own. An empty table gives an empty result.
    """
    rows = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    open_rows = rows.where(F.col("length") < capacity)
    problems = -(-open_rows.count() // problem) or 1
    dealt = stored(
        open_rows.groupBy(F.pmod(F.xxhash64("_row"), F.lit(problems)).alias("problem"))
        .agg(F.sort_array(F.collect_list(F.struct("length", "_row")), asc=False).alias("items"))
        .select("problem", F.col("items._row").alias("rows"), F.col("items.length").cast("array<int>").alias("lengths")),
        "problems")

    def epoch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for number, island, age, lengths, *elites in batch.itertuples(index=False):
                lengths = [int(n) for n in lengths]
                best = evolve(lengths, [_as_bins(e) for e in elites if e is not None], capacity,
                              seed=int(number) * 1000 + int(island) * 10 + int(age))
                bins, offsets = np.zeros(len(lengths), dtype=np.int32), np.zeros(len(lengths), dtype=np.int32)
                for b, held in enumerate(best):
                    at = 0
                    for item in held:
                        bins[item], offsets[item] = b, at
                        at += lengths[item]
                count, evenness = fitness(best, lengths, capacity)
                found.append((number, island, count, evenness, bins, offsets))
            yield pd.DataFrame(found, columns=["problem", "island", "n_bins", "evenness", "bins", "offsets"])

    schema = "problem long, island int, n_bins int, evenness double, bins array<int>, offsets array<int>"
    places = dealt.select("problem", "lengths", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    none = F.lit(None).cast("array<int>")
    best = None
    for age in range(epochs):
        if best is None:
            state = places.withColumns({"own": none, "migrant": none})
        else:
            # The best individual of each island moves on to the next one.
            moved = best.select("problem", ((F.col("island") + 1) % islands).alias("island"),
                                F.col("bins").alias("migrant"))
            state = places.join(best.select("problem", "island", F.col("bins").alias("own")), ["problem", "island"]) \
                .join(moved, ["problem", "island"])
        state = state.select("problem", "island", F.lit(age).alias("age"), "lengths", "own", "migrant")
        best = stored(state.repartition(problems * islands, "problem", "island").mapInPandas(epoch, schema), "islands")
    winner = best.groupBy("problem").agg(F.min_by(F.struct("bins", "offsets"), F.struct("n_bins", "evenness", "island"))
                                         .alias("best"))
    placed = dealt.join(winner, "problem").select("problem", F.explode(
        F.arrays_zip(F.col("rows").alias("row"), F.col("best.bins").alias("bin"), F.col("best.offsets").alias("offset")))
        .alias("at")).select(F.col("at.row").alias("_row"), (F.shiftleft("problem", 32) + F.col("at.bin"))
                             .alias("sequence_id"), F.col("at.offset").cast("long").alias("offset"))
    full = rows.where(F.col("length") >= capacity).withColumns(
        {"sequence_id": -1 - F.col("_row"), "offset": F.lit(0).cast("long")})
    return rows.join(placed, "_row").select(*full.columns).unionByName(full).drop("_row")


def pack_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Where every piece of ``docs`` goes, with a checksum of its ids in place of the ids."""
    pieces = tokenise(docs, ranks)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"))
