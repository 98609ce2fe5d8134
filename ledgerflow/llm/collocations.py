"""Phrases whose words stand together more often than apart.

Texts are cut into shards of about half a million words, numbered within the
shard. Words of one language that are frequent enough get a global number,
and every shard learns those of its own words by a join, so no task needs the
whole dictionary. Phrases of two to four frequent words are then counted exactly,
first pairs, then longer phrases wherever each of their pairs may be frequent
(a bit map of fixed size says so; it errs only towards counting more):

* the word numbers of a phrase are packed into one wide number and permuted
  invertibly, which spreads phrases evenly and loses nothing;
* each shard keeps its counts in a counting quotient filter, sorted by the
  permuted number. Its leading bits, the quotient, are stored as marks in a
  bit vector, and only the remaining bits are stored for every phrase;
* the number space is cut into ranges, and one task for each range merges the
  sorted filters of all shards and keeps the frequent phrases.

A phrase that fills a third of the corpus is one counter per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.ordering import number_rows
from ledgerflow.llm.words import Numbers, byte_map, numbered
from ledgerflow.sources.tables import read_table, stored

# Pieces end at these bytes; the mark that replaces them cannot be in a word.
BREAKS, MARK = b".,;:!?\n\x0b\x0c\r", b"."
WORD_BYTES = byte_map(set(range(256)) - set(b" \t"), BREAKS, MARK[0])
SHARD_WORDS, RANGE_PHRASES = 1 << 19, 1 << 20
LONGEST = 4
PAIR_BITS = 26


def encode_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Rows ``lang, text`` as stored shards: ``tokens`` numbers the words of its
    texts in order, and ``langs, words, counts`` say what the numbers mean.

    The mark between pieces counts all words of its language."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        made, parts, numbers, size = 0, [], {}, 0

        def shard() -> pa.RecordBatch:
            shift, langs, words = {}, [], []
            for lang, known in numbers.items():
                shift[lang] = len(words)
                langs += [lang] * len(known)
                words += known
            tokens = np.concatenate([part + shift[lang] for lang, part in parts])
            counts = np.bincount(tokens, minlength=len(words))
            for lang, known in numbers.items():
                own, mark = slice(shift[lang], shift[lang] + len(known)), shift[lang] + known[MARK]
                counts[mark] = counts[own].sum() - counts[mark]
            cells = [pa.array([first + made]), pa.array([langs], pa.list_(pa.string())), pa.array([words], pa.list_(pa.binary())),
                     pa.array([counts], pa.list_(pa.int64())), pa.array([tokens.astype("<i4").tobytes()], pa.binary())]
            return pa.record_batch(cells, names=names)

        for batch in batches:
            for lang, text in zip(*batch.columns):
                lang = lang.as_py()
                body = ((text.as_py() or "").encode("utf-8", "surrogatepass") + MARK).translate(WORD_BYTES)
                parts.append((lang, numbered(body.replace(MARK, b" . "), numbers.setdefault(lang, Numbers()))))
                size += len(parts[-1][1])
                if size >= shard_words:
                    yield shard()
                    made, parts, numbers, size = made + 1, [], {}, 0
        if parts:
            yield shard()

    names = ["shard", "langs", "words", "counts", "tokens"]
    return stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        shards, "shard long, langs array<string>, words array<binary>, counts array<long>, tokens binary"), "word-shards")


def _mix(x: np.ndarray, turn: int) -> np.ndarray:
    x = (x + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def permute(high: np.ndarray, low: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Scatter numbers of two halves of ``2 * bits`` bits each over their whole
    space, one to one (a Feistel network), or with ``back`` undo it."""
    mask = np.uint64((1 << 2 * bits) - 1)
    for turn in range(4):
        if back:
            high, low = low ^ _mix(high, 3 - turn) & mask, high
        else:
            high, low = low, high ^ _mix(low, turn) & mask
    return high, low


def tally(high: np.ndarray, low: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """Distinct numbers in ascending order with their counts added up."""
    if not len(high):
        return high, low, counts
    # Both halves fit one machine word for up to 65,535 frequent words.
    order = np.argsort(high << np.uint64(2 * bits) | low) if bits <= 16 else np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])]))
    return high[first], low[first], np.add.reduceat(counts[order], first)


def _narrow(numbers: np.ndarray, bits: int) -> bytes:
    """``numbers`` in as few whole bytes each as ``bits`` need."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _widen(data: bytes, bits: int, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :-(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(n, -(-bits // 8))
    return out.view("<u8").ravel()


def pack_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, bits: int, lead: int) -> tuple:
    """Counting quotient filter of sorted numbers that share their first ``lead`` bits.

    The next bits, about as many as there are entries, are the quotient. The
    marks hold for each quotient a one per entry, then a zero. The rest of
    each number is kept in full, and counts only where they exceed one.
    """
    n, rest = len(high), 2 * bits - lead
    q = min(rest, n.bit_length())
    body = high & np.uint64((1 << rest) - 1)
    ends = np.searchsorted(body >> np.uint64(rest - q), np.arange(1 << q, dtype=np.uint64), "right")
    marks = np.ones(n + (1 << q), bool)
    marks[ends + np.arange(1 << q)] = False
    more = counts > 1
    return (n, np.packbits(marks).tobytes(), _narrow(body & np.uint64((1 << rest - q) - 1), rest - q),
            _narrow(low, 2 * bits), np.packbits(more).tobytes(), counts[more].astype("<i8").tobytes())


def unpack_filter(part: int, n: int, marks: bytes, remainders: bytes, lows: bytes, more: bytes, counts: bytes,
                  bits: int, lead: int) -> tuple[np.ndarray, ...]:
    """The numbers and counts of a filter of range ``part``."""
    rest = 2 * bits - lead
    q = min(rest, n.bit_length())
    bit = np.unpackbits(np.frombuffer(marks, np.uint8), count=n + (1 << q)).astype(bool)
    quotient = np.cumsum(~bit)[bit].astype(np.uint64)
    total = np.ones(n, np.int64)
    total[np.unpackbits(np.frombuffer(more, np.uint8), count=n).astype(bool)] = np.frombuffer(counts, "<i8")
    high = np.uint64(part << rest) | quotient << np.uint64(rest - q) | _widen(remainders, rest - q, n)
    return high, _widen(lows, 2 * bits, n), total


def _pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mix(first << np.uint64(32) | second, 0) >> np.uint64(64 - PAIR_BITS)


def pair_map(pairs: DataFrame) -> np.ndarray:
    """Bit map of fixed size (8 MB) with a bit set for each row ``ids`` of two words."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(i).to_numpy().astype(np.uint64) for i in (0, 1))
            yield pa.record_batch([pa.array(_pair_slot(first, second).astype(np.int64))], names=["slot"])

    bits = pairs.select(F.get("ids", F.lit(0)), F.get("ids", F.lit(1))).mapInArrow(slots, "slot long") \
        .groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))").alias("bits"))
    out = np.zeros(1 << PAIR_BITS - 6, "<i8")
    found = bits.toPandas()
    out[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def _phrases(ids: np.ndarray, bits: int, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of words of ``ids``, packed, or with a map of frequent pairs
    all runs of three and four whose pairs are in it; no run crosses a zero."""
    a, b, c, d = (np.concatenate([ids[k:], np.zeros(k, np.uint64)]) for k in range(LONGEST))
    width, two = np.uint64(bits), (a > 0) & (b > 0)
    if pairs is None:
        return (a << width | b)[two], np.zeros(two.sum(), np.uint64)
    slot = _pair_slot(a, b)
    two &= (pairs[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    three = two & np.append(two[1:], False)
    four = three & np.append(three[1:], False)
    return (np.concatenate([(a << width | b)[three], (a << width | b)[four]]),
            np.concatenate([(c << width)[three], (c << width | d)[four]]))


def number_tokens(shards: DataFrame, known: DataFrame) -> DataFrame:
    """``shards`` as stored global word numbers ``ids``; words that are not known become 0.

    ``known`` has for each ``shard`` its frequent words, as the local number
    shifted by 32 bits with the global one below it.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, known in zip(*batch.columns):
                local = np.frombuffer(tokens.as_py(), "<i4")
                known = known.values.to_numpy(zero_copy_only=False)
                table = np.zeros(max(int(local.max()), int(known.max() >> 32)) + 1, "<u4")
                table[known >> 32] = known & 0xFFFFFFFF
                yield pa.record_batch([pa.array([table[local].tobytes()], pa.binary())], names=["ids"])

    return stored(shards.select("shard", "tokens").join(known, "shard").select("tokens", "known")
                  .mapInArrow(number, "ids binary"), "numbered-shards")


def count_phrases(texts: DataFrame, least: int, bits: int, lead: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``ids, a``: the pairs that occur ``least`` times or more in ``texts``, or
    with a map of frequent pairs the phrases of three and four words.

    Word numbers take ``bits`` bits; the first ``lead`` bits of a permuted
    phrase are its range.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_py(), "<u4").astype(np.uint64)
                high, low = permute(*_phrases(ids, bits, shared.value), bits)
                high, low, n = tally(high, low, np.ones(len(high), np.int64), bits)
                part, first = np.unique(high >> np.uint64(2 * bits - lead), return_index=True)
                rows = [(p, *pack_filter(high[i:j], low[i:j], n[i:j], bits, lead))
                        for p, i, j in zip(part.tolist(), first, [*first[1:], len(high)])]
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=names)

    def merge(group: pa.Table) -> pa.Table:
        parts = [unpack_filter(*row, bits, lead) for row in zip(*(c.to_pylist() for c in group.columns))]
        high, low, n = tally(*(np.concatenate(x) for x in zip(*parts)), bits)
        high, low = permute(high[n >= least], low[n >= least], bits, back=True)
        width, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
        words = [x.astype(np.int64) for x in (high >> width, high & mask, low >> width, low & mask)]
        return pa.table([*words, n[n >= least]], names=["w1", "w2", "w3", "w4", "a"])

    names = ["part", "n", "marks", "remainders", "lows", "more", "counts"]
    merged = texts.mapInArrow(
        filters, "part long, n long, marks binary, remainders binary, lows binary, more binary, counts binary") \
        .groupBy("part").applyInArrow(merge, "w1 long, w2 long, w3 long, w4 long, a long")
    return stored(merged.select(F.filter(F.array("w1", "w2", "w3", "w4"), lambda w: w > 0).alias("ids"), "a"),
                  "frequent-phrases")


def _weakest_cuts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with ``score, l, r`` of the cut that scores lowest."""
    known = phrases.unionByName(words.select(F.array("id").alias("ids"), F.col("n").alias("a")))
    cuts = phrases.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k")).withColumns(
        {"left": F.expr("slice(ids, 1, k)"), "right": F.expr(f"slice(ids, k + 1, {LONGEST})")})
    rated = cuts.join(known.select(F.col("ids").alias("left"), F.col("a").alias("l")), "left") \
        .join(known.select(F.col("ids").alias("right"), F.col("a").alias("r")), "right") \
        .withColumn("score", F.expr("(2000000BD * cast(a AS decimal(20, 0))) div cast(l + r AS decimal(20, 0))"))
    return rated.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("ids", "a", "cut.score", "cut.l", "cut.r")


def _drop_parts(rated: DataFrame, phrases: DataFrame) -> DataFrame:
    """``rated`` without phrases that mostly occur inside one longer phrase (four times of five)."""
    inner = phrases.where("size(ids) > 2").select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))"
    )).alias("ids")).groupBy("ids").agg(F.max("a").alias("longer"))
    return rated.join(inner, "ids", "left").where("longer IS NULL OR 5 * longer < 4 * a").drop("longer")


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, shard_words: int = SHARD_WORDS,
                      range_phrases: int = RANGE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``lang, text``):
    ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to four words, lies within one piece of a sentence and
    occurs ``a >= least`` times. ``l`` and ``r`` count the parts at its
    weakest cut and ``n`` all words of the language. Null languages are
    ``und``; null texts are empty. An empty table gives an empty result.
    """
    shards = encode_shards(docs, shard_words)
    entries = shards.select("shard", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("local", "of")).select(
        "shard", "local", F.col("of.langs").alias("lang"), F.col("of.words").cast("string").alias("word"),
        F.col("of.counts").alias("n"))
    mark = F.col("word") == MARK.decode()
    totals = entries.where(mark).groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = entries.where(~mark).groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = stored(number_rows(frequent.withColumn("all", F.lit("")), "all", ["lang", "word"])
                   .select((F.col("place") + 1).alias("id"), "lang", "word", "n"), "frequent-words")

    size, most = words.agg(F.max("id"), F.sum("n")).first()
    bits = (size or 1).bit_length()
    lead = min(2 * bits, ((LONGEST - 2) * (most or 0) // range_phrases).bit_length())
    known = entries.join(words, ["lang", "word"]).groupBy("shard").agg(
        F.collect_list(F.shiftleft(F.col("local").cast("long"), 32).bitwiseOR(F.col("id"))).alias("known"))
    texts = number_tokens(shards, known)
    pairs = count_phrases(texts, least, bits, lead)
    phrases = pairs.unionByName(count_phrases(texts, least, bits, lead, pair_map(pairs)))

    kept = _drop_parts(_weakest_cuts(phrases, words), phrases) \
        .join(words.select(F.col("id"), "lang"), F.get("ids", F.lit(0)) == F.col("id")).drop("id")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Ties at the border stay until their texts can order them.
    leading = kept.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank")
    named = leading.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id") \
        .groupBy("lang", "ids", "a", "l", "r", "score").agg(F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
