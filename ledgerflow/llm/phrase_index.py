"""Benchmark passages in training texts, found through a positional inverted index.

The index is cut by documents into shards of about a million words. A shard
holds its distinct terms and, for each, the ascending places where it stands.
A frequent term thus never gathers in one task, and shards are searched where
they lie, without a shuffle.

To find a phrase, a shard starts from the places of its rarest term, moves
them to where the phrase would begin, and keeps those that are also in the
moved lists of the other terms, rarest first. A phrase with a term that the
shard lacks costs nothing. Proximity matches start from the rarest term too,
and need all terms within a few words more than the phrase has.

Benchmark items are searched in blocks of bounded size, so the set may grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import Numbers, byte_map, numbered
from ledgerflow.sources.tables import read_table, stored

# Letters and digits of ASCII and every byte of other characters.
WORD_BYTES = byte_map({*range(48, 58), *range(97, 123), *range(128, 256)})
SHARD_WORDS = 1 << 20
BLOCK_CHARS = 4 << 20
WIDTH, SLACK = 10, 2


def _words(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)


def build_index(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The stored index of ``docs`` (``doc_id, text``), one row per shard.

    ``ids`` and ``sizes`` list the shard's documents and their numbers of
    words, ``terms`` its distinct words, ``counts`` and ``places`` their
    posting lists end to end. Null texts have no words.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        made, ids, parts, numbers, size = 0, [], [], Numbers(), 0

        def shard() -> pa.RecordBatch:
            terms = np.concatenate(parts).astype(np.int64)
            postings = np.sort(terms << 32 | np.arange(len(terms)))
            cells = [[first + made], [ids], [[len(p) for p in parts]], [b" ".join(numbers)],
                     [np.bincount(terms, minlength=len(numbers)).astype("<i4").tobytes()], [postings.astype("<i4").tobytes()]]
            return pa.record_batch([pa.array(c, t) for c, t in zip(cells, types)], names=names)

        for batch in batches:
            types = [pa.int64(), pa.list_(batch.schema.field(0).type), pa.list_(pa.int32()), *[pa.binary()] * 3]
            for doc_id, text in zip(*batch.columns):
                ids.append(doc_id.as_py())
                parts.append(numbered(_words(text.as_py()), numbers))
                size += len(parts[-1]) + 1
                if size >= shard_words:
                    yield shard()
                    made, ids, parts, numbers, size = made + 1, [], [], Numbers(), 0
        if ids:
            yield shard()

    names = ["shard", "ids", "sizes", "terms", "counts", "places"]
    schema = f"shard long, ids array<{docs.schema['doc_id'].dataType.simpleString()}>, sizes array<int>, " \
             "terms binary, counts binary, places binary"
    return stored(docs.select("doc_id", "text").mapInArrow(shards, schema), "phrase-index")


class Block(NamedTuple):
    """Phrases to search for: rows of term numbers, -1 where a phrase is shorter, and each row's item."""

    terms: list[bytes]
    phrases: np.ndarray
    items: np.ndarray


def _block(texts: list[str | None], width: int) -> Block:
    numbers, phrases, items = Numbers(), [np.zeros((0, width), np.int32)], []
    for item, text in enumerate(texts):
        words = numbered(_words(text), numbers)
        if 0 < len(words) < width:
            words = np.pad(words, (0, width - len(words)), constant_values=-1)
        if len(words):
            phrases.append(np.unique(np.lib.stride_tricks.sliding_window_view(words, width), axis=0))
            items += [item] * len(phrases[-1])
    return Block(list(numbers), np.concatenate(phrases), np.array(items, np.int64))


class Postings:
    """The posting lists of one shard as one sorted array of term and place."""

    def __init__(self, terms: bytes, counts: bytes, places: bytes):
        self.terms = {term: i for i, term in enumerate(terms.split())}
        self.counts = np.frombuffer(counts, "<i4").astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.keys = np.repeat(np.arange(len(self.counts)) << 32, self.counts) | np.frombuffer(places, "<i4")

    def after(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each term the first place at or after the given one; a huge number if there is none."""
        at = np.searchsorted(self.keys, terms << 32 | np.maximum(places, 0))
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return np.where((at < len(self.keys)) & (found >> 32 == terms), found & 0xFFFFFFFF, 1 << 40)

    def rarest(self, block: Block) -> tuple[np.ndarray, ...]:
        """The phrases whose terms all occur here, their columns from rare to
        frequent, and a candidate (phrase, place) for each place of the rarest."""
        known = np.array([self.terms.get(t, -2) for t in block.terms] + [-1], np.int64)
        phrases = known[block.phrases]
        rows = np.flatnonzero((phrases > -2).all(axis=1))
        phrases = phrases[rows]
        often = np.where(phrases < 0, 1 << 40, self.counts[phrases])
        columns = np.argsort(often, axis=1, kind="stable")
        first = phrases[np.arange(len(rows)), columns[:, 0]]
        n = self.counts[first]
        which = np.repeat(np.arange(len(rows)), n)
        at = np.repeat(self.starts[first] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return rows, phrases, columns, which, self.keys[at] & 0xFFFFFFFF


def _phrase_matches(postings: Postings, found: tuple[np.ndarray, ...], ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrase row, first place and end of every exact occurrence inside one document."""
    rows, phrases, columns, which, place = found
    start = place - columns[which, 0]
    length = (phrases >= 0).sum(axis=1)
    inside = start >= 0
    which, start = which[inside], start[inside]
    for k in range(1, phrases.shape[1]):
        column = columns[which, k]
        term, want = phrases[which, column], start + column
        same = (term < 0) | (postings.after(term, want) == want)
        which, start = which[same], start[same]
    end = start + length[which]
    whole = end <= ends[np.searchsorted(ends, start, "right")]
    return rows[which[whole]], start[whole], end[whole]


def _near_matches(postings: Postings, found: tuple[np.ndarray, ...], ends: np.ndarray, slack: int) -> tuple[np.ndarray, ...]:
    """The same for stretches of ``slack`` words more than the phrase that hold all its terms in any order."""
    rows, phrases, columns, which, place = found
    doc = np.searchsorted(ends, place, "right")
    low, high = np.concatenate([[0], ends])[doc], ends[doc]
    reach = (phrases >= 0).sum(axis=1)[which] + slack
    for k in range(1, phrases.shape[1]):
        term = phrases[which, columns[which, k]]
        near = (term < 0) | (postings.after(term, np.maximum(place - reach + 1, low)) < np.minimum(place + reach, high))
        which, place, low, high, reach = (x[near] for x in (which, place, low, high, reach))
    out = []
    for back in range(phrases.shape[1] + slack):
        start = np.maximum(place - back, low)
        end = np.minimum(place - back + reach, high)
        held = back < reach
        for k in range(phrases.shape[1]):
            term = phrases[which, k]
            held = held & ((term < 0) | (postings.after(term, start) < end))
        out.append((rows[which[held]], start[held], end[held]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _spans(item: np.ndarray, start: np.ndarray, end: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Occurrences of one item that overlap or touch become one: item, document, start and end inside it."""
    doc = np.searchsorted(ends, start, "right")
    order = np.lexsort((start, doc, item))
    last = None
    for i, d, a, b in zip(*(x[order].tolist() for x in (item, doc, start, end))):
        if last and last[:2] == [i, d] and a <= last[3]:
            last[3] = max(last[3], b)
            continue
        if last:
            yield tuple(last)
        last = [i, d, a, b]
    if last:
        yield tuple(last)


def search(index: DataFrame, items: DataFrame, width: int = WIDTH, slack: int = SLACK,
           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where phrases of ``items`` (``item_id, text``) stand in the indexed documents.

    An item's phrases are its runs of ``width`` words, or all its words if it
    has fewer. Gives ``shard, doc`` (the document's place in the shard),
    ``item_id``, ``exact``, and ``start`` and ``end`` counted in words of the
    document. Exact matches are the phrases word for word; the others hold
    all words of a phrase, in any order, in a stretch of up to ``slack``
    words more. Items without words match nothing.
    """
    spark = index.sparkSession

    def search_block(ids: list, texts: list[str | None]) -> DataFrame:
        block = spark.sparkContext.broadcast(_block(texts, width))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, sizes, *lists in zip(*(c.to_pylist() for c in batch.columns)):
                    postings, ends = Postings(*lists), np.cumsum(sizes)
                    if not len(postings.keys):
                        continue
                    found = postings.rarest(block.value)
                    out = []
                    for exact, (row, start, end) in ((True, _phrase_matches(postings, found, ends)),
                                                     (False, _near_matches(postings, found, ends, slack))):
                        for item, doc, a, b in _spans(block.value.items[row], start, end, ends):
                            first = int(ends[doc]) - sizes[doc]
                            out.append((shard, doc, item, exact, a - first, b - first))
                    if out:
                        yield pa.record_batch([pa.array(c) for c in zip(*out)], names=names)

        names = ["shard", "doc", "item", "exact", "start", "end"]
        hits = index.select("shard", "sizes", "terms", "counts", "places").mapInArrow(
            find, "shard long, doc long, item long, exact boolean, start long, end long")
        named = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {kind}")
        return hits.join(named, "item").select("shard", "doc", "item_id", "exact", "start", "end")

    kind = items.schema["item_id"].dataType.simpleString()
    matches, ids, texts, size = [], [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "") + 1
        if size >= block_chars:
            matches.append(stored(search_block(ids, texts), "phrase-matches"))
            ids, texts, size = [], [], 0
    matches.append(stored(search_block(ids, texts), "phrase-matches"))
    out = matches[0]
    for more in matches[1:]:
        out = out.unionByName(more)
    return out


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the sorted ``spans``."""
    begin = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, begin, lambda x, s: F.struct(
        F.greatest(x["upto"], s["end"]).alias("upto"),
        (x["n"] + F.greatest(s["end"] - F.greatest(x["upto"], s["start"]), F.lit(0))).alias("n")))["n"]


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated, n_near``.

    ``n_hit`` counts the words inside exact matches and ``n_items`` the
    items they come from; ``n_near`` counts items that match only nearly.
    Items that share an id count as one, and those without an id share the
    empty one. An empty table on either side gives no matches.
    """
    index = build_index(docs)
    name = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    exact = F.array_sort(F.collect_set(F.when(F.col("exact"), name)))
    near = F.collect_set(F.when(~F.col("exact"), name))
    spans = F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("start", "end"))))
    hits = search(index, items).groupBy("shard", "doc").agg(
        _covered(spans).alias("n_hit"), exact.alias("names"), F.size(F.array_except(near, exact)).alias("n_near"))
    rows = index.select("shard", F.posexplode(F.arrays_zip("ids", "sizes")).alias("doc", "of"))
    return rows.join(hits, ["shard", "doc"], "left").select(
        F.col("of.ids").alias("doc_id"), F.col("of.sizes").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("names"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("names", ","), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))


def decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents quote the benchmark, and how much of them does."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, items)
