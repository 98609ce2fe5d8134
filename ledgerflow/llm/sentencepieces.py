"""SentencePiece BPE encoding over a table of prefixes, and decoding.

In a byte-pair encoding every prefix of a text has exactly one last token.
The table stores it for each prefix: an automaton finds the tokens that end
there, and the one that is compatible with the last token before it is taken.
Two tokens are compatible when merging their joined text gives them back. The
ids are then read from the end of the text backwards, so encoding takes time
in proportion to the text instead of repeated merging.

No token of the vocabulary has a space behind another character, so no token
crosses the border before a word. Texts are encoded word by word, and words
that were seen before are looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces


class PrefixTable:
    """Encoder for one BPE model with byte fallback, no text normalisation and a leading space."""

    def __init__(self, model: str, most_words: int = 400_000):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_unused(i) or self.library.is_byte(i)}
        self.id_of = {self.library.id_to_piece(i): i for i in ids if i not in special}
        self.score = {piece: self.library.get_score(i) for piece, i in self.id_of.items()}
        self.byte_id = {int(self.library.id_to_piece(i)[3:5], 16): i for i in ids if self.library.is_byte(i)}
        if len(self.byte_id) != 256 or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.id_of):
            raise ValueError("the model lacks byte pieces or has pieces that cross the border of a word")
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            # Pieces that merging never reaches cannot be anyone's last token.
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int] | None] = {}
        self.most_words = most_words

    def merge(self, text: str) -> list[str]:
        """The definition: merge the adjacent pair with the best score, the leftmost of equal ones, to the end."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            at = scores.index(best)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 1_000_000:
                self.fits.clear()
            known = self.fits[left, right] = self.merge(left + right) == [left, right]
        return known

    def tokens(self, text: str) -> list[str]:
        """The pieces of ``text``; characters outside the vocabulary stay single."""
        ending: list[list[str]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ending[end].append(piece)
        last: list[str] = []
        for end, found in enumerate(ending):
            for piece in found:
                before = end - len(piece)
                if before < 0 or self.compatible(last[before], piece):
                    last.append(piece)
                    break
            else:
                last.append(text[end])
        out, end = [], len(text)
        while end:
            out.append(last[end - 1])
            end -= len(out[-1])
        return out[::-1]

    def _ids(self, text: str) -> list[int]:
        out: list[int] = []
        for piece in self.tokens(text):
            number = self.id_of.get(piece)
            if number is None:
                out += [self.byte_id[b] for b in piece.encode("utf-8", "surrogatepass")]
            else:
                out.append(number)
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without begin or end ids."""
        if not text:
            return []
        out: list[int] = []
        words = text.split(" ") if "  " not in text and SPACE not in text and text[-1] != " " and text[0] != " " \
            else None
        if words is None:
            words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
            words = [w[1:] for w in words]
        for word in words:
            ids = self.words.get(word)
            if ids is None:
                ids = self._ids(SPACE + word)
                if len(self.words) < self.most_words:  # frequent words come early and stay
                    self.words[word] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def prefix_table(model: str) -> PrefixTable:
    """One table per model and worker process, so words stay known between tasks."""
    return PrefixTable(model)


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    Null and empty texts have no ids and decode to the empty text.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = prefix_table(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at: at + 500]
                ids = [table.encode(text or "") for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [np.array(i, dtype=np.int32) for i in ids],
                                    "decoded": [table.decode(i) for i in ids]})

    # Ids travel as text: a column of numbers with nulls would lose digits in pandas.
    return docs.select(F.col("doc_id").cast("string"), "text") \
        .mapInPandas(encode, "doc_id string, ids array<int>, decoded string") \
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksums of the ids of every document, and of the text they decode to."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
