"""Packing documents into training sequences of balanced cost.

A document costs its tokens plus a share of their square, for attention.
Within a shard of documents, the dearest pieces are placed first, each into
the sequence that costs least so far among those with room for it.  Sequences
then fill up and cost about the same, so that no worker waits for another.
"""

from __future__ import annotations

import json
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshop.llm.arrow_batches import bounded_slices, texts
from lakeshop.llm.byte_bpe import RankArrays, WordMemory
from lakeshop.session import materialize

END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
SHARD_TOKENS = 4 << 20
ATTENTION_SHARE = 1 / 4096
WORD_BYTES, PART_BYTES = 160 << 20, 48 << 20  # what a worker remembers of words and of their parts
# Words that lower-casing alone normalises and that hold no special token.
PLAIN = re.compile("[!-;=-~\xa1-\xac\xae-\u012f\u0131-\u017e]+")
# The parts into which this kind of tokenizer splits a word.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
KIND = "kind string"


class WordTokenizer:
    """Token ids of texts whose tokenizer drops white space between words.

    Words then never influence each other, so each distinct one is encoded
    once per worker: by the file's merge ranks if it is made of common Latin
    characters, for which normalising is lower-casing, else by the library.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        with open(path, encoding="utf-8") as f:
            self.merges = RankArrays(json.load(f))
        self.remembered = WordMemory(WORD_BYTES)
        self.parts = WordMemory(PART_BYTES)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        texts_of = [w.decode("utf-8") for w in words]
        split = [PARTS.findall(t.lower()) if PLAIN.fullmatch(t) else None for t in texts_of]
        new = list({p for parts in split if parts for p in parts if p not in self.parts})
        self.parts.learn(new, self.merges.merge_all([p.encode("utf-8") for p in new]))
        other = [t for t, parts in zip(texts_of, split) if parts is None]
        encoded = iter(self.tokenizer.encode_batch(other, add_special_tokens=False))
        return [np.array(next(encoded).ids, dtype="<u4").tobytes() if parts is None
                else b"".join([self.parts[p] for p in parts]) for parts in split]

    def encode_all(self, documents: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [t.encode("utf-8").split() for t in documents]
        known, used = self.remembered, set(chain.from_iterable(split))
        new = [w for w in used if w not in known]
        known.learn(new, self._encode_words(new))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        known.trim(used)
        self.parts.trim()
        return ids


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 kind: str | None = None) -> DataFrame:
    """Cut every document's ids, with the end id, into pieces that fit a sequence.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and
    ``kind``, the value of that column if one is named.  NULL text is empty: such
    a document is its end id alone.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    size = 4 * SEQUENCE_TOKENS

    def cut(batches):
        words = load_tokenizer(tokenizer)
        for part in bounded_slices(batches, "text"):
            rows = []
            for i, of, ids in zip(part.column("doc_id").to_pylist(), part.column("kind").to_pylist(),
                                  words.encode_all(texts(part, "text"))):
                ids += end
                rows += [(i, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, of)
                         for at in range(0, len(ids), size) for piece in (ids[at:at + size],)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if n == 5 else pa.int64()) for n, c in enumerate(zip(*rows))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "kind"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        (F.lit(None) if kind is None else F.col(kind)).cast("string").alias("kind"))
            .mapInArrow(cut, f"{PIECES}, {KIND}"))


def balance(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece.

    Pieces are placed by falling cost.  A new sequence is opened only when
    none has room; the later, smaller pieces then fill it first, because it
    costs least.
    """
    order = np.argsort(-lengths, kind="stable")
    wanted = max(1, -(-int(lengths.sum()) // capacity))
    cost, used = np.zeros(2 * wanted + 8), np.zeros(2 * wanted + 8, dtype=np.int64)
    n = wanted
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for piece in order.tolist():
        length = int(lengths[piece])
        at = int(np.argmin(np.where(used[:n] + length <= capacity, cost[:n], np.inf)))
        if used[at] + length > capacity:
            at, n = n, n + 1
        sequence[piece], offset[piece] = at, used[at]
        used[at] += length
        cost[at] += length + ATTENTION_SHARE * length * length
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   apart: str | None = None) -> DataFrame:
    """Assign every token of every document to a place in a training sequence.

    Returns one row per piece: its document, where it starts there, its
    length and checksum, the document's tokens, ``sequence_id`` and
    ``offset``.  Sequences have no gaps and hold at most 4,096 tokens.
    Documents are dealt to shards of some four million tokens by a hash of id
    and piece, so a shard's size does not depend on the data's, and a document
    of any length spreads over several.  An empty table gives no rows.

    ``apart`` names a column, such as the language: documents that differ in it
    never share a sequence, and the column is returned as well.
    """
    pieces = materialize(token_pieces(docs, tokenizer, doc_id, text, apart))
    kinds = pieces.groupBy("kind").agg(F.greatest(F.lit(1), F.bround(F.sum("length") / SHARD_TOKENS).cast("long")).alias("shards"))
    earlier = Window.orderBy("kind").rowsBetween(Window.unboundedPreceding, -1)
    kinds = materialize(kinds.withColumn("first", F.coalesce(F.sum("shards").over(earlier), F.lit(0))))
    shards = kinds.agg(F.sum("shards")).first()[0] or 1

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sequence, offset = balance(shard["length"].to_numpy())
        return shard.assign(sequence_id=sequence * shards + shard["shard"], offset=offset).drop(columns="shard")

    dealt = pieces.join(kinds.withColumnRenamed("kind", "of"), F.col("kind").eqNullSafe(F.col("of"))).select(
        *pieces.columns, (F.col("first") + F.pmod(F.xxhash64("doc_id", "start"), "shards")).alias("shard"))
    packed = dealt.groupBy("shard").applyInPandas(pack, f"{PIECES}, {KIND}, sequence_id long, offset long")
    return packed.drop("kind") if apart is None else packed.withColumnRenamed("kind", apart)
