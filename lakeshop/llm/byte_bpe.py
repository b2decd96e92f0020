"""Byte-level BPE encoding and decoding with a tokenizer file's merge ranks.

A text is cut into words as the tokenizer's own pattern does, and each word is
merged on a contiguous array of adjacent ranks: the lowest rank is looked for,
its boundary is deleted and the two neighbouring ranks are refreshed.  Many
short words are merged at once, one a row; long runs without a break use a heap
and give the same parts.

Words repeat, so each Python worker remembers the ids of those it has seen, up to
a bound in bytes.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.arrow_batches import bounded_slices, texts

# The word pattern of byte-level BPE vocabularies of this kind.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word never reaches from a visible character into the white space after it.
CHUNKS = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
SHORT_WORD = 32
REMEMBERED_BYTES = 96 << 20
ENTRY_BYTES = 170  # what a dictionary needs for two short byte strings beside their content
TEXT_BYTES = 2 << 20  # texts that are encoded at once
NEVER = 1 << 30


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from U+0100.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordMemory(dict):
    """The ids of words, by word, with a bound on their size."""

    def __init__(self, most_bytes: int = REMEMBERED_BYTES):
        super().__init__()
        self.most_bytes, self.size = most_bytes, 0

    def learn(self, words, ids) -> None:
        words, ids = list(words), list(ids)
        self.update(zip(words, ids))
        self.size += sum(map(len, words)) + sum(map(len, ids)) + ENTRY_BYTES * len(words)

    def trim(self, used=()) -> None:
        """Beyond the bound, forget all words but those in ``used``, or all if these are too many."""
        if self.size > self.most_bytes:
            kept = {w: self[w] for w in used if w in self}
            self.clear()
            self.size = 0
            self.learn(kept, kept.values())
            if self.size > self.most_bytes // 2:
                self.clear()
                self.size = 0


class RankArrays:
    """The merges of a BPE tokenizer file, applied to arrays of adjacent ranks."""

    def __init__(self, spec: dict):
        self.vocab = spec["model"]["vocab"]
        end = spec["model"].get("end_of_word_suffix") or ""
        characters = byte_characters()
        self.first = np.array([self.vocab[c] for c in characters], dtype=np.int64)
        self.last = np.array([self.vocab[c + end] for c in characters], dtype=np.int64)
        pairs, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pairs.setdefault(self.vocab[left] << 32 | self.vocab[right], rank)
            self.merged.append(self.vocab[left + right])
        self.ranks = pairs
        keys = sorted(pairs)
        self._keys = np.array([*keys, (1 << 63) - 1], dtype=np.int64)
        self._ranks = np.array([*(pairs[k] for k in keys), NEVER], dtype=np.int64)
        self._merged = np.array(self.merged, dtype=np.int64)
        self._none = 1 << 29  # stands behind a word's last part and merges with nothing

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self._keys, pair)
        return np.where(self._keys[at] == pair, self._ranks[at], NEVER)

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` bytes, one in each row."""
        n = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        parts = np.where(columns < n[:, None] - 1, self.first[raw], self.last[raw])
        parts[columns >= n[:, None]] = self._none
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        done, live = np.empty_like(parts), np.arange(len(words))
        while len(live):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(live)), at]
            more = least < NEVER
            if not more.all():
                done[live[~more]] = parts[~more]
                live, parts, ranks, at, least = live[more], parts[more], ranks[more], at[more], least[more]
            rows = np.arange(len(live))
            after = columns[1:] > at[:, None]
            parts[:, 1:-1] = np.where(after[:, :-1], parts[:, 2:], parts[:, 1:-1])
            parts[:, -1] = self._none
            ranks[:, :-1] = np.where(after[:, :-1] | (columns[:-2] == at[:, None]), ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NEVER
            parts[rows, at] = self._merged[least]
            right = np.minimum(at + 1, width - 1)
            ranks[rows, at] = self._rank(parts[rows, at], np.where(at + 1 < width, parts[rows, right], self._none))
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self._rank(parts[inner, before], parts[inner, before + 1])
        sizes = (done != self._none).sum(axis=1)
        ids = done[done != self._none].astype("<i4").tobytes()
        ends = (4 * np.cumsum(sizes)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Each word's token ids, as little-endian 32-bit integers."""
        out = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for low, high in ((1, 8), (9, 16), (17, SHORT_WORD)):
            rows = np.flatnonzero((sizes >= low) & (sizes <= high))
            for at in range(0, len(rows), 8192):
                some = rows[at:at + 8192].tolist()
                for i, ids in zip(some, self._merge_rows([words[i] for i in some], high)):
                    out[i] = ids
        for i in np.flatnonzero(sizes > SHORT_WORD).tolist():
            out[i] = self._merge_long(words[i])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """As the scan of ranks, with a heap of pairs over a linked list of parts."""
        parts = [*self.first[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = []

        def offer(a):
            b = after[a]
            if b < n:
                rank = self.ranks.get(parts[a] << 32 | parts[b])
                if rank is not None:
                    heapq.heappush(heap, (rank, a, parts[a], parts[b]))

        for a in range(n - 1):
            offer(a)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if parts[a] != left or b >= n or parts[b] != right:
                continue  # one of the two was merged meanwhile
            parts[a], parts[b], after[a] = self.merged[rank], -1, after[b]
            if after[b] < n:
                before[after[b]] = a
            if before[a] >= 0:
                offer(before[a])
            offer(a)
        return np.array([p for p in parts if p >= 0], dtype="<i4").tobytes()


class RankedBpe:
    """Encodes and decodes texts with a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.merges = RankArrays(spec)
        vocab = self.merges.vocab
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode("utf-8")
        by_length = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, by_length)) + ")") if by_length else None
        self.remembered = WordMemory()

    def _chunks(self, text: str) -> list[bytes]:
        """Pieces of the text that are encoded independently of each other."""
        if self.special_pattern and self.special_pattern.search(text):
            pieces = self.special_pattern.split(text)
            return [c for p in pieces for c in ([p.encode("utf-8")] if p in self.special else self._plain_chunks(p))]
        return self._plain_chunks(text)

    @staticmethod
    def _plain_chunks(text: str) -> list[bytes]:
        if OTHER_SPACE.search(text):
            return [w.encode("utf-8") for w in WORDS.findall(text)]
        return CHUNKS.findall(text.encode("utf-8"))

    def encode_all(self, documents: list[str]) -> list[bytes]:
        """Each text's ids, as little-endian 32-bit integers."""
        split = [self._chunks(t) for t in documents]
        known, used = self.remembered, set(chain.from_iterable(split))
        for token, i in self.special.items():
            known[token.encode("utf-8")] = np.array([i], dtype="<i4").tobytes()
        new = [c for c in used if c not in known]
        words = [[w.encode("utf-8") for w in WORDS.findall(c.decode("utf-8"))] for c in new]
        unknown = [w for w in set(chain.from_iterable(words)) if w not in known]
        known.learn(unknown, self.merges.merge_all(unknown))
        several = [(c, parts) for c, parts in zip(new, words) if len(parts) > 1]
        known.learn([c for c, _ in several], [b"".join([known[w] for w in parts]) for _, parts in several])
        ids = [b"".join(map(known.__getitem__, chunks)) for chunks in split]
        known.trim(used)
        return ids

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_all([text])[0], dtype="<i4").tolist()

    def decode(self, ids) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> RankedBpe:
    return RankedBpe(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _id_lists(ids: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def encode_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text.

    ``tokenizer`` is the path of a byte-level BPE file that all workers can
    read.  Special tokens are not added, but one written out in a text is
    encoded as that token.  A NULL or empty text has no ids.  Every row gives
    one row, repeated ones too.
    """
    def encode(batches):
        bpe = load_bpe(tokenizer)
        for part in bounded_slices(batches, "text", TEXT_BYTES):
            ids = bpe.encode_all(texts(part, "text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _id_lists(ids)], names=["doc_id", "token_ids"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(encode, "doc_id long, token_ids array<int>"))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, decoded from ``token_ids`` with special tokens written out."""
    def decode(batches):
        bpe = load_bpe(tokenizer)
        for batch in batches:
            column = batch.column("token_ids")
            ids, ends = column.flatten().to_numpy(), column.offsets.to_numpy()
            ends = ends - ends[0]
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                decoded = [bpe.decode(ids[a:b].tolist()) for a, b in
                           zip(ends[at:at + len(rows)], ends[at + 1:at + 1 + len(rows)])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(decoded, pa.string())],
                                                 names=[*rows.schema.names, "text"])

    return encoded.mapInArrow(decode, "doc_id long, token_ids array<int>, text string")


def round_trip_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids`` and the ``text`` decoded from them, for every whole text.

    The same as decoding what :func:`encode_documents` gives, in one pass, so
    that a task needs one Python worker and holds a few texts at once.
    """
    def convert(batches):
        bpe = load_bpe(tokenizer)
        for part in bounded_slices(batches, "text", TEXT_BYTES):
            ids = bpe.encode_all(texts(part, "text"))
            decoded = [bpe.decode(np.frombuffer(i, dtype="<i4").tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _id_lists(ids), pa.array(decoded, pa.string())],
                                             names=["doc_id", "token_ids", "text"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(convert, "doc_id long, token_ids array<int>, text string"))
