"""Words that differ by one letter, and which of them is the usual spelling.

Two words of one letter's difference agree in their first or in their second
half.  Pairs are found by search schemes on FM-indexes of the vocabulary, in
which each word stands between delimiters:

* One search matches a word's second half exactly, from its end, and extends to
  the left over the first half, allowing one error.  The other search does the
  same on the reversed words, and so matches the first half and extends to the
  right.
* A search holds an interval of suffix ranks.  Extending it by a letter takes
  two look-ups for any number of words in it.

Words are dealt to shards by the half that has to match, so each shard indexes
and searches a bounded part of the vocabulary.  A half that very many words
share is spread over a grid of shards, which compare all its blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.arrow_batches import bounded_slices, texts
from lakeshop.session import materialize

LETTERS = "a-zÀ-ÿ"
COUNTED_AT_ONCE = 200_000
SHARD_WORDS = 100_000
SEARCHED_AT_ONCE = 20_000
PAIRS = "side int, word string, n long, near string, near_n long"


def count_words(docs: DataFrame, least_letters: int, text: str = "text") -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts, in lower case (A to Z only)."""
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches):
        found: Counter = Counter()

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              names=["word", "n"])

        for part in bounded_slices(batches, "text"):
            for t in texts(part, "text"):
                found.update(word.findall(t.encode("utf-8").lower().decode("utf-8")))
                if len(found) > COUNTED_AT_ONCE:
                    yield batch()
                    found.clear()
        yield batch()

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class SuffixRanks:
    """An FM-index of sorted, distinct Latin-1 words between delimiters."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        self.letters = np.unique(text)[1:].astype(np.int64)
        self.words = len(words)
        # Suffixes are ranked by doubling; equal ones are in the order of their words.
        rank = np.where(text == 0, np.cumsum(text == 0) - 1, text.astype(np.int64) + len(words))
        width = 1
        while True:
            after = np.concatenate([rank[width:], np.zeros(min(width, len(rank)), np.int64)])
            # Only unfinished suffixes look beyond their end, so delimiters stay distinct.
            key = rank * (len(text) + len(words) + 256) + np.where(rank < len(words), 0, after)
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
            rank = np.empty_like(rank)
            rank[order] = fresh
            if fresh[-1] == len(text) - 1:
                break
            width *= 2
        self.before = text[order - 1].astype(np.int64)
        self.size = len(text)
        self.places = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray | int, rank: np.ndarray) -> np.ndarray:
        """Where a bound of an interval moves when ``letter`` is put before its suffixes."""
        return np.searchsorted(self.places, letter * self.size + rank)

    def other_letters(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals, by number, and the letters after ``letter`` that may stand before them."""
        wide = high - low > len(self.letters)
        some = np.flatnonzero(wide)
        number, found = np.repeat(some, len(self.letters)), np.tile(self.letters, len(some))
        some = np.flatnonzero(~wide)
        sizes = (high - low)[some]
        rows = np.repeat(low[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        few = np.unique(np.repeat(some, sizes) * 256 + self.before[rows])
        number, found = np.concatenate([number, few // 256]), np.concatenate([found, few % 256])
        later = found > letter[number]
        return number[later], found[later]


def _near(index: SuffixRanks, words: np.ndarray, exact: int, shorter: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``words`` and the numbers of indexed words near them.

    ``words`` holds letters, one word in each row.  The last ``exact`` letters
    must match.  Of the others, one is left out if ``shorter``, else replaced by
    a later letter, so that each pair is found from one of its words.
    """
    row = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.words, np.int64)
    changed = [np.empty(0, np.int64)] * 3
    for at in reversed(range(words.shape[1])):
        letter = words[row, at]
        if at < words.shape[1] - exact:
            rows, lows, highs = changed
            same = words[rows, at]
            lows, highs = index.extend(same, lows), index.extend(same, highs)
            if shorter:
                # Of equal neighbours only the last one is left out.
                first = at == words.shape[1] - exact - 1
                out = np.flatnonzero(first | (letter != words[row, min(at + 1, words.shape[1] - 1)]))
                more = row[out], low[out], high[out]
            else:
                out, new = index.other_letters(low, high, letter)
                more = row[out], index.extend(new, low[out]), index.extend(new, high[out])
            changed = [np.concatenate(c) for c in zip((rows, lows, highs), more)]
            alive = changed[1] < changed[2]
            changed = [c[alive] for c in changed]
        low, high = index.extend(letter, low), index.extend(letter, high)
        alive = low < high
        row, low, high = row[alive], low[alive], high[alive]
    rows, lows, highs = changed
    first, last = index.extend(0, lows), index.extend(0, highs)
    whole = first < last
    return rows[whole], first[whole]


def _searches(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters of words of equal length, a bounded number at once."""
    sizes = words.str.len().to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        step = max(1, min(SEARCHED_AT_ONCE, 50_000_000 // size))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            joined = "".join(words.iloc[some]).encode("latin-1")
            yield some, np.frombuffer(joined, np.uint8).reshape(-1, size).astype(np.int64)


def near_in_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """The pairs between the searching and the indexed words of a shard."""
    indexed = shard[shard["role"] == 0].sort_values("word", ignore_index=True)
    found = []
    if len(indexed):
        index = SuffixRanks([w.encode("latin-1") for w in indexed["word"]])
        for role in (1, 2):
            searching = shard[shard["role"] == role].reset_index(drop=True)
            for rows, letters in _searches(searching["word"]):
                row, near = _near(index, letters, (letters.shape[1] - (role - 1)) // 2, shorter=role == 2)
                a, b = searching.iloc[rows[row]], indexed.iloc[near]
                found.append(pd.DataFrame({"side": a["side"].to_numpy(), "word": a["word"].to_numpy(),
                                           "n": a["n"].to_numpy(), "near": b["word"].to_numpy(), "near_n": b["n"].to_numpy()}))
    return pd.concat(found) if found else pd.DataFrame(columns=["side", "word", "n", "near", "near_n"])


def _last_half(word: str, length: Column) -> Column:
    """The end of ``word`` that has to match in searches for words of ``length`` letters."""
    half = F.floor(length / 2).cast("int")
    return F.substring(word, F.length(word) - half + 1, half)


def near_words(vocabulary: DataFrame, least_letters: int) -> DataFrame:
    """Each pair of ``word`` and ``near`` that one letter tells apart, once, with both counts.

    Roles: 0 is indexed, 1 searches for words of its own length, 2 for words
    that are one letter shorter.
    """
    sides = vocabulary.select(F.posexplode(F.array("word", F.reverse("word"))).alias("side", "word"), "n")
    size = F.length("word")
    rows = sides.select("*", F.explode(F.when(size > least_letters, F.array(*map(F.lit, (0, 1, 2))))
                                       .otherwise(F.array(F.lit(0), F.lit(1)))).alias("role"))
    own = size - F.when(F.col("role") == 2, 1).otherwise(0)
    rows = materialize(rows.withColumn("half", F.xxhash64("side", own, _last_half("word", own))))
    total = rows.count()
    shards = max(1, -(-total // SHARD_WORDS))
    frequent = (rows.groupBy("half").count().where(F.col("count") > SHARD_WORDS)
                .select("half", F.ceil(F.col("count") / SHARD_WORDS).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.pmod(F.xxhash64("word"), blocks)
    dealt = (rows.join(frequent, "half", "left").withColumn("block", own_block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    cell = F.when(F.col("role") == 0, F.struct("block", "other")).otherwise(
        F.struct(F.col("other").alias("block"), F.col("block").alias("other")))
    # Each cell of a grid is a shard of its own; the words of other halves share shards.
    shard = F.when(F.col("blocks") > 1, F.xxhash64("half", cell)).otherwise(F.pmod("half", F.lit(shards)))
    pairs = (dealt.select("side", "word", "n", "role", shard.alias("shard"))
             .groupBy("side", "shard").applyInPandas(near_in_shard, PAIRS))
    word, near = (F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)) for c in ("word", "near"))
    pairs = pairs.select("side", word.alias("word"), "n", near.alias("near"), "near_n")
    # If only the very middle differs, both halves match and both searches find the pair.
    twice = (F.col("side") == 1) & F.endswith("word", _last_half("near", F.length("near")))
    return pairs.where(~twice).drop("side")


def spelling_forms(vocabulary: DataFrame, least_letters: int = 7, dominance: int = 10) -> DataFrame:
    """The usual spelling of every word of ``vocabulary`` (``word``, ``n``).

    ``form`` is a word's most frequent near word (of equal ones the first in
    code-point order), if that occurs at least ``dominance`` times as often.
    ``root`` is reached by following forms to the last.  ``n_near`` counts the
    near words and ``form_n`` is the form's count.

    Words are distinct, have ``least_letters`` or more letters from a to z or
    from U+00C0 to U+00FF, and are compared as they are written.  An empty
    vocabulary gives no rows.
    """
    vocabulary = materialize(vocabulary.select("word", "n"))
    pairs = near_words(vocabulary, least_letters)
    both = pairs.select(F.explode(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= dominance * F.col("n")
    words = materialize(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    # Counts grow by the factor from form to form, which bounds the way to the root.
    greatest = words.agg(F.max("form_n")).first()[0] or 1
    hops = max(1, math.ceil(math.log(greatest, dominance)) + 1)
    links = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(hops.bit_length()):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("last"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root"))
    return words.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, dominance: int = 10,
                      text: str = "text") -> DataFrame:
    """The usual spelling of every word of the texts; see :func:`spelling_forms`.

    Words are whole runs of the letters above, A to Z in lower case, with at
    least ``least_letters`` letters and ``least_count`` occurrences in all.
    NULL and empty texts have none; repeated rows count repeatedly.
    """
    return spelling_forms(count_words(docs, least_letters, text).where(F.col("n") >= least_count), least_letters, dominance)
