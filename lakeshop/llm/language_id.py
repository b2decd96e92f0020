"""Language identification by cross-parsing entropy.

A sample text of each language is turned into a suffix automaton, which knows
all its substrings.  A document is read from left to right as the longest
phrases that occur in the sample; the language that needs the fewest phrases
for its length wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.llm.arrow_batches import bounded_slices

UNDETERMINED = "und"
SEGMENT = 512
LETTER = regex.compile(r"\p{L}")
PIECES = 8  # places all over a text from which a sample is taken
OTHER, PAD, GAP = 0, 1, 2  # classes of unknown characters, of no character and of non-letters


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the text's suffix automaton; state 0 is its root."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[at] + 1 != length[to]:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    return moves


def _plain(text: str) -> str:
    """Lower-case letters with one space in place of anything between them."""
    return " ".join(regex.findall(r"\p{L}+", text.lower()))


class CrossParser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        plain = [_plain(samples[name]) for name in self.languages]
        self.letters = "".join(sorted({*"".join(plain)} - {" "}))
        number = {c: i for i, c in enumerate(self.letters, GAP + 1)} | {" ": GAP}
        self.classes = len(self.letters) + 3
        tables, self.roots, states = [], [], 0
        for text in plain:
            moves = suffix_automaton(text)
            # A move that does not exist starts a new phrase with the same character.
            start = np.zeros(self.classes, dtype=np.int64)
            for c, to in moves[0].items():
                start[number[c]] = to
            table = np.tile(2 * (start + states) * self.classes + 1, (len(moves), 1))
            for at, found in enumerate(moves[1:], 1):
                for c, to in found.items():
                    table[at, number[c]] = 2 * (to + states) * self.classes
            table[:, PAD] = 2 * (np.arange(len(moves)) + states) * self.classes
            tables.append(table.astype(np.int32))
            self.roots.append(states * self.classes)
            states += len(moves)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def _class_of_code(self) -> np.ndarray:
        known = np.full(0x110000, OTHER, dtype=np.uint8 if self.classes < 256 else np.uint16)
        known[:0x80] = GAP
        for i, c in enumerate(self.letters, GAP + 1):
            known[ord(c)] = i
        return known

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns).

        Texts are read in segments of 512 characters, all segments side by
        side, and a phrase does not cross from one segment into the next.
        """
        if not hasattr(self, "_codes"):
            self._codes = self._class_of_code()
        segments, owner = [], []
        for i, text in enumerate(texts):
            codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            classes = self._codes[codes]
            gap = classes == GAP
            classes = classes[~(gap & np.concatenate([[True], gap[:-1]]))] if len(classes) else classes
            n = -(-len(classes) // SEGMENT)
            padded = np.full(n * SEGMENT, PAD, dtype=classes.dtype)
            padded[:len(classes)] = classes
            segments.append(padded.reshape(n, SEGMENT))
            owner.append(np.full(n, i))
        counts = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        rows, owner = np.concatenate(segments), np.concatenate(owner)
        for at in range(0, len(rows), 4096):
            steps = rows[at:at + 4096].T.astype(np.int32)
            state = np.repeat(np.array(self.roots, dtype=np.int32)[:, None], steps.shape[1], axis=1)
            started = np.zeros(state.shape, dtype=np.int32)
            for step in steps:
                move = self.table.take(state + step)
                started += move & 1
                state = move >> 1
            np.add.at(counts, owner[at:at + 4096], started.T)
        return counts


def language_samples(docs: DataFrame, rows: int = 60, chars: int = 400, text: str = "text",
                     lang: str = "lang", doc_id: str = "doc_id") -> dict[str, str]:
    """A bounded sample of labelled text for each language.

    Takes up to ``rows`` documents of each language, those with the smallest
    hash of their id.  A text of more than ``chars`` characters gives that many,
    in equal pieces from its beginning to its end.  Documents without a language
    or text are no examples.
    """
    piece, size = chars // PIECES, F.length(text)
    pieces = F.concat_ws(" ", *[F.substring(text, F.floor(i * (size - piece) / (PIECES - 1)).cast("int") + 1, F.lit(piece))
                                for i in range(PIECES)])
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    drawn = F.xxhash64(F.col(doc_id)).cast("double") / F.lit(2.0 ** 64) + 0.5
    sizes = labelled.groupBy(F.col(lang).alias("language")).agg(F.count("*").alias("n"))
    few = {r["language"]: min(1.0, 8 * rows / r["n"]) for r in sizes.collect()}
    if not few:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for pair in few.items() for x in pair]), F.col(lang))
    order = Window.partitionBy(lang).orderBy("drawn", doc_id)
    sample = (labelled.withColumn("drawn", drawn).where(F.col("drawn") <= share)
              .select(lang, doc_id, "drawn", F.when(size > chars, pieces).otherwise(F.col(text)).alias("part"))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows)
              .orderBy(lang, "nth").collect())
    samples: dict[str, str] = {}
    for r in sample:
        samples[r[lang]] = samples.get(r[lang], "") + " " + r["part"]
    return {name: s for name, s in samples.items() if LETTER.search(s)}


def predict_languages(docs: DataFrame, samples: dict[str, str], doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    A text that is NULL or has no letter, and any text if there are no
    samples, is undetermined (``und``, score 0).  Equal counts go to the
    language first in alphabetical order.  The score compares the winner with
    the others: each phrase more makes a language less likely by a factor e.
    """
    shared = docs.sparkSession.sparkContext.broadcast(CrossParser(samples))

    def predict(batches):
        parser = shared.value
        for part in bounded_slices(batches, "text"):
            found = part.column("text").to_pylist()
            read = [i for i, t in enumerate(found) if t and parser.languages and LETTER.search(t)]
            names, scores = [UNDETERMINED] * len(found), [0.0] * len(found)
            if read:
                counts = parser.phrases([found[i] for i in read])
                best = counts.argmin(axis=1)
                sure = 1 / np.exp(counts.min(axis=1, keepdims=True) - counts).sum(axis=1)
                for i, b, s in zip(read, best.tolist(), sure.tolist()):
                    names[i], scores[i] = parser.languages[b], s
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
