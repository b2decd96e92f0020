"""Stretches of text that repeat the same words over and over.

A run is a maximal stretch of words with a smallest period q, words q apart
being equal, that holds the period at least three times.  Runs are found with
string synchronising sets, for documents of about equal length at once:

* Windows of 2**k words get 64-bit names by doubling.
* At each scale t = 2**k, a position is selected if the least name among it and
  the t positions after it stands at one of both ends.  Whether it is selected
  depends on the 2t words from it alone, so the same passage has the same
  selected positions wherever it stands.
* Two neighbouring selected positions with equal contexts propose their
  distance as a period from 2t to 4t.  Contexts are at least as long as the
  period, so that no shorter distance can come between.
* Windows of t words with a period of t/3 or less are never selected.  Their
  runs are known from smaller scales, and those of the smallest periods from
  comparing words directly.

A proposal is extended to both sides by comparing names, and counts if the
stretch holds its period three times.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.arrow_batches import bounded_slices, texts

REPEATS = 3
SMALLEST_SCALE = 4  # periods below twice this are found by comparing words
GROUP_WORDS = 300_000
NEVER = np.uint64(2 ** 64 - 1)
RUNS = "array<struct<start: long, length: long, period: long>>"


def _name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of names."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved ``by`` places to the front; the last one fills up."""
    return np.concatenate([values[by:], np.repeat(values[-1:], min(by, len(values)))])


def _named_windows(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Names of the windows of 1, 2, 4, ... words from every position."""
    names = [_name(words.astype(np.uint64), np.zeros(1, np.uint64))]
    while 1 << len(names) <= longest:
        names.append(_name(names[-1], _ahead(names[-1], 1 << len(names) - 1)))
    return names


def _short_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches with a period below twice the smallest scale, as rows of start, stop and period."""
    for period in range(1, min(2 * SMALLEST_SCALE, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        start, stop = np.flatnonzero(np.diff(same)).reshape(-1, 2).T
        long = stop - start >= (REPEATS - 1) * period
        yield np.stack([start[long], stop[long] + period, np.full(long.sum(), period)], axis=1)


def _selected(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising positions of one scale, outside highly periodic windows."""
    inside = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    change = np.zeros(len(names) + 1, np.int64)
    np.add.at(change, inside[:, 0], 1)
    np.add.at(change, inside[:, 1] - scale + 1, -1)
    names = np.where(np.cumsum(change[:-1]) > 0, NEVER, names)
    least, width = names, 1
    while width < scale:
        least = np.minimum(least, _ahead(least, width))
        width *= 2
    opposite = _ahead(names, scale)
    least = np.minimum(least, opposite)
    return np.flatnonzero((least < NEVER) & ((names == least) | (opposite == least)))


def _proposed(at: np.ndarray, context: np.ndarray, low: int, high: int) -> np.ndarray:
    """Positions and distances of neighbours with equal contexts, ``low`` to ``high`` apart."""
    order = np.lexsort((at, context))
    at, context = at[order], context[order]
    distance = np.diff(at)
    fits = (context[1:] == context[:-1]) & (distance >= low) & (distance < high)
    return np.stack([at[:-1][fits], distance[fits]], axis=1)


def _extended(names: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The maximal stretch with ``period`` around each position, as start, stop and period."""
    n, after, before = len(names[0]), np.zeros_like(at), np.zeros_like(at)
    for k in reversed(range(len(names))):
        window, size = names[k], 1 << k
        a, b = at + after, at + period + after
        fits = b + size <= n
        after += size * (fits & (window[np.minimum(a, n - 1)] == window[np.minimum(b, n - 1)]))
        a, b = at - before - size, at + period - before - size
        before += size * ((a >= 0) & (window[np.maximum(a, 0)] == window[np.maximum(b, 0)]))
    return np.stack([at - before, at + period + after, period], axis=1)


def repeated_stretches(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in ``words``, as sorted rows of start, stop and smallest period.

    ``words`` holds documents of at most ``longest`` words as numbers, with a
    number that occurs nowhere else behind each.
    """
    runs = np.concatenate([np.empty((0, 3), np.int64), *_short_periods(words)])
    names = _named_windows(words, longest)
    k = SMALLEST_SCALE.bit_length() - 1
    while 2 * REPEATS << k <= longest:
        scale = 1 << k
        at = _selected(names[k], scale, runs)
        three = _name(names[k + 1][at], names[k][np.minimum(at + 2 * scale, len(words) - 1)])
        proposed = np.concatenate([_proposed(at, three, 2 * scale, 3 * scale),
                                   _proposed(at, names[k + 2][at], 3 * scale, 4 * scale)])
        found = _extended(names, proposed[:, 0], proposed[:, 1])
        long = found[:, 1] - found[:, 0] >= REPEATS * found[:, 2]
        runs = np.concatenate([runs, np.unique(found[long], axis=0)])
        k += 1
    # A stretch found with a multiple of its period has the same ends.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(sizes: list[int]) -> Iterator[list[int]]:
    """Documents of similar length together, about ``GROUP_WORDS`` words in each group."""
    group, total = [], 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__):
        if group and total + sizes[i] > GROUP_WORDS:
            yield group
            group, total = [], 0
        group.append(i)
        total += sizes[i]
    if group:
        yield group


def runs_of_documents(documents: list[list[bytes]], least_words: int) -> list[np.ndarray]:
    """The runs of ``least_words`` or more in each list of words."""
    out = [np.empty((0, 3), np.int64)] * len(documents)
    for group in _groups([len(d) for d in documents]):
        number: dict[bytes, int] = {}
        sizes = np.array([len(documents[i]) for i in group])
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        words = np.empty(starts[-1], np.int64)
        for i, start, size in zip(group, starts.tolist(), sizes.tolist()):
            words[start:start + size] = [number.setdefault(w, len(number)) for w in documents[i]]
        words[starts[1:] - 1] = len(number) + np.arange(len(group))
        runs = repeated_stretches(words, int(sizes.max()))
        runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
        owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
        for i in np.unique(owner).tolist():
            out[group[i]] = runs[owner == i] - [starts[i], starts[i], 0]
    return out


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined, each run reduced to the first occurrence of its period."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, stop, period in runs.tolist():
            kept[start + period:stop] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least_words: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the runs of every whole text and reduce each to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (start and length in words,
    period; ordered by start, then period) and ``text``, the words that stay,
    joined by single spaces.  Words are divided by ASCII white space.  Runs may
    overlap; a word goes if any run holds it after that run's first period.

    A NULL, empty or blank text has no words, no runs and an empty text.  Every
    row gives one row, repeated ones too; an empty table gives none.  Other
    columns are not carried along.
    """
    def collapse(batches):
        run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for part in bounded_slices(batches, "text"):
            documents = [t.encode("utf-8").split() for t in texts(part, "text")]
            runs = runs_of_documents(documents, least_words)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(map(len, documents), pa.int64()),
                pa.array([[{"start": a, "length": b - a, "period": p} for a, b, p in r.tolist()] for r in runs], run_type),
                pa.array([_without_repeats(w, r).decode("utf-8") for w, r in zip(documents, runs)], pa.string()),
            ], names=["doc_id", "n_words", "runs", "text"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(collapse, f"doc_id long, n_words long, runs {RUNS}, text string"))
