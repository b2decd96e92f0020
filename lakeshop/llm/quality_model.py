"""Text quality scores from a generalised additive model with pairwise interactions.

Each text is described by a few numbers, such as its share of capitals or of
repeated lines.  The model has one table of log odds for every number and one
for each of the pairs that interact most.  They are learnt by boosting: a
shallow tree over a table's bins is fitted to what the model still gets wrong,
one table after the other, in many rounds.  Scoring a text looks up its bins
and adds the entries, so every table shows what its number contributes.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.arrow_batches import bounded_slices, texts

FEATURES = ["words", "word_length", "capitals", "digits", "symbols", "sentence_marks", "beyond_ascii", "doubled",
            "distinct_words", "commonest_word", "distinct_lines", "line_words", "unended_lines"]
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, RATE, DEPTH = 300, 100, 0.1, 2
PAIRS = 6
PRIOR_WEIGHT = 1.0


def _bytes_of(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode("ascii"), np.uint8)


CAPITALS, DIGITS, ENDS = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_of("0123456789"), _bytes_of(".,;:?'\"()-")
SYMBOLS = _bytes_of("!#$%&*+/<=>@[\\]^_`{|}~")


def describe(text: str) -> list[float]:
    """The ``FEATURES`` of one whole text; an empty one has zeros only."""
    raw = text.encode("utf-8")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    values = np.frombuffer(raw, np.uint8)
    count = np.bincount(values, minlength=256)
    size = max(1, sum(map(len, words)))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, frequency = len(words), Counter(words)
    return [np.log1p(n), size / n, count[CAPITALS].sum() / size, count[DIGITS].sum() / size, count[SYMBOLS].sum() / size,
            count[ENDS].sum() / size, count[128:].sum() / size, np.count_nonzero(values[1:] == values[:-1]) / size,
            len(frequency) / n, max(frequency.values()) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
            sum(not line.rstrip().endswith((b".", b"!", b"?")) for line in lines) / len(lines)]


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """A shallow regression tree over the bins of one feature, written out as a table."""
    total, mass = gradient.sum(), weight.sum() + PRIOR_WEIGHT
    left, left_mass = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1] + PRIOR_WEIGHT
    gain = left ** 2 / left_mass + (total - left) ** 2 / (mass - left_mass + PRIOR_WEIGHT)
    if depth == 0 or len(gain) == 0 or gain.max() <= total * total / mass + 1e-9:
        return np.full(len(gradient), total / mass)
    at = int(gain.argmax()) + 1
    return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The tree over the bins of two features that cuts each of them once, as a table.

    Both cuts are chosen together, since neither alone may be of use.
    """
    def four(values):
        sums = values.cumsum(0).cumsum(1)
        low = sums[:-1, :-1]
        right, below = sums[:-1, -1:] - low, sums[-1:, :-1] - low
        return np.stack([low, right, below, sums[-1, -1] - low - right - below])

    g, w = four(gradient), four(weight) + PRIOR_WEIGHT
    a, b = np.unravel_index((g ** 2 / w).sum(axis=0).argmax(), g.shape[1:])
    leaves = (g[:, a, b] / w[:, a, b]).reshape(2, 2)
    rows, columns = (np.arange(PAIR_BINS) > cut for cut in (a, b))
    return leaves[rows.astype(int)][:, columns.astype(int)]


def _gain(gradient: np.ndarray, weight: np.ndarray, tree: np.ndarray) -> float:
    return float((gradient * tree - weight * tree ** 2 / 2).sum())


class AdditiveModel:
    """Log odds as a sum of looked-up entries: one per feature and one per pair of features."""

    def __init__(self, start: float = 0.0):
        self.start = start
        self.edges: list[np.ndarray] = []
        self.tables: list[tuple[tuple[int, ...], np.ndarray]] = []

    @staticmethod
    def _cells(bins: np.ndarray, columns: tuple[int, ...]) -> np.ndarray:
        """The place of every row in the flat table of one or two features."""
        if len(columns) == 1:
            return bins[:, columns[0]]
        a, b = (bins[:, c] * PAIR_BINS // BINS for c in columns)
        return a * PAIR_BINS + b

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows of features and their labels, 0 or 1."""
        rate = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(rate / (1 - rate)))
        self.edges = [np.quantile(x[:, i], np.arange(1, BINS) / BINS) for i in range(x.shape[1])]
        bins, margin = self._bins(x), np.full(len(y), self.start)

        def errors(columns):
            p = 1 / (1 + np.exp(-margin))
            shape = (BINS,) if len(columns) == 1 else (PAIR_BINS, PAIR_BINS)
            cells = self._cells(bins, columns)
            return cells, [np.bincount(cells, v, minlength=np.prod(shape)).reshape(shape) for v in (y - p, p * (1 - p))]

        def boost(chosen, rounds):
            tables = {columns: 0.0 for columns in chosen}
            for _ in range(rounds):
                for columns in chosen:
                    cells, (gradient, weight) = errors(columns)
                    step = RATE * (_tree if len(columns) == 1 else _quadrants)(gradient, weight)
                    tables[columns] = tables[columns] + step
                    margin[:] += step.ravel()[cells]
            self.tables += [(columns, table.ravel()) for columns, table in tables.items()]

        boost([(i,) for i in range(x.shape[1])], ROUNDS)
        found = {}
        for pair in combinations(range(x.shape[1]), 2):
            _, (gradient, weight) = errors(pair)
            found[pair] = _gain(gradient, weight, _quadrants(gradient, weight))
        boost(sorted(found, key=lambda pair: (-found[pair], pair))[:PAIRS], PAIR_ROUNDS)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        margin = np.full(len(x), self.start)
        if self.tables:
            bins = self._bins(x)
            for columns, table in self.tables:
                margin += table[self._cells(bins, columns)]
        return 1 / (1 + np.exp(-margin))


def _described(docs: DataFrame, doc_id: str, text: str, output: str, columns) -> DataFrame:
    """Run ``columns`` on the features of bounded slices of the documents."""
    def describe_all(batches):
        for part in bounded_slices(batches, "text"):
            x = np.array([describe(t) for t in texts(part, "text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), columns(x)], names=["doc_id", output.split(" ")[0]])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(describe_all, f"doc_id long, {output}"))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 20_000,
                doc_id: str = "doc_id", text: str = "text") -> AdditiveModel:
    """Learn ``label`` (0 or 1) of the documents that ``labels`` names.

    At most ``most_rows`` labelled ids are used, those with the smallest hashes,
    with the whole texts of their documents.  Their features alone are brought
    to the driver.  NULL labels are passed over.  Without any labelled document
    the model gives every text 0.5.
    """
    chosen = (labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).cast("long").alias("labelled_id"))
              .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_rows))
    known = {r["labelled_id"]: r["label"] for r in chosen.collect()}
    if not known:
        return AdditiveModel()
    ids = docs.sparkSession.createDataFrame([(i,) for i in known], "labelled_id long")
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = named.join(F.broadcast(ids), named["doc_id"] == ids["labelled_id"], "left_semi")
    rows = sorted((r["doc_id"], *r["features"]) for r in _described(
        named, "doc_id", "text", "features array<double>", lambda x: pa.array(x.tolist(), pa.list_(pa.float64()))).collect())
    if not rows:
        return AdditiveModel()
    return AdditiveModel().fit(np.array([r[1:] for r in rows]), np.array([known[r[0]] for r in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text has label 1, for every row.

    Whole texts are read.  NULL counts as empty; empty texts are scored like any
    other.  Repeated rows get equal scores, an empty table gives no rows, and
    other columns are not carried along.
    """
    return _described(docs, doc_id, text, "score double", lambda x: pa.array(model.score(x), pa.float64()))
