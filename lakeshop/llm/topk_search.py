"""Exact nearest-vector search that selects each k-th score from histograms.

The scores of a query are never all kept.  One pass over the vectors counts
how many scores fall into each of a number of coarse ranges; the range that
holds the k-th best score is then cut finer, until that score is known
exactly.  A last pass returns the vectors that reach it, ties broken by the
smaller id.

Queries are taken in blocks of a fixed number, each sent to every task, so
what is broadcast does not grow with the data.  The vectors are not shuffled;
only counts and winners are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.session import materialize, workspace

BINS = 1024
QUERY_BLOCK = 2048
ROW_BLOCK = 1024
EXACT_FLOAT = 2.0 ** 53
NO_SCORE = -(1 << 62)
MATCHES = "query_id long, rank int, vec_id long, score long"


def scaled_vectors(rows: DataFrame, vec_id: str, vector: str, scale: float) -> DataFrame:
    """Ids and vectors as whole numbers, ``floor(scale * x)`` with ``x`` as double.

    Rows without an id, and vectors that are NULL or hold a NULL, NaN or
    infinite component, are left out.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("double"))
    return (rows.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).where(finite)
            .select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("v")))


def _score_blocks(batches, q_ids: np.ndarray, q: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row ids and their scores against all queries, as whole numbers; a query's own row scores ``NO_SCORE``.

    Long rows, whose scores floating point might round, are multiplied as integers.
    """
    longest = np.sqrt((q * q).sum(axis=1)).max()
    for batch in batches:
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        flat = batch.column("v").flatten().to_numpy(zero_copy_only=False)
        rows = flat.reshape(len(ids), q.shape[1])
        for at in range(0, len(ids), ROW_BLOCK):
            own, some = ids[at:at + ROW_BLOCK], rows[at:at + ROW_BLOCK]
            long = np.sqrt((some * some).sum(axis=1)) * longest + 1 >= EXACT_FLOAT
            scores = (np.where(long[:, None], 0, some) @ q.T).astype(np.int64)
            if long.any():
                scores[long] = some[long].astype(np.int64) @ q.T.astype(np.int64)
            scores[own[:, None] == q_ids[None, :]] = NO_SCORE
            yield own, scores


def _histogram(q_ids, q, low: np.ndarray, width: int, k: int):
    """Counts of scores by range, each task's ``k`` highest ranges only.

    What a task leaves out lies below its own k-th best score and so below
    the k-th best of all.
    """
    def count(batches):
        total = np.zeros((len(q_ids), BINS + 1), dtype=np.int64)
        base = np.arange(len(q_ids)) * (BINS + 1)
        for _, scores in _score_blocks(batches, q_ids, q):
            held = scores >= low
            cells = (np.minimum(scores - low >> width.bit_length() - 1, BINS) + base)[held]
            total += np.bincount(cells, minlength=total.size).reshape(total.shape)
        above = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
        query, bins = np.nonzero((total > 0) & (above < k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(q_ids[query]), pa.array(bins), pa.array(total[query, bins])],
            names=["query_id", "bin", "n"])
    return count


def _winners(q_ids, q, floor: np.ndarray, k: int):
    """Each task's ``k`` best rows of those that reach the query's k-th score."""
    def select(batches):
        kept = [np.empty((0,), np.int64)] * 3

        def trim(query, ids, score):
            order = np.lexsort((ids, -score, query))
            query, ids, score = query[order], ids[order], score[order]
            top = np.arange(len(query)) - np.searchsorted(query, query) < k
            return [query[top], ids[top], score[top]]

        for ids, scores in _score_blocks(batches, q_ids, q):
            row, query = np.nonzero(scores >= floor)
            found = [query, ids[row], scores[row, query]]
            kept = trim(*(np.concatenate(pair) for pair in zip(kept, found)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(q_ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])],
            names=["query_id", "vec_id", "score"])
    return select


def _search_block(vectors: DataFrame, block: list, k: int, longest: float) -> DataFrame:
    q_ids = np.array([r["vec_id"] for r in block], dtype=np.int64)
    q = np.array([r["v"] for r in block], dtype=np.float64).reshape(len(block), -1)
    reach = float(np.sqrt((q * q).sum(axis=1)).max()) * longest + 1
    if reach >= -NO_SCORE // 2:
        raise ArithmeticError("vector components are too large for scores of 64 bits")
    low = np.full(len(block), -int(reach) - 1)
    width = 1
    while width * BINS <= 2 * reach + 2:
        width *= BINS
    at = {v: i for i, v in enumerate(q_ids.tolist())}
    downwards = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while width:
        ranges = (vectors.mapInArrow(_histogram(q_ids, q, low, width, k), "query_id long, bin long, n long")
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
                  .withColumn("reached", F.sum("n").over(downwards))
                  .where(F.col("reached") >= k)
                  .groupBy("query_id").agg(F.max("bin").alias("bin")))
        for r in ranges.toLocalIterator():
            low[at[r["query_id"]]] += r["bin"] * width
        width //= BINS
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(_winners(q_ids, q, low, k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query.

    Both tables hold ``vec_id`` and ``v``, as :func:`scaled_vectors` returns
    them; ids are distinct.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``.  Equal scores go to the smaller id.  A query is compared
    with all vectors of its own length but the row that bears its id, and has
    fewer than ``k`` results if there are fewer such rows.  Without queries or
    vectors the result is empty.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors)
    out = workspace(spark, "top-k")
    spark.createDataFrame([], MATCHES).write.parquet(out)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    for lengths in vectors.groupBy(F.size("v").alias("n")).agg(F.max(norm).alias("longest")).collect():
        same = vectors.where(F.size("v") == lengths["n"])
        asked = queries.where(F.size("v") == lengths["n"]).toLocalIterator()
        while lengths["n"] and (block := list(islice(asked, QUERY_BLOCK))):
            _search_block(same, block, k, lengths["longest"]).write.mode("append").parquet(out)
    return spark.read.schema(MATCHES).parquet(out)
