"""Exact vector search against a brute-force version."""

from __future__ import annotations

import math
import random

from lakeshop.llm.topk_search import scaled_vectors, top_k


def test_search_equals_brute_force(spark):
    draw = random.Random(6)
    vectors = {i: [draw.gauss(0, 0.3) for _ in range(8)] for i in range(300)}
    vectors |= {i: [0.25] * 8 for i in range(300, 330)} | {330: [0.5, 0.5], 331: [0.1, 0.9], 332: [0.0] * 8}
    vectors |= {340: [1e6 + 1 / 256] * 8, 350: [1e6] * 8, 360: [-1e6] * 7 + [0.5]}  # beyond what floating point multiplies exactly
    odd = {400: None, 401: [None] * 8, 402: [float("nan")] * 8, 403: [float("inf")] + [0.1] * 7}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>").repartition(4)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    rows = scaled_vectors(table, "vec_id", "embedding", 256)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
             for r in top_k(rows, rows.where("vec_id % 10 = 0"), 5).collect()}
    expected = {}
    for q in [i for i in whole if i % 10 == 0]:
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(scored[:5], 1)}
    assert found == expected
    assert top_k(rows.limit(0), rows, 5).count() == 0
