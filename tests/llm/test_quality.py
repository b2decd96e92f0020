"""Quality scores: accuracy on documents that were not learnt from, and odd input."""

from __future__ import annotations

import random

import numpy as np

from lakeshop.llm.quality_model import AdditiveModel, fit_quality, score_quality
from tests.llm.made_up import documents, odd_texts, sentence


def noisy(draw: random.Random, text: str) -> str:
    """The text as an invented junk page might have it."""
    return draw.choice([lambda t: t.upper().replace(" ", "!! "), lambda t: "\n".join([t[:40]] * 9),
                        lambda t: t.replace(" ", " $$$ "), lambda t: " ".join(t.split()[:3] * 20)])(text)


def test_held_out_accuracy(spark):
    draw = random.Random(8)
    good = [sentence(draw, draw.randint(8, 80)).capitalize() + "." for _ in range(300)]
    texts = [noisy(draw, t) if i % 3 == 0 else t for i, t in enumerate(good)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(1, None), (999, 1)],
                                   "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    right = [(found[i] >= 0.5) == (i % 3 > 0) for i in range(1, 300, 2)]
    assert np.mean(right) >= 0.95


def test_pairs_of_features_are_learnt():
    # Neither feature alone says anything about the label.
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel().fit(x[:1000], y[:1000])
    assert np.mean((model.score(x[1000:]) > 0.5) == y[1000:]) > 0.9


def test_odd_texts_and_missing_labels(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scores = [r["score"] for r in score_quality(docs, fit_quality(docs, labels)).orderBy("doc_id").collect()]
    assert len(scores) == len(texts) and all(0 < s < 1 for s in scores)
    by_text = dict(zip(texts, scores))
    assert all(by_text[t] == s for t, s in zip(texts, scores)) and by_text[None] == by_text[""]
    untaught = fit_quality(docs, labels.limit(0))
    assert {r["score"] for r in score_quality(docs, untaught).collect()} == {0.5}
    assert score_quality(docs.limit(0), untaught).count() == 0
