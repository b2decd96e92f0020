"""Runs of repeated words against a comparison at every distance."""

from __future__ import annotations

import random

from lakeshop.llm.periodic_runs import collapse_runs, runs_of_documents
from tests.llm.made_up import documents, odd_texts


def expected_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(3 * period, least):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((a, p, b) for (a, b), p in found.items())


def repetitive(draw: random.Random) -> list[bytes]:
    """Blocks of few different words, each repeated, with other words between."""
    words = []
    for _ in range(draw.randint(0, 6)):
        period = draw.choice([1, 2, 3, 7, 8, 9, 12, 15, 16, 17, 24, 31, 32, 33, 47, 48, 63])
        block = draw.choices(["a", "b", "c"][:draw.randint(1, 3)], k=period - 1) + [draw.choice("abx")]
        if draw.random() < 0.3:
            block = [*(block[:max(1, period // 5)] * period)[:period - 1], "d"]
        words += (block * 8)[:int(period * draw.choice([1, 2.5, 2.9, 3, 3.1, 4, 7]))]
        words += draw.choices(["u", "v", "w"], k=draw.randint(0, 4))
    return [w.encode() for w in words]


def test_runs_match_a_plain_comparison():
    draw = random.Random(11)
    texts = [repetitive(draw) for _ in range(200)]
    for least in (3, 24):
        found = runs_of_documents(texts, least)
        assert [[(a, p, b) for a, b, p in runs.tolist()] for runs in found] == [expected_runs(t, least) for t in texts]


def test_collapsed_texts(spark):
    draw = random.Random(2)
    texts = [*odd_texts(), "so it goes " * 9 + "\x0bon", *(" ".join(w.decode() for w in repetitive(draw)) for _ in range(40))]
    found = {r["doc_id"]: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        if len(words) > 5000:  # forty copies of a long passage
            assert (0, len(words), len(words) // 40) in {(r["start"], r["length"], r["period"]) for r in found[i]["runs"]}
            continue
        runs = expected_runs(words, 24)
        gone = {at for start, period, stop in runs for at in range(start + period, stop)}
        assert [(r["start"], r["period"], r["start"] + r["length"]) for r in found[i]["runs"]] == runs
        assert found[i]["text"] == b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        assert found[i]["n_words"] == len(words)
    assert collapse_runs(documents(spark, ["x"]).limit(0)).count() == 0
