"""Usual spellings against a plain search for words of one letter's difference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lakeshop.llm import spelling_variants
from lakeshop.llm.spelling_variants import spelling_forms
from tests.llm.made_up import documents, odd_texts


def expected_forms(vocabulary: dict[str, int]) -> set[tuple]:
    near, patterns = defaultdict(set), defaultdict(set)
    for word in vocabulary:
        for i in range(len(word)):
            patterns[word[:i] + "?" + word[i + 1:]].add(word)
            shorter = word[:i] + word[i + 1:]
            if shorter in vocabulary:
                near[word].add(shorter)
                near[shorter].add(word)
    for alike in patterns.values():
        for word in alike:
            near[word] |= alike - {word}
    form = {}
    for word, n in vocabulary.items():
        best = min(near[word], key=lambda w: (-vocabulary[w], w), default=None)
        if best and vocabulary[best] >= 10 * n:
            form[word] = best
    rows = set()
    for word, n in vocabulary.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), vocabulary.get(form.get(word))))
    return rows


@pytest.mark.parametrize("shard_words", [200, 100_000])
def test_forms_match_a_plain_search(spark, monkeypatch, shard_words):
    # With small shards, the half that most of these words share is spread over a grid.
    monkeypatch.setattr(spelling_variants, "SHARD_WORDS", shard_words)
    draw = random.Random(3)
    words = {"".join(draw.choices("aabé", k=draw.randint(7, 10))) for _ in range(500)}
    words |= {"aaaaaaa" + "".join(draw.choices("abÿ", k=draw.randint(0, 7))) for _ in range(300)}
    words |= {"a" * n for n in (7, 8, 9, 400, 401)}
    vocabulary = {w: draw.choice([2, 3, 25, 400, 7000]) for w in sorted(words)}
    found = spelling_forms(spark.createDataFrame(list(vocabulary.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == expected_forms(vocabulary)


def test_words_of_odd_texts(spark):
    texts = [*odd_texts(), "Übermut übermut ÜBERMUT", "Ärger-ärgerte Ärgerte × Ärgerte", "abcdefg1abcdefg"]
    counts = Counter(w for t in texts if t for w in re.findall(
        "[a-zÀ-ÿ]{7,}", re.sub("[A-Z]+", lambda m: m[0].lower(), t)))
    found = spelling_variants.spelling_variants(documents(spark, texts))
    assert {tuple(r) for r in found.collect()} == expected_forms({w: n for w, n in counts.items() if n > 1})
    assert spelling_variants.spelling_variants(documents(spark, [None, ""])).count() == 0
    assert spelling_variants.spelling_variants(documents(spark, ["x"]).limit(0)).count() == 0
