"""Small made-up tables for the tests, odd rows included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, node string, rank int"


def sentence(draw: random.Random, words: int) -> str:
    """An invented sentence from a small vocabulary."""
    syllables = ["ra", "mon", "ti", "lo", "ser", "van", "ke", "du", "pil", "o"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Texts with copies, near copies, empty, NULL, spaceless and very long ones."""
    draw = random.Random(seed)
    base = [sentence(draw, draw.randint(5, 60)) for _ in range(40)]
    near = [t.replace("ra", "ro", 1) for t in base[:10]]
    odd = [None, "", " \t\n", "x", "!", " ", "漢字かな" * 30, "a" * 30_000, " ".join(base * 40), "é́ ÀB\r\n\x0bc",
           "<|endoftext|> it's 'LL 12345", "👩‍🚀 ok"]
    return [*base, *near, *base[:5], *odd, *odd[:3]]


def documents(spark, texts):
    """A documents table with extra columns whose names operators use inside."""
    rows = [(i, t, "en", "made-up", 0, "n", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
