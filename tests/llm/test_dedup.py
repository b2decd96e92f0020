"""Exact and near deduplication against plain Python versions."""

from __future__ import annotations

import random
import re
import uuid

import pytest
import xxhash
from pyspark.sql import functions as F

from lakeshop.llm.components import connected_components
from lakeshop.llm.digest_index import DigestIndex
from lakeshop.llm.line_dedup import (
    BANDS, _distinct_lines, _lines, _marks, _may_be_similar, _signed, drop_repeated_lines)
from lakeshop.llm.simhash_groups import fingerprint, near_groups, vantage_links
from tests.llm.made_up import documents, odd_texts, sentence


def groups_of(n, links):
    """The smallest member of each node's component."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_components_match_union_find(spark):
    draw = random.Random(4)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    found = connected_components(spark.createDataFrame([*links, (None, 3), (5, None)], "a long, b long"))
    expected = groups_of(500, links)
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r["node"]: r["component"] for r in found.collect()} == {x: expected[x] for x in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def expected_keepers(texts):
    normal = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    best = {}
    for i, (t, n) in enumerate(zip(texts, normal)):
        best.setdefault(n, []).append((-len(t or ""), i))
    return [(min(best[n])[1], len(best[n])) for n in normal]


def test_exact_dedup_and_second_delivery(spark):
    texts = [*odd_texts(), "a b", "ab ", " a  b", "a\tb"]
    index = DigestIndex(spark, f"test_digests_{uuid.uuid4().hex}", buckets=3)
    found = {r["doc_id"]: r for r in index.add(documents(spark, texts)).collect()}
    assert [(found[i]["keep_id"], found[i]["group_size"]) for i in range(len(texts))] == expected_keepers(texts)
    assert all(r["kept"] == (r["keep_id"] == i) for i, r in found.items())
    later = spark.createDataFrame([(900, "a b"), (901, "never seen"), (902, "never  seen")], "doc_id long, text string")
    second = {r["doc_id"]: r["keep_id"] for r in index.add(later).collect()}
    assert second == {900: found[texts.index("a b")]["keep_id"], 901: 902, 902: 902}
    assert index.known().count() == len({r["text_sha256"] for r in found.values()}) + 1
    assert index.add(later.limit(0)).count() == 0
    spark.sql(f"DROP TABLE {index.table}")


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_all_pairs(spark):
    texts = odd_texts(2)
    prints = [plain_fingerprint(t, 4) for t in texts]
    assert [fingerprint(t or "", 4) for t in texts] == prints
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 12]
    found = near_groups(documents(spark, texts), 4, 12).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(groups_of(len(texts), links)))
    assert near_groups(documents(spark, texts).limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("spread", [2, 6, 40])
def test_vantage_trees_lose_no_link(spread):
    import numpy as np
    draw = random.Random(spread)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = []
    for _ in range(900):
        p = draw.choice(centres)
        for _ in range(draw.randint(0, spread)):
            p ^= 1 << draw.randrange(64)
        prints.append(p)
    near = [(i, j) for i in range(900) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = vantage_links(np.array(prints, dtype=np.uint64), 4)
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in found)
    assert groups_of(900, found) == groups_of(900, near)


def test_repeated_lines_go(spark):
    draw = random.Random(9)
    own = [sentence(draw, 30) for _ in range(60)]
    changed = own[0].split(" ")
    changed[11] = "altered"
    texts = [f"{own[0]}\n{own[1]}\nshort", f"{own[2]}\n{' '.join(changed)}\nshort\n{own[3]}", f"{own[1]}\n\n{own[4]}",
             own[3], None, "", f"{own[5]}\n{own[5]}", *own[6:]]
    found = {r["doc_id"]: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    kept = [found[i]["text"] for i in range(len(texts))]
    assert kept == [texts[0], f"{own[2]}\n{own[3]}", f"\n{own[4]}", "", None, "", own[5], *own[6:]]
    assert [found[i]["n_dropped"] for i in range(7)] == [0, 2, 1, 1, 0, 0, 1]
    assert found[0]["node"] == "n" and found[4]["n_lines"] == 0
    assert drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_short_repeated_lines_go(spark):
    texts = ["Subscribe now\nok\n\nred", "Subscribe now\n\nok\nblue", "謝謝\r\n\r\ngreen", "謝謝\r\n\r\nyellow"]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(4)] == [texts[0], "\nblue", texts[2], "\r\nyellow"]


def test_nearly_all_similar_lines_are_found(spark):
    """Half of the made-up lines have no spaces; each copy has characters changed until 0.8 is near."""
    draw = random.Random(21)

    def shingles(line):
        return {line[i:i + 5] for i in range(len(line) - 4)}

    texts, similar = [], []
    for n in range(300):
        line = sentence(draw, 12 + n % 40)
        line = line.replace(" ", "") if n % 2 else line
        copy = line[:3] + "x" + line[3:]
        while True:
            at = draw.randrange(len(copy))
            more = copy[:at] + "q" + copy[at + 1:]
            a, b = shingles(line), shingles(more)
            if len(a & b) < 0.8 * len(a | b):
                break
            copy = more
        a, b = shingles(line), shingles(copy)
        if len(a & b) >= 0.8 * len(a | b):
            similar.append(len(texts) + 1)
        texts += [line, copy]
    found = {r["doc_id"] for r in drop_repeated_lines(documents(spark, texts)).where("n_dropped = 1").collect()}
    assert len(similar) > 250 and found <= set(similar)
    assert len(found) >= 0.97 * len(similar)


def test_similar_lines_of_any_length_share_a_bucket(spark):
    """Made-up lines that lost their last character, and two that repeat one character."""
    draw = random.Random(4)
    lines = ["=" * 700, "=" * 900]
    for n in range(200):
        line = sentence(draw, 400)[:12 + n * n // 25]
        lines += [line, line[:-1]]
    docs = documents(spark, lines).select("doc_id", "text")
    distinct = _distinct_lines(_lines(docs))
    places = {r["id"]: int(r["place"]) // 10**10 for r in distinct.collect()}
    buckets = [set() for _ in lines]
    for row in _signed(_lines(docs), distinct).collect():
        buckets[places[row["id"]]].add(row["bucket"])
    assert all(0 < len(found) <= BANDS for found in buckets)
    assert sum(bool(a & b) for a, b in zip(buckets[::2], buckets[1::2])) >= 199


def test_large_group_of_near_lines_is_one(spark):
    draw = random.Random(3)
    line = sentence(draw, 40).split(" ")
    texts = []
    for i in range(60):
        copy = list(line)
        copy[i % 40] = f"word{i}"
        texts.append(" ".join(copy))
    found = drop_repeated_lines(documents(spark, [*texts, sentence(draw, 40)])).where("text <> ''")
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 60]


def test_parity_bits_only_rule_out_unlike_lines(spark):
    draw = random.Random(12)
    base = sentence(draw, 60).split(" ")
    lines = []
    for n in range(40):
        copy = list(base)
        for _ in range(n // 2):
            copy[draw.randrange(60)] = f"word{draw.randrange(999)}"
        lines.append(" ".join(copy))
    marked = _marks(spark.createDataFrame(list(enumerate(lines)), "id long, line string")).select("id", "marks.*")
    possible = {(r["a"], r["b"]) for r in marked.alias("x").join(marked.alias("y"), F.expr("x.id < y.id"))
                .where(_may_be_similar("x", "y")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).collect()}
    sets = [{line[i:i + 5] for i in range(len(line) - 4)} for line in lines]
    likeness = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for b in range(40) for a in range(b)}
    assert {pair for pair, s in likeness.items() if s >= 0.8} <= possible
    assert not any(likeness[pair] < 0.5 for pair in possible)
