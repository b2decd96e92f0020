"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints that differ in at most ``radius`` bits agree entirely on one
of ``radius + 1`` blocks of bits.  The first level of the forest therefore
puts fingerprints at distance zero on a block into one shard, once for each
block.  Within a shard, a vantage-point tree divides the fingerprints by their
Hamming distance to one of them: by the triangle inequality a pair within the
radius lies on one side of the dividing distance or within the radius of it,
so both children hold the fingerprints near the boundary and no pair is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.arrow_batches import bounded_slices, texts
from lakeshop.llm.components import connected_components
from lakeshop.session import materialize

SEED = 42
LEAF = 256
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles.

    Letters A-Z are lower-cased and words are runs without ASCII white space.
    A bit is set if it is set in over half the XXH64 values of the shingles,
    repeated ones counted each time.  A text with fewer words is one shingle;
    one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = len(words) - shingle_words + 1
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:last].tolist(), ends[shingle_words - 1:].tolist())], dtype=np.uint64)
    # Count set bits in byte-wide lanes, 255 hashes at a time so that none overflows.
    padded = np.zeros(-(-last // 255) * 255, dtype=np.uint64)
    padded[:last] = hashes
    lanes = ((padded >> _SHIFTS) & _LANES).reshape(8, -1, 255).sum(axis=2, dtype=np.uint64)
    counts = lanes.astype("<u8").view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    shift, byte = np.nonzero(2 * counts > last)
    return sum(1 << int(b * 8 + s) for s, b in zip(shift, byte))


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and its ``fingerprint``, as a signed long; NULL text is empty."""
    def compute(batches):
        for part in bounded_slices(batches, "text"):
            prints = np.array([fingerprint(t, shingle_words) for t in texts(part, "text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(compute, "doc_id long, fingerprint long"))


def _leaf_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius``, fewer than there are rows.

    Each row is compared with the rows not reached yet, so a group of close
    fingerprints costs one comparison a member and not one a pair.
    """
    links = []
    waiting = np.arange(len(prints))
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(prints[waiting] ^ prints[at]) <= radius
            if near.any():
                found = waiting[near]
                links.extend((int(at), int(x)) for x in found)
                reached.extend(found.tolist())
                waiting = waiting[~near]
    return links


def vantage_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (pairs of positions) that connect fingerprints within ``radius`` bits.

    The pairs are true ones, and any two rows within the radius are connected
    by them, directly or through others.
    """
    links, open_nodes = [], [np.arange(len(prints))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= 1:
            continue
        if len(rows) <= 64:
            near = np.bitwise_count(prints[rows][:, None] ^ prints[rows][None, :]) <= radius
            if int(near.sum()) == len(rows):
                continue
        if len(rows) > LEAF:
            away = np.bitwise_count(prints[rows] ^ prints[rows[0]])
            middle = int(np.median(away))
            inner, outer = rows[away <= middle], rows[away.astype(np.int64) > middle - radius]
            if max(len(inner), len(outer)) <= 0.9 * len(rows):
                open_nodes += [inner, outer]
                continue
        links += [(int(rows[a]), int(rows[b])) for a, b in _leaf_links(prints[rows], radius)]
    return links


def _shard_links(radius: int):
    """Search shards that arrive one after another, ordered by ``block`` and ``key``."""
    def links_of(ids, prints):
        pairs = vantage_links(prints, radius)
        a, b = (np.array(side, dtype=np.int64) for side in (zip(*pairs) if pairs else ((), ())))
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    def search(batches):
        held = None
        for batch in batches:
            table = np.stack([batch.column(c).to_numpy(zero_copy_only=False)
                              for c in ("block", "key", "rep", "fingerprint")])
            held = table if held is None else np.concatenate([held, table], axis=1)
            cuts = np.flatnonzero((np.diff(held[:2], axis=1) != 0).any(axis=0)) + 1
            for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist()):
                if b - a > 1:
                    yield links_of(held[2, a:b], held[3, a:b].view(np.uint64))
            held = held[:, cuts[-1]:].copy() if len(cuts) else held
        if held is not None:
            yield links_of(held[2], held[3].copy().view(np.uint64))
    return search


def near_groups(docs: DataFrame, shingle_words: int, radius: int,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id that links lead to, a document's
    own if it has none.  Equal fingerprints are searched once, under their
    smallest id.  Repeated rows come back as often as they occur; an empty
    table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words, doc_id, text))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")))
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = F.array(*[
        F.struct(F.lit(i).cast("long").alias("block"),
                 F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("key"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))])
    shards = (distinct.select("rep", "fingerprint", F.explode(keys).alias("at"))
              .select("at.block", "at.key", "rep", "fingerprint"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (shards.repartition(partitions, "block", "key").sortWithinPartitions("block", "key")
             .mapInArrow(_shard_links(radius), "a long, b long"))
    components = connected_components(links)
    labels = (distinct.join(components, distinct["rep"] == components["node"], "left")
              .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
