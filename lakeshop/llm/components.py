"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.session import materialize


def _attach(edges: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the least node around ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = edges.join(least, "a")
    if keep_larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    else:
        linked = (linked.select(F.explode(F.array("a", "b")).alias("x"), F.col("m").alias("y"))
                  .where("x <> y"))
    return linked.distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Distributed union-find over the links ``a``-``b`` between long node ids.

    Returns one row per node that has a link to another node: ``node`` and
    ``component``, the smallest node that can be reached from it.  Repeated
    links, links given in both directions, self links and links holding a
    NULL are allowed; the latter two say nothing and are left out.

    Every pass joins all neighbours to the smallest node near them, first
    upwards and then downwards, until each component is a star around its
    smallest node.  A pass keeps no more links than there are, and the number
    of passes grows with the logarithm of the longest path.  Each pass is
    checkpointed, so a lost executor repeats one pass at most.
    """
    links = (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .select(F.least(a, b).cast("long").alias("a"), F.greatest(a, b).cast("long").alias("b"))
             .where("a <> b").distinct())
    links = materialize(links)
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        raised = _attach(both, keep_larger_only=True)
        lowered = _attach(raised.select(F.col("x").alias("a"), F.col("y").alias("b")),
                          keep_larger_only=False)
        links = materialize(lowered.select(F.col("y").alias("a"), F.col("x").alias("b")))
    members = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return members.union(roots)
