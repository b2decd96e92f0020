"""Reproducible sampling on executors.

Every draw is a pure function of a seed and row keys (see
:mod:`lakeshop.functions.random`), so results do not depend on
partitioning.

* Exact-size sampling ranks rows by their uniform value.  Rows are placed
  in order-preserving buckets of that value; the small table of bucket
  sizes tells which buckets are taken whole and which single bucket is cut,
  and only that bucket is ranked.
* Weighted draws with replacement invert the cumulative weight.  Weights
  are turned into integers so the cumulative intervals tile the total
  exactly; a draw finds its row with an equi-join on a grid cell of the
  total plus an interval test, so each draw meets about two candidates.
* Weighted sampling without replacement per group keeps the first distinct
  rows of a with-replacement sequence, which is exactly successive sampling
  proportional to weight among the rows not yet picked; groups still short
  draw again in further rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.functions.random import pick_weighted, uniform
from lakeshop.operators import transforms as X
from lakeshop.session import materialize

_UNITS = float(2 ** 62)


def sample_exact_fraction(df: DataFrame, key: str | list[str], rate: float, seed: int,
                          group: list[str] | None = None, buckets: int = 1024) -> DataFrame:
    """Exactly ``max(1, floor(n * rate))`` rows per group, without replacement.

    An empty group gives no rows.  Which rows are taken depends only on the
    seed and the keys.
    """
    group = list(group or [])
    keys = [key] if isinstance(key, str) else list(key)
    tagged = df.withColumn("_u", uniform(seed, "sample", *keys)).withColumn(
        "_b", F.floor(F.col("_u") * F.lit(buckets)).cast("int"))
    sizes = tagged.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    gw = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    ow = gw.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bounds = sizes.select(
        *group, "_b", "_cnt",
        F.coalesce(F.sum("_cnt").over(ow), F.lit(0)).alias("_before"),
        F.greatest(F.lit(1), F.floor(F.sum("_cnt").over(gw.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)) * F.lit(float(rate)))).alias("_k"),
    ).where(F.col("_before") < F.col("_k"))
    joined = tagged.join(F.broadcast(bounds), [*group, "_b"], "inner")
    whole = joined.where(F.col("_before") + F.col("_cnt") <= F.col("_k"))
    cut = joined.where(F.col("_before") + F.col("_cnt") > F.col("_k"))
    rank = Window.partitionBy(*group, "_b").orderBy("_u", *keys)
    cut = cut.withColumn("_r", F.row_number().over(rank)).where(
        F.col("_r") <= F.col("_k") - F.col("_before")).drop("_r")
    return whole.unionByName(cut).drop("_u", "_b", "_cnt", "_before", "_k")


def cumulative_intervals(items: DataFrame, key: str, weight: str, buckets: int = 256) -> DataFrame:
    """Give each row an integer interval ``[_lo, _hi)`` of the cumulative weight.

    Integer weights are the row's share of the total in units of 2^-62, so
    intervals tile ``[0, total)`` exactly.  Rows with no or non-positive
    weight get no interval.
    """
    positive = items.where(F.col(weight) > 0)
    total = positive.select(F.sum(weight)).scalar()
    units = F.floor(F.col(weight) / total * F.lit(_UNITS)).cast("long")
    tagged = positive.withColumn("_w", units).where(F.col("_w") > 0).withColumn(
        "_bk", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    sizes = tagged.groupBy("_bk").agg(F.sum("_w").alias("_bw"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bw").over(
        Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_bw")
    within = Window.partitionBy("_bk").orderBy(key)
    running = F.sum("_w").over(within.rowsBetween(Window.unboundedPreceding, 0))
    out = (tagged.join(F.broadcast(offsets), "_bk")
           .withColumn("_hi", F.col("_off") + running)
           .withColumn("_lo", F.col("_hi") - F.col("_w"))
           .drop("_bk", "_off"))
    return out


def _cell(x: Column, total: int, cells: int) -> Column:
    return F.least(F.floor(x.cast("double") / F.lit(float(total)) * F.lit(float(cells))),
                   F.lit(cells - 1)).cast("long")


class WeightedItems:
    """Items prepared for weighted lookups: intervals exploded over grid cells.

    The grid has as many cells as items, so a cell meets about two items;
    a heavy item spans many cells instead of crowding one.
    """

    def __init__(self, items: DataFrame, key: str, weight: str, keep: list[str] | None = None):
        self.key = key
        self.keep = list(keep or [])
        iv = cumulative_intervals(items, key, weight).select(key, *self.keep, "_lo", "_hi")
        iv = materialize(iv)
        stats = iv.agg(F.max("_hi").alias("t"), F.count(F.lit(1)).alias("c")).first()
        self.total = int(stats.t or 0)
        self.cells = max(1, int(stats.c or 0))
        self.empty = self.total <= 0
        self.exploded = iv.withColumn("_cell", F.explode(F.sequence(
            _cell(F.col("_lo"), self.total or 1, self.cells),
            _cell(F.col("_hi") - 1, self.total or 1, self.cells))))

    def pick(self, draws: DataFrame, u: str) -> DataFrame:
        """Draw rows with the item whose interval holds ``u * total``."""
        if self.empty:
            return draws.join(self.exploded.select(self.key, *self.keep), F.lit(False), "inner")
        point = F.least(F.floor(F.col(u) * F.lit(float(self.total))).cast("long"), F.lit(self.total - 1))
        d = draws.withColumn("_x", point).withColumn("_cell", _cell(F.col("_x"), self.total, self.cells))
        joined = d.join(self.exploded, "_cell", "inner").where(
            (F.col("_lo") <= F.col("_x")) & (F.col("_x") < F.col("_hi")))
        return joined.drop("_cell", "_x", "_lo", "_hi")


def pick_by_weight(draws: DataFrame, u: str, items: DataFrame, key: str, weight: str,
                   keep: list[str] | None = None) -> DataFrame:
    """For each draw row, the item whose cumulative interval holds ``u * total``."""
    return WeightedItems(items, key, weight, keep).pick(draws, u)


def weighted_sample(spark, items: DataFrame, key: str, weight: str, n: int, seed: int) -> DataFrame:
    """``n`` independent draws with replacement, in proportion to ``weight``."""
    draws = spark.range(1, n + 1).select(F.col("id").alias("draw")).withColumn(
        "_u", uniform(seed, "weighted-draw", "draw"))
    return pick_by_weight(draws, "_u", items, key, weight).select("draw", key)


def weighted_sample_per_group(groups: DataFrame, group: str, k: str, items: DataFrame, key: str,
                              weight: str, seed: int) -> DataFrame:
    """Per group, ``min(k, m)`` distinct items drawn successively by weight.

    Each round draws with replacement for the groups still short; a group's
    picks are its first distinct items in draw order.  Only short groups go on
    to the next round, which draws twice as often, so that even a rare item
    comes up after few rounds.
    """
    # Draws are many rows, so they carry numbers in place of groups' and items' own keys.
    named_items = materialize(items.select(key, weight).withColumn("_item", F.monotonically_increasing_id()))
    prepared = WeightedItems(named_items, key, weight, keep=["_item"])
    m = prepared.exploded.select("_item").distinct().count()
    need = groups.groupBy(group).agg(F.max(F.least(F.col(k).cast("long"), F.lit(m))).alias("_need")).where(F.col("_need") > 0)
    named_groups = materialize(need.withColumn("_group", F.monotonically_increasing_id()))
    short = named_groups
    order = Window.partitionBy("_group").orderBy("_seq")
    held, complete, drawn, times = None, None, F.lit(0).cast("long"), 2
    while True:
        until = drawn + F.col("_need") * times + 4
        draws = (short.withColumn("_seq", F.explode(F.sequence(drawn + 1, until)))
                 .withColumn("_u", uniform(seed, "per-group-draw", group, "_seq"))
                 .select("_group", "_need", "_seq", "_u"))
        hits = prepared.pick(draws, "_u").select("_group", "_need", "_seq", "_item")
        hits = hits if held is None else held.unionByName(hits)
        # All that follows is done per group, where this puts the rows.
        firsts = hits.repartition("_group").groupBy("_group", "_need", "_item").agg(F.min("_seq").alias("_seq"))
        picked = materialize(firsts.withColumn("_have", F.count(F.lit(1)).over(Window.partitionBy("_group"))))
        finished = (picked.where(F.col("_have") >= F.col("_need")).withColumn("pick", F.row_number().over(order))
                    .where(F.col("pick") <= F.col("_need")).select("_group", F.col("pick").cast("int"), "_item"))
        complete = finished if complete is None else complete.unionByName(finished)
        held = picked.where(F.col("_have") < F.col("_need")).drop("_have")
        if held.isEmpty():
            found = (complete.join(X.pack_ids(named_items.select("_item", key)), "_item")
                     .join(X.pack_ids(named_groups.select("_group", group)), "_group"))
            return X.unpack_ids(found.select(group, "pick", key))
        short = named_groups.join(held.select("_group").distinct(), "_group", "left_semi")
        drawn, times = until, times * 2


def assign_weighted_category(df: DataFrame, key: str, weights: dict, name: str, seed: int) -> DataFrame:
    """Label each row from a weighted list, by a uniform value of its key."""
    return df.withColumn(name, pick_weighted(uniform(seed, name, key), weights))
