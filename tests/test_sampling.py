"""Samplers: exact sizes, independence from partitioning, and distributions
within their statistical allowance."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lakeshop.operators import retail as RT
from lakeshop.operators import sampling as SA
from lakeshop.plans import jobs


def _ids(spark, n, parts):
    return spark.range(n).repartition(parts).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("k"))


def test_exact_fraction_size_and_partitioning(spark):
    for n in (1, 7, 250, 5003):
        a = {r.k for r in SA.sample_exact_fraction(_ids(spark, n, 1), "k", 0.02, seed=3).collect()}
        b = {r.k for r in SA.sample_exact_fraction(_ids(spark, n, 16), "k", 0.02, seed=3).collect()}
        assert len(a) == max(1, math.floor(n * 0.02))
        assert a == b
    assert SA.sample_exact_fraction(_ids(spark, 0, 1), "k", 0.02, seed=3).count() == 0


def test_exact_fraction_per_group(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("g"))
    got = SA.sample_exact_fraction(df, "k", 0.05, seed=1, group=["g"]).groupBy("g").count().collect()
    assert sorted((r.g, r["count"]) for r in got) == [(0, 50), (1, 50), (2, 50)]


def test_weighted_sample_shares(spark):
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    items = spark.createDataFrame(list(weights.items()), "k string, w double")
    n = 20000
    draws = SA.weighted_sample(spark, items, "k", "w", n, seed=5)
    counts = {r.k: r["count"] for r in draws.groupBy("k").count().collect()}
    assert sum(counts.values()) == n and draws.select("draw").distinct().count() == n
    for k, p in weights.items():
        assert abs(counts[k] / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_weighted_sample_per_group_distinct_and_first_picks(spark):
    items = spark.createDataFrame([(f"p{i}", 1.0 / (i + 1)) for i in range(20)], "k string, w double")
    total = sum(1.0 / (i + 1) for i in range(20))
    groups = spark.range(4000).select(F.col("id").cast("string").alias("g"), (F.col("id") % 5 + 1).alias("n"))
    picks = SA.weighted_sample_per_group(groups, "g", "n", items, "k", "w", seed=9).collect()
    per = {}
    for r in picks:
        per.setdefault(r.g, []).append((r.pick, r.k))
    assert len(per) == 4000
    for g, ps in per.items():
        assert sorted(p for p, _ in ps) == list(range(1, int(g) % 5 + 2))
        assert len({k for _, k in ps}) == len(ps)
    first = {}
    for ps in per.values():
        k = dict(ps)[1]
        first[k] = first.get(k, 0) + 1
    for i in range(20):
        p = (1.0 / (i + 1)) / total
        assert abs(first.get(f"p{i}", 0) - 4000 * p) <= 4 * math.sqrt(4000 * p * (1 - p))


def test_weighted_sample_per_group_deals_rows_by_number(spark, capsys):
    """Draws are sent between tasks under numbers, not under the groups' own keys; a repeated group draws once."""
    items = spark.createDataFrame([(f"p{i}", 1.0 + i) for i in range(9)], "k string, w double")
    groups = spark.createDataFrame([("once", 2), ("twice", 1), ("twice", 3)], "g string, n int")
    found = SA.weighted_sample_per_group(groups, "g", "n", items, "k", "w", seed=4)
    picks = [tuple(r) for r in found.collect()]
    assert sorted((g, pick) for g, pick, _ in picks) == [("once", 1), ("once", 2), ("twice", 1), ("twice", 2), ("twice", 3)]
    assert len({(g, item) for g, _, item in picks}) == 5
    capsys.readouterr()
    found.explain()
    assert "hashpartitioning(g#" not in capsys.readouterr().out


def test_weighted_category_shares(spark):
    n = 20000
    df = spark.range(n).select(F.col("id").cast("string").alias("k"))
    got = SA.assign_weighted_category(df, "k", RT.PAYMENT_WEIGHTS, "pay", seed=2).groupBy("pay").count().collect()
    counts = {r.pay: r["count"] for r in got}
    for label, p in RT.PAYMENT_WEIGHTS.items():
        assert abs(counts.get(label, 0) / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_repricing_stays_in_band_with_exact_counts(spark, medium):
    records = jobs.parse_product_files(spark, medium)
    out = RT.reprice_by_category(records, 0.05, seed=4)
    low, high = RT.reprice_band("productCategory")
    bad = out.where((F.col("price") < F.greatest(F.lit(1.0), F.col("old_price") * (1 + low)) - 0.005)
                    | (F.col("price") > F.greatest(F.lit(1.0), F.col("old_price") * (1 + high)) + 0.005))
    assert bad.count() == 0
    current = RT.current_products_on(records).where(F.col("price").isNotNull())
    n = {r.change_date: r["count"] for r in current.groupBy("change_date").count().collect()}
    got = {r.change_date: r["count"] for r in out.groupBy("change_date").count().collect()}
    assert got == {d: max(1, math.floor(c * 0.05)) for d, c in n.items()}
    assert all(d.weekday() == 5 for d in got)


def test_weighted_sample_per_group_takes_every_item_if_asked(spark):
    """One rare product among few, and as many picks as there are products."""
    items = spark.createDataFrame([("cheap", 500.0), ("usual", 400.0), ("rare", 1.0)], "k string, w double")
    groups = spark.range(200).select(F.col("id").cast("string").alias("g"), F.lit(3).alias("n"))
    picks = SA.weighted_sample_per_group(groups, "g", "n", items, "k", "w", seed=2).collect()
    assert len(picks) == 600 and len({(r.g, r.k) for r in picks}) == 600 and len({(r.g, r.pick) for r in picks}) == 600
