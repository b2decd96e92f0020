"""Constraint checks and the type-2 integrity sweep against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from lakeshop.operators import quality as Q


def test_primary_key_check(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",), (None,)], "k string")
    got = sorted(((r.key_value, r.rows, r.reason) for r in Q.check_primary_key(df, "k", "t").collect()), key=str)
    assert got == sorted([(None, 2, "null"), ("a", 2, "duplicate")], key=str)


def test_integrity_overlaps_match_pair_count(spark):
    rng = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    rows, sk = [], 0
    for k in range(40):
        for _ in range(rng.randint(1, 6)):
            sk += 1
            s = base + dt.timedelta(days=rng.randint(0, 20))
            e = s + dt.timedelta(days=rng.randint(-3, 8))
            rows.append((f"k{k}", sk, s, e, rng.choice([0, 1])))
    df = spark.createDataFrame(rows, "customer_id string, customer_sk long, record_start_ts timestamp_ntz, "
                                     "record_end_ts timestamp_ntz, active_flag int")
    got = {r.customer_id: (r.active_versions, r.inverted, r.overlaps)
           for r in Q.scd2_integrity_report(df, "customer_id", "customer_sk").collect()}
    expected = {}
    for k, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        vs = list(grp)
        active = sum(v[4] for v in vs)
        inverted = sum(1 for v in vs if v[3] < v[2])
        valid = [v for v in vs if v[3] >= v[2]]
        overlaps = sum(1 for a, b in itertools.combinations(valid, 2) if a[2] <= b[3] and b[2] <= a[3])
        if active > 1 or inverted or overlaps:
            expected[k] = (active, inverted, overlaps)
    assert got == expected


def test_quarantine_reasons_in_rule_order(spark):
    df = spark.createDataFrame([(None, 0), ("x", 5), ("y", None)], "k string, q int")
    good, bad = Q.quarantine(df, [("null_key", F.col("k").isNull()),
                                  ("bad_quantity", F.col("q").isNull() | (F.col("q") < 1))])
    assert [r.k for r in good.collect()] == ["x"]
    assert sorted(((r.k, tuple(r.reasons)) for r in bad.collect()), key=str) == sorted(
        [(None, ("null_key", "bad_quantity")), ("y", ("bad_quantity",))], key=str)
