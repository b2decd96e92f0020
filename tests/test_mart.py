"""The mart's three ways of picking versions, on the worked fan-out case and
against a brute-force as-of pick."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakeshop.operators import mart as MA
from lakeshop.operators import scd2
from lakeshop.plans import analytics, jobs

OPEN = dt.datetime(9999, 12, 31)
D1 = dt.datetime(2025, 1, 1)
D2 = dt.datetime(2025, 1, 2)


def _case(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", dt.date(2025, 1, 1), "UPI", "Website", 1, 2025)],
        "order_id string, order_customer_id string, order_date date, payment_method string, "
        "order_platform string, order_month int, order_year int")
    details = spark.createDataFrame([("l1", "o1", "p1", 2)],
                                    "order_details_id string, order_id string, product_id string, product_quantity bigint")
    products = spark.createDataFrame([
        (1, "I", "p1", "Pen", "Acme", None, 99.0, "Books", None, D1, D2 - dt.timedelta(seconds=1), 0),
        (2, "U", "p1", "Pen", "Acme", None, 109.0, "Books", None, D2, OPEN, 1),
    ], scd2.PRODUCT_DIM.table)
    customers = spark.createDataFrame([
        (1, "I", "c1", None, None, None, "India", "Pune", None, D1, D2 - dt.timedelta(seconds=1), 0, "A", "B"),
        (2, "U", "c1", None, None, None, "India", "Agra", None, D2, OPEN, 1, "A", "B"),
    ], scd2.CUSTOMER_DIM.table)
    return orders, details, products, customers


def test_fan_out_golden_case(spark):
    o, d, p, c = _case(spark)
    expect = {"all": (4, 832.0), "current": (1, 218.0), "as_of": (1, 198.0)}
    for versions, (rows, revenue) in expect.items():
        m = MA.sales_mart(o, d, p, c, versions)
        got = m.agg(F.count(F.lit(1)), F.sum("total_revenue")).first()
        assert (got[0], got[1]) == (rows, revenue), versions
        assert m.columns == MA.MART_COLUMNS


def test_lines_meet_their_product_last(spark):
    plan = MA.sales_mart(*_case(spark), "all")._jdf.queryExecution().optimizedPlan().toString()
    last = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "product_id" in last


def test_asof_pick_matches_brute_force(spark):
    rng = random.Random(7)
    versions, pairs = [], []
    for k in range(30):
        starts = sorted(rng.sample(range(0, 60), rng.randint(1, 6)))
        for s in starts:
            versions.append((f"k{k}", D1 + dt.timedelta(days=s, hours=rng.choice([0, 5])), float(s)))
        for _ in range(8):
            day = None if rng.random() < 0.1 else (D1 + dt.timedelta(days=rng.randint(-5, 70))).date()
            pairs.append((f"k{k}", day))
    pairs.append(("missing", dt.date(2025, 1, 3)))
    vdf = spark.createDataFrame(versions, "k string, record_start_ts timestamp_ntz, product_price double")
    pdf = spark.createDataFrame(pairs, "k string, d date").distinct()
    got = {(r.k, r.d): r._v.product_price for r in MA.asof_pick(pdf, "k", "d", vdf, "k", ["product_price"]).collect()}

    expected = {}
    for k, d in set(pairs):
        vs = sorted((s, p) for kk, s, p in versions if kk == k)
        if not vs:
            continue
        if d is None:
            expected[(k, d)] = vs[0][1]
            continue
        end = dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1)
        before = [p for s, p in vs if s < end]
        expected[(k, d)] = before[-1] if before else vs[0][1]
    assert got == expected


def test_asof_mart_and_orphans_partition_the_fact_lines(spark, small):
    orphans = analytics.fact_orphans(spark, small).count()
    mart = jobs.sales_mart_as_of_frame(spark, small)
    lines = jobs.fact_order_details_frame(spark, small).count()
    assert orphans + mart.count() == lines
    assert mart.select("order_details_id").distinct().count() == mart.count()
