"""Corrected orders in the fact, and quarantined orders kept out of it."""

from __future__ import annotations

import glob

from lakeshop import schemas
from lakeshop.operators.corrections import apply_corrections, order_corrections
from lakeshop.plans import analytics, storage
from lakeshop.session import checkpoint_root, local_path

FEED = ("orderId string, customerId string, orderDate timestamp_ntz, paymentMethod string, orderPlatform string, "
        "op string, feed_date date, batch_name string, line_no int")


def test_last_correction_replaces_the_order(spark):
    # Made-up orders: code, payment method and landing day of each row.
    sent = {"a": [("I", "UPI", 1), ("U", "Wallet", 2), ("U", None, 3), ("U", None, 3), ("u", "UPI", 4)],
            "b": [("U", "UPI", 1), (None, "Wallet", 2)], "c": [("U", "UPI", 1), ("U", "Wallet", 2)]}
    rows = ", ".join(
        f"('{o}', 'k', timestamp_ntz'2025-0{day}-03 10:00:00', {payment and repr(payment) or 'NULL'}, 'Website', "
        f"{op and repr(op) or 'NULL'}, date'2025-01-0{day}', 'f_{o}', {day})"
        for o, changes in sent.items() for op, payment, day in changes)
    names = ", ".join(c.split(" ")[0] for c in FEED.split(", "))
    feed = spark.sql(f"SELECT * FROM VALUES {rows} AS t({names})")
    corrections = order_corrections(feed)
    assert {r["order_id"]: r["corrections"] for r in corrections.collect()} == {"a": 2, "c": 1}
    fact = spark.createDataFrame([(o, "k", None, None, "UPI", "Website", 2025, 1, None) for o in "abc"],
                                 schemas.FACT_ORDERS)
    once = apply_corrections(fact, corrections)
    found = {r["order_id"]: (r["payment_method"], r["order_month"]) for r in once.collect()}
    assert found["a"] == (None, 3) and found["c"] == ("Wallet", 2) and found["b"][0] == "UPI"
    assert sorted(apply_corrections(once, corrections).collect()) == sorted(once.collect())


def test_only_good_orders_reach_the_fact(spark, small):
    pattern = f"{local_path(checkpoint_root(spark))}/lakeshop/quarantine-orders-*"
    before = set(glob.glob(pattern))
    bad = analytics.quarantine_orders(spark, small)
    (base,) = set(glob.glob(pattern)) - before
    fact = storage.read_parquet(spark, storage.join(base, "fact_orders"), schemas.FACT_ORDERS)
    feed = analytics._orders(spark, small)
    place = ["feed_date", "batch_name", "line_no"]
    good = feed.join(bad, place, "left_anti")
    assert bad.count() > 0
    assert ({r[0] for r in fact.select("order_id").collect()}
            == {r[0] for r in good.select("orderId").distinct().collect()})
