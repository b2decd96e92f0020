"""The initial load with its order history, and the account of a load by landing date."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshop.plans import daily, jobs
from lakeshop.plans.warehouse import Warehouse
from lakeshop.session import workspace

HISTORY = """
WITH o AS (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY feed_date, batch_name, line_no) = 1),
l AS (SELECT * FROM order_line_feed
      QUALIFY row_number() OVER (PARTITION BY orderDetailId ORDER BY feed_date, batch_name, line_no) = 1)
SELECT o.orderId, any_value(o.customerId), any_value(o.paymentMethod), CAST(any_value(o.orderDate) AS DATE),
       count(l.orderId), sum(l.Quantity)
FROM o LEFT JOIN l ON l.orderId = o.orderId GROUP BY o.orderId
"""


def test_account_equals_loading_day_by_day(spark, medium):
    feeds = jobs.bronze(spark, medium)
    busy = feeds.customers.where("op IN ('U', 'D')").groupBy("customerId").agg(F.collect_set("feed_date").alias("days"))
    days = sorted(busy.orderBy(F.size("days").desc(), "customerId").first()["days"])[:2]
    b = feeds.restrict(["2025-01-01", "2025-01-04", *days])
    account = {r["feed_date"]: r for r in jobs.load_account(spark, b).collect()}
    wh = Warehouse(spark, workspace(spark, "test-account"))
    active = {which: set() for which in wh.dims}
    size = dict.fromkeys([*wh.dims, "orders", "order_details"], 0)
    for day in sorted(account):
        one = b.restrict([day])
        for which, feed in (("customer", "customers"), ("product", "products")):
            wh.merge_dimension(which, daily.silver_frame(one, feed))
            versions = wh.dimension(which).select(f"{which}_sk", "active_flag").collect()
            now = {r[0] for r in versions if r[1] == 1}
            assert account[day][f"{which}_versions_opened"] == len(versions) - size[which]
            assert account[day][f"{which}_versions_closed"] == len(active[which] - now)
            active[which], size[which] = now, len(versions)
        for fact in ("orders", "order_details"):
            silver = daily.silver_frame(one, fact)
            wh.append_fact(fact, silver)
            rows = wh.fact(fact).count()
            assert account[day][f"{fact}_appended"] == rows - size[fact]
            assert account[day][f"silver_{fact}"] == silver.count()
            size[fact] = rows
    assert sum(r["customer_versions_closed"] for r in account.values()) > 0
