"""Prices at an instant against a plain pick of the latest record."""

from __future__ import annotations

import datetime as dt
import random

from lakeshop.operators.prices import price_at
from lakeshop.plans import jobs
from tests.compare import normalized


def test_price_in_force_matches_a_plain_pick(spark):
    draw = random.Random(4)
    start = dt.datetime(2025, 1, 1)

    def moment():
        return start + dt.timedelta(hours=draw.randrange(24 * 12), seconds=draw.choice([0, 0, 1]))

    records = [(f"p{draw.randrange(4)}", draw.choice([None, *[moment() for _ in range(9)]]),
                dt.date(2025, 1, draw.randint(1, 3)), draw.choice("fg"), n, float(draw.randrange(90))) for n in range(90)]
    lines = [(n, f"p{draw.randrange(6)}", draw.choice([None, *[moment() for _ in range(9)]])) for n in range(500)]
    found = price_at(
        spark.createDataFrame(lines, "id int, product_id string, at timestamp_ntz"),
        spark.createDataFrame(records, "product_id string, updated_at timestamp_ntz, feed_date date, batch_name string, "
                                       "line_no int, price double"), "at")
    expected = []
    for n, product, at in lines:
        ranked = sorted(r[1:] for r in records if r[0] == product and r[1] is not None)
        earlier = [r for r in ranked if at is not None and r[0] <= at]
        expected.append((n, product, at, (earlier[-1] if earlier else ranked[0])[-1] if ranked else None))
    assert normalized(found.collect()) == normalized(expected)


def test_restated_revenue_counts_every_line_of_the_mart(spark, small):
    months = jobs.restate_revenue_at_order_time(spark, small).collect()
    mart = jobs.sales_mart_as_of(spark, small)
    loaded = mart.selectExpr("order_year", "order_month", "CAST(round(total_revenue, 2) AS DECIMAL(18,2)) AS r").groupBy(
        "order_year", "order_month").agg({"*": "count", "r": "sum"})
    assert normalized([(r["order_year"], r["order_month"], r["lines"], r["revenue"]) for r in months]) == normalized(
        loaded.select("order_year", "order_month", "count(1)", "sum(r)").collect())
    assert 0 < sum(r["changed_lines"] for r in months) < sum(r["lines"] for r in months)
