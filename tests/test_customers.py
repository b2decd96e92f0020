"""Customer scores, suggestions, stale profiles and price effects against plain counts."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import Decimal
from lakeshop.operators.prices import price_change_effect

DAY = dt.date(2025, 5, 1)


def test_price_effect_compares_equal_spans_of_days(spark):
    draw = random.Random(3)
    changes = [("p1", DAY, 10.0, 12.0), ("p1", DAY + dt.timedelta(9), 12.0, 9.0), ("p2", DAY, 5.0, 6.0), ("unsold", DAY, 1.0, 2.0)]
    history = [(p, dt.datetime.combine(d, dt.time()), new, old, new - old) for p, d, old, new in changes]
    history += [("p1", dt.datetime(2025, 1, 1), 10.0, None, None), ("p2", dt.datetime(2025, 6, 1), 6.0, 6.0, 0.0)]
    sold = [(draw.choice(["p1", "p2", "p3", None]), DAY + dt.timedelta(draw.randrange(-40, 50)), draw.choice([1, 2, -1, 0, None]))
            for _ in range(600)] + [("p1", None, 50)]

    def units(product, first):
        return sum(q or 0 for p, d, q in sold if d and first <= d < first + dt.timedelta(28) and product in (p, "any"))

    expected = {}
    for p, d, old, new in changes:
        sums = [units(who, first) for who in (p, "any") for first in (d - dt.timedelta(28), d)]
        effect = (sums[1] / sums[0]) / (sums[3] / sums[2]) if sums[0] and sums[2] and sums[3] else None
        expected[p, d] = (old, new, *sums, effect)
    found = price_change_effect(
        spark.createDataFrame(history, "product_id string, record_start_ts timestamp_ntz, product_price double, previous_price double, change double"),
        spark.createDataFrame(sold, "product_id string, order_date date, product_quantity int"))
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == expected
