"""Pairs of products against a plain count, with an order that is cut into blocks."""

from __future__ import annotations

import random
from itertools import combinations
from lakeshop.operators.transforms import unpack_ids
from lakeshop.plans import jobs


def test_orders_and_products_of_the_fact_travel_as_bytes(spark, small):
    packed = jobs.order_products(spark, small)
    assert {f.dataType.typeName() for f in packed.schema.fields} == {"binary"}
    whole = jobs.fact_order_details_frame(spark, small).select("order_id", "product_id")
    assert sorted(map(str, unpack_ids(packed).collect())) == sorted(map(str, whole.collect()))
