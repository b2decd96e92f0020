"""Scalar rules: name split, row hash, name-based ids, prices and calendar volumes."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from lakeshop.functions import columns as C
from lakeshop.operators import retail as RT
from lakeshop.operators import synth as SY


def test_split_name(spark):
    rows = [("Asha Rao",), ("Solo",), ("Dr. A B",), ("A  B",), (" A B",), (None,)]
    df = spark.createDataFrame(rows, "name string")
    got = [(r.f, r.l) for r in df.select(C.name_part("name", 1).alias("f"), C.name_part("name", 2).alias("l")).collect()]
    assert got == [("Asha", "Rao"), ("Solo", None), ("Dr.", "A"), ("A", ""), ("", "A"), (None, None)]


def test_row_hash_skips_nulls_without_separator(spark):
    df = spark.createDataFrame([("ab", None, "c"), ("a", "bc", None), (None, None, None)], "x string, y string, z string")
    h = [r.h for r in df.select(C.row_hash("x", "y", "z").alias("h")).collect()]
    assert h[0] == h[1]
    assert h[2] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_stable_uuid_matches_uuid5(spark):
    names = ["customer:1", "customer:abc", "customer:é"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.u for r in df.select(C.stable_uuid("n").alias("u")).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_OID, n)) for n in names]
    assert got[0] == "0c5773ea-b4e2-5d9c-af85-d7dc8982d7ef"


def test_charm_price_examples(spark):
    prices = [5, 25, 1000, 1001, 1250, 1350, 9000]
    df = spark.createDataFrame([(float(p),) for p in prices], "p double")
    got = [r.c for r in df.select(RT.charm_price("p", F.lit(10.0), F.lit(5000.0)).alias("c")).collect()]
    assert got == [9.0, 19.0, 999.0, 999.0, 1199.0, 1399.0, 4999.0]


DAYS = [dt.date(2025, 1, 2), dt.date(2025, 1, 4), dt.date(2025, 11, 11), dt.date(2025, 11, 29), dt.date(2025, 12, 25)]


def test_expected_order_volume_examples(spark):
    df = spark.createDataFrame([(d, 10000) for d in DAYS], "day date, customers bigint")
    got = [r.expected for r in RT.expected_order_volume(df, "day", "customers").orderBy("day").collect()]
    assert got == [30, 45, 135, 228, 119]


def test_expected_signup_examples(spark):
    df = spark.createDataFrame([(d,) for d in DAYS], "day date")
    got = [r.e for r in df.select(RT.expected_signups("day").alias("e")).orderBy("day").collect()]
    assert got == [30, 40, 50, 65, 50]


def test_calendar_flags(spark):
    df = spark.createDataFrame([(dt.date(2025, 11, 29),), (dt.date(2025, 2, 3),)], "d date")
    rows = {r.d: r for r in RT.calendar_flags(df, "d").collect()}
    r = rows[dt.date(2025, 11, 29)]
    assert (r.weekend, r.month_end, r.holiday_season, r.sale_factor) == (True, True, True, 2.2)
    r = rows[dt.date(2025, 2, 3)]
    assert (r.weekend, r.month_end, r.holiday_season, r.sale_factor) == (False, False, False, None)


def test_email_and_label_builders(spark):
    df = spark.createDataFrame([(" Asha Rao-Kumar ", "12", "x.example", "Kair Tools Ltd", "Books", "gorgor")],
                               "n string, s string, d string, c string, cat string, w string")
    brand, label = C.product_label("c", "cat", "w")
    r = df.select(C.email_from_name("n", "s", "d").alias("e"), brand.alias("b"), label.alias("l")).first()
    assert (r.e, r.b, r.l) == ("asha.raokumar12@x.example", "Kair", "Kair Books Gorgor")


def test_synthesize_table_follows_its_rules(spark):
    rules = [
        SY.Rule("id", "id", prefix="customer:"),
        SY.Rule("segment", "split", values=("a", "b", "c")),
        SY.Rule("phone", "digits", prefix="9", size=9),
        SY.Rule("signup", "date_offset", start="2025-01-01", mean=30.0, cap=364),
        SY.Rule("category", "pick", values=tuple(c[0] for c in RT.CATEGORY_PRICES)),
        SY.Rule("price", "category_price", of="category"),
    ]
    rows = SY.synthesize_table(spark, 3000, rules, seed=1).collect()
    assert len(rows) == 3000 and len({r.id for r in rows}) == 3000
    assert rows[0].id == str(uuid.uuid5(uuid.NAMESPACE_OID, "customer:1"))
    assert {r.segment for r in rows} == {"a", "b", "c"}
    assert all(len(r.phone) == 10 and r.phone.isdigit() for r in rows)
    assert all(dt.date(2025, 1, 1) <= r.signup <= dt.date(2025, 12, 31) for r in rows)
    ranges = {c[0]: (c[1], c[2]) for c in RT.CATEGORY_PRICES}
    assert all(ranges[r.category][0] - 1 <= r.price <= ranges[r.category][1] - 1 for r in rows)
    again = SY.synthesize_table(spark, 3000, rules, seed=1).collect()
    assert sorted(rows) == sorted(again)


def test_packed_texts_come_back_and_stay_distinct(spark):
    uuid = "594b84ce-e7e3-49dc-9822-ad6eaf22cafd"
    texts = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "ab" * 32, "AB" * 32, "x" * 16, "", "é", "\x01" + "a" * 16, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", C.packed_text("t").alias("p"))
    rows = df.select("t", "p", C.unpacked_text("p").alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len({bytes(r.p) for r in rows if r.p is not None}) == len(texts) - 1
    assert [len(r.p) for r in rows if r.t in (uuid, "ab" * 32)] == [17, 33]
