"""Type-2 merges: the worked golden case, the guarded invariants, and that a
many-day stage gives what merging each day on its own gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshop.operators import quality as Q
from lakeshop.operators import scd2
from lakeshop.plans import daily, jobs

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 1, 2, 2)
T2 = dt.datetime(2025, 1, 2, 3)
OPEN = dt.datetime(9999, 12, 31)


def _dim(spark):
    spec = scd2.CUSTOMER_DIM

    def row(sk, key, city, start):
        return (sk, "I", key, None, None, None, None, city, None, start, OPEN, 1, None, None, start, None)

    rows = [row(1, "A", "Pune", T0), row(2, "B", "Agra", T0), row(3, "C", "Kota", T0), row(4, "D", "Gaya", T0),
            row(5, "E", "Puri", T2), row(6, "F", "Ooty", T0), row(7, "K", "Leh", T0)]
    return spark.createDataFrame(rows, spec.stored)


def _stage(spark):
    staged = [("A", "U", "Surat", T1), ("A", "U", "Delhi", T2), ("B", "D", None, T1), ("C", "I", "Kota", T1),
              ("D", "U", "Gaya", T1), ("E", "U", "Goa", T1), ("F", "U", "Diu", T1), ("F", "X", None, T2),
              ("G", "U", "Agra", T1), ("H", "I", "Pune", T1), ("H", "D", None, T2), ("J", "I", "Kota", T1),
              ("J", "U", "Puri", T1), ("L", "I", "Jind", T1), ("M", None, None, T1)]
    rows = [(k, op, c, s, s, "stage.csv", n, dt.date(2025, 1, 2)) for n, (k, op, c, s) in enumerate(staged, 1)]
    df = spark.createDataFrame(rows, "customer_id string, cdc_operation string, cust_city string, "
                                     "record_start_ts timestamp_ntz, updated_at timestamp_ntz, batch_name string, "
                                     "line_no int, ingestion_date date")
    for c in ["cust_email", "cust_phone", "cust_address", "cust_country", "hash_value", "cust_first_name",
              "cust_last_name"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def _versions(df):
    return sorted((r.customer_id, r.cust_city, r.record_start_ts, r.record_end_ts, r.active_flag)
                  for r in df.collect())


def test_default_rules_golden_case(spark):
    out = scd2.scd2_merge(_dim(spark), _stage(spark), scd2.CUSTOMER_DIM)
    v = _versions(out)
    assert len(v) == 14
    assert sum(x[4] for x in v) == 10
    by_key = {}
    for key, city, start, end, active in v:
        by_key.setdefault(key, []).append((city, end, active))
    assert ("Pune", dt.datetime(2025, 1, 2, 2, 59, 59), 0) in by_key["A"] and ("Delhi", OPEN, 1) in by_key["A"]
    assert by_key["B"] == [("Agra", dt.datetime(2025, 1, 2, 1, 59, 59), 0)]
    assert [a for _, _, a in by_key["C"]] == [1, 1]
    assert ("Puri", dt.datetime(2025, 1, 2, 1, 59, 59), 0) in by_key["E"]
    assert by_key["F"] == [("Ooty", OPEN, 1)]
    assert by_key["G"] == [("Agra", OPEN, 1)]
    assert "H" not in by_key and "M" not in by_key
    assert by_key["J"] == [("Puri", OPEN, 1)]
    assert by_key["K"] == [("Leh", OPEN, 1)] and by_key["L"] == [("Jind", OPEN, 1)]


def test_guarded_rules_keep_c_d_e(spark):
    before = _versions(_dim(spark))
    out = _versions(scd2.scd2_merge(_dim(spark), _stage(spark), scd2.CUSTOMER_DIM, guarded=True))
    for key in "CDE":
        assert [x for x in out if x[0] == key] == [x for x in before if x[0] == key]


def test_surrogate_keys_unique_and_stable(spark):
    dim = _dim(spark)
    out = scd2.scd2_merge(dim, _stage(spark), scd2.CUSTOMER_DIM)
    keys = [r.customer_sk for r in out.collect()]
    assert len(keys) == len(set(keys))
    old = {(r.customer_id, r.record_start_ts): r.customer_sk for r in dim.collect()}
    new = {(r.customer_id, r.record_start_ts): r.customer_sk for r in out.collect()}
    assert all(new[k] == v for k, v in old.items())
    assert min(v for k, v in new.items() if k not in old) > max(old.values())


def test_guarded_history_has_no_broken_keys_and_replay_is_noop(spark, small):
    silver = daily.silver_frame(jobs.bronze(spark, small), "customers")
    spec = scd2.CUSTOMER_DIM
    once = scd2.scd2_merge(scd2.empty_dimension(spark, spec), silver, spec, guarded=True).checkpoint()
    assert Q.scd2_integrity_report(once, "customer_id", "customer_sk").count() == 0
    twice = scd2.scd2_merge(once, silver, spec, guarded=True)
    cols = [c for c in spec.stored.fieldNames()]
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())


def _day_by_day(spark, silver, spec, guarded):
    dim = scd2.empty_dimension(spark, spec)
    days = sorted(r.ingestion_date for r in silver.select("ingestion_date").distinct().collect())
    for d in days:
        dim = scd2.scd2_merge(dim, silver.where(F.col("ingestion_date") == F.lit(d)), spec, guarded).checkpoint()
    return dim


def _without_keys(df, spec):
    cols = [c for c in spec.table.fieldNames() if c != spec.surrogate]
    return sorted(df.select(*cols).collect())


def test_catch_up_merge_equals_daily_merges(spark, small):
    b = jobs.bronze(spark, small)
    for which, spec in (("customers", scd2.CUSTOMER_DIM), ("products", scd2.PRODUCT_DIM)):
        silver = daily.silver_frame(b, which)
        days = sorted(r.ingestion_date for r in silver.select("ingestion_date").distinct().collect())[:6]
        part = silver.where(F.col("ingestion_date").isin(days)).checkpoint()
        for guarded in (False, True):
            at_once = scd2.scd2_merge(scd2.empty_dimension(spark, spec), part, spec, guarded)
            assert _without_keys(at_once, spec) == _without_keys(_day_by_day(spark, part, spec, guarded), spec)


def test_one_day_expire_and_insert_steps_equal_the_fold(spark):
    dim, stage = _dim(spark), _stage(spark)
    steps = scd2.merge_one_day(dim, stage, scd2.CUSTOMER_DIM)
    fold = scd2.scd2_merge(dim, stage, scd2.CUSTOMER_DIM)
    assert _without_keys(steps, scd2.CUSTOMER_DIM) == _without_keys(fold, scd2.CUSTOMER_DIM)


def test_merge_audit_outcomes_of_golden_case(spark):
    got = {r.customer_id: r.outcome for r in
           scd2.merge_audit(_dim(spark), _stage(spark), scd2.CUSTOMER_DIM, guarded=True).collect()}
    assert got == {"A": "update", "B": "delete", "C": "no_change", "D": "no_change", "E": "stale",
                   "F": "unusable_code", "G": "insert", "H": "no_active", "J": "insert", "L": "insert",
                   "M": "unusable_code"}
    classic = {r.customer_id: r.outcome for r in
               scd2.merge_audit(_dim(spark), _stage(spark), scd2.CUSTOMER_DIM, guarded=False).collect()}
    assert classic["C"] == "repeat_insert" and classic["E"] == "update" and classic["H"] == "no_active"
