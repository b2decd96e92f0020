"""Erased customers: nothing personal is left anywhere, and nothing else changes."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshop.operators.erasure import PERSONAL
from lakeshop.plans import daily, jobs, storage
from lakeshop.plans.warehouse import Warehouse
from lakeshop.session import workspace


def test_all_stored_versions_and_silver_are_erased(spark, small):
    base = workspace(spark, "test-erasure")
    silver_root = storage.join(base, "silver")
    daily.run_daily(spark, jobs.bronze(spark, small), silver_root, feeds=["customers"])
    path = storage.join(silver_root, "customers")
    silver = jobs._silver_changes(spark, small, "customer")
    # Five deletions made up for the test.
    last = F.lit("2026-01-20").cast("date")
    gone = silver.where("cdc_operation = 'I' AND ingestion_date < '2025-07-01'").orderBy("customer_id").limit(5).withColumns({
        "cdc_operation": F.lit("D"), "ingestion_date": last, "batch_name": F.lit("made-up"),
        "updated_at": last.cast("timestamp_ntz"), "record_start_ts": last.cast("timestamp_ntz")})
    silver = silver.unionByName(gone)
    wh = Warehouse(spark, storage.join(base, "warehouse"))
    for part in (silver.where("ingestion_date < '2025-07-01'"), silver.where("ingestion_date >= '2025-07-01'")):
        wh.merge_dimension("customer", part)
    _, snaps = wh.dims["customer"]

    def stored():
        rows = {i: snaps.read(i).collect() for i in snaps.finished()}
        return rows, spark.read.parquet(path).collect()

    before, silver_before = stored()
    active = {r["customer_id"] for r in before[2] if r["active_flag"] == 1}
    deleted = {r["customer_id"] for r in before[2]} - active
    assert deleted and any(r["cust_email"] for r in before[1] if r["customer_id"] in deleted)

    def erased(rows):
        return sorted(str({c: None if c in PERSONAL and r["customer_id"] in deleted else v
                           for c, v in r.asDict().items()}) for r in rows)

    def plain(rows):
        return sorted(str(r.asDict()) for r in rows)

    wh.erase_deleted_customers(path)
    after, silver_after = stored()
    assert list(after) == [1, 2, 3]
    assert plain(after[1]) == erased(before[1]) and plain(after[2]) == plain(after[3]) == erased(before[2])
    assert plain(silver_after) == erased(silver_before)
    wh.erase_deleted_customers(path)
    assert snaps.finished() == [1, 2, 3] and plain(stored()[1]) == plain(silver_after)
