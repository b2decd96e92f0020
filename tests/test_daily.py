"""The daily job: empty batches, dynamic partition overwrite and reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshop import schemas
from lakeshop.plans import daily, jobs, storage
from lakeshop.session import workspace


def test_header_only_and_missing_dates_write_nothing(spark, small):
    b = jobs.bronze(spark, small)
    # A header-only product file made up for the test, on a date with no other file.
    header = ",".join(schemas.PRODUCT_FILE_HEADER) + "\n"
    files = spark.createDataFrame([("x", dt.date(2030, 1, 2), "products_new_w00.csv", header)],
                                  "file_path string, feed_date date, batch_name string, body string")
    b2 = daily.Bronze(b.customers, b.product_files.unionByName(files), b.orders, b.order_details)
    root = workspace(spark, "test-daily")
    counts = {(r.feed, r.feed_date): (r.rows, r.written)
              for r in daily.run_daily(spark, b2, root, days=[dt.date(2030, 1, 2), dt.date(2030, 1, 3)]).collect()}
    assert counts == {("products", dt.date(2030, 1, 2)): (0, False)}
    assert not storage.exists(spark, storage.join(root, "products"))


def test_rerun_replaces_only_its_dates(spark, small):
    b = jobs.bronze(spark, small)
    root = workspace(spark, "test-rerun")
    days = sorted(r.feed_date for r in b.orders.select("feed_date").distinct().collect())[:4]
    daily.run_daily(spark, b, root, days=days, feeds=["orders"])
    daily.run_daily(spark, b, root, days=days[:1], feeds=["orders"])
    got = {r.ingestion_date: r["count"] for r in
           daily.read_silver(spark, root, "orders").groupBy("ingestion_date").count().collect()}
    want = {r.feed_date: r["count"] for r in
            b.orders.where(F.col("feed_date").isin(days)).groupBy("feed_date").count().collect()}
    assert got == want


def test_orders_files_sorted_newest_first(spark, small):
    root = workspace(spark, "test-sorted")
    daily.run_daily(spark, jobs.bronze(spark, small), root, feeds=["orders"])
    df = daily.read_silver(spark, root, "orders").select("order_date", F.input_file_name().alias("f"))
    by_file = {}
    for r in df.collect():
        by_file.setdefault(r.f, []).append(r.order_date)
    for dates in by_file.values():
        present = [d for d in dates if d is not None]
        assert present == sorted(present, reverse=True)


def test_concurrent_runs_keep_order_and_raise_failures():
    assert daily.run_concurrently([lambda: 1, lambda: 2, lambda: 3]) == [1, 2, 3]

    def boom():
        raise ValueError("stop")

    try:
        daily.run_concurrently([lambda: 1, boom])
    except ValueError as e:
        assert str(e) == "stop"
    else:
        raise AssertionError("failure was swallowed")


def test_a_large_day_is_written_by_several_tasks(spark):
    day = dt.date(2025, 1, 1)
    rows = spark.range(300).select("id", F.lit(day).alias("ingestion_date"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spread = daily.spread_by_day(rows, "ingestion_date", {day: 1_900_000})
    tasks = spread.select(F.spark_partition_id().alias("task")).distinct().count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1 and spread.count() == 300
