"""The warehouse load: checks before appends and a replay that changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshop import schemas
from lakeshop.operators import facts as FA
from lakeshop.operators import scd2
from lakeshop.plans import daily, jobs
from lakeshop.plans.warehouse import TABLES, DeclaredWarehouse, Warehouse
from lakeshop.session import materialize, workspace


def _load(spark, wh, folder):
    b = jobs.bronze(spark, folder)
    wh.load(daily.silver_frame(b, "customers"), daily.silver_frame(b, "products"),
            daily.silver_frame(b, "orders"), daily.silver_frame(b, "order_details"))
    return {r.table_name: r.rows for r in wh.counts().collect()}


def test_second_load_changes_no_count(spark, small):
    wh = Warehouse(spark, workspace(spark, "test-warehouse"))
    first = _load(spark, wh, small)
    second = _load(spark, wh, small)
    assert first == second
    assert first["fact_orders"] == jobs.load_fact_orders(spark, small).count()
    assert first["sales_mart"] == jobs.sales_mart_as_of(spark, small).count()


def test_null_key_fails_the_append(spark, small):
    wh = Warehouse(spark, workspace(spark, "test-reject"))
    orders = daily.silver_frame(jobs.bronze(spark, small), "orders")
    # Rows made up for the test: real orders with their key blanked out.
    bad = orders.limit(3).withColumn("order_id", F.lit(None).cast("string"))
    with pytest.raises(FA.LoadRejected):
        wh.append_fact("orders", orders.unionByName(bad))
    assert wh.fact("orders").count() == 0


def test_over_wide_value_fails_the_append(spark, small):
    lines = daily.silver_frame(jobs.bronze(spark, small), "order_details")
    # A row made up for the test, with a product id wider than the column.
    wide = lines.limit(1).withColumn("product_id", F.lit("x" * 65)).withColumn("order_details_id", F.lit("wide-1"))
    empty = spark.createDataFrame([], schemas.FACT_ORDER_DETAILS)
    with pytest.raises(FA.LoadRejected):
        FA.rows_to_append(empty, lines.unionByName(wide), "order_details_id", schemas.FACT_ORDER_DETAILS)


def test_stop_before_emptying_the_stage_merges_nothing_twice(spark, small):
    silver = daily.silver_frame(jobs.bronze(spark, small), "customers")
    wh = Warehouse(spark, workspace(spark, "test-stop"), guarded=False)
    spec, snaps = wh.dims["customer"]
    stage = wh.stage("customer", silver)
    # A run that wrote its snapshot and stopped before emptying the stage.
    stage.append(silver)
    snaps.write(scd2.scd2_merge(snaps.read(), stage.read(), spec), source=stage.fingerprint())
    before = wh.dimension("customer").count()
    # The next run brings no new changes.
    wh.merge_dimension("customer", silver.limit(0))
    assert wh.dimension("customer").count() == before
    assert stage.read().count() == 0


def test_repeated_changes_leave_every_row_as_it_was(spark, small):
    """A late change after a no-op update with a later stamp, then all three again."""
    silver = daily.silver_frame(jobs.bronze(spark, small), "customers")
    base = silver.where("cdc_operation = 'I'").limit(1).withColumn("customer_id", F.lit("made-up"))

    def change(day, email, stamp, op):
        at = F.lit(f"2025-03-{stamp:02d} 08:00:00").cast("timestamp_ntz")
        return base.withColumns({
            "ingestion_date": F.lit(f"2025-03-{day:02d}").cast("date"), "batch_name": F.lit(f"made-up-{day}"),
            "cust_email": F.lit(email), "cdc_operation": F.lit(op), "updated_at": at, "record_start_ts": at})

    wh = Warehouse(spark, workspace(spark, "test-repeat"))
    days = [change(10, "a@example.com", 1, "I"), change(11, "a@example.com", 9, "U"), change(12, "b@example.com", 5, "U")]
    for day in days:
        wh.merge_dimension("customer", day)
    first = sorted(map(str, wh.dimension("customer").collect()))
    assert len(first) == 2
    for day in days:
        wh.merge_dimension("customer", day)
    assert sorted(map(str, wh.dimension("customer").collect())) == first


def test_foreign_tables_are_left_alone(spark, tmp_path):
    from lakeshop.plans.warehouse import create_warehouse
    create_warehouse(spark, "made_up_sales", str(tmp_path))
    assert create_warehouse(spark, "made_up_sales", str(tmp_path)).count() > 0
    spark.sql("DROP TABLE made_up_sales.fact_orders")
    spark.sql("CREATE TABLE made_up_sales.fact_orders (mine int) USING parquet")
    with pytest.raises(ValueError):
        create_warehouse(spark, "made_up_sales", str(tmp_path))
    assert spark.table("made_up_sales.fact_orders").columns == ["mine"]
    spark.sql("DROP DATABASE made_up_sales CASCADE")


def test_corrected_batch_is_merged_again(spark, small):
    """A batch that lands anew under its name counts if its rows differ, and only then."""
    silver = daily.silver_frame(jobs.bronze(spark, small), "customers")
    base = silver.where("cdc_operation = 'I'").limit(1).withColumns({
        "customer_id": F.lit("made-up"), "ingestion_date": F.lit("2025-03-10").cast("date"), "batch_name": F.lit("b")})

    def sent(email, day):
        at = F.lit(f"2025-03-{day:02d} 08:00:00").cast("timestamp_ntz")
        return base.withColumns({"cust_email": F.lit(email), "updated_at": at, "record_start_ts": at})

    wh = Warehouse(spark, workspace(spark, "test-corrected"))
    for email, day in (("a@example.com", 1), ("b@example.com", 2), ("b@example.com", 2)):
        wh.merge_dimension("customer", sent(email, day))
    found = {(r["cust_email"], r["active_flag"]) for r in wh.dimension("customer").collect()}
    assert found == {("a@example.com", 0), ("b@example.com", 1)}


def test_declared_tables_hold_the_load(spark, small):
    """The tables are filled themselves; a NULL key fails the load and changes none of them."""
    feeds = [daily.silver_frame(jobs.bronze(spark, small), feed) for feed in daily.FEED_ORDER]
    wh = DeclaredWarehouse(spark, "made_up_filled", workspace(spark, "test-declared"))
    wh.load(*feeds)

    def rows():
        return {name: spark.table(f"made_up_filled.{name}").count() for name in (*TABLES, "stage_dim_customer", "stage_dim_product")}

    first = rows()
    counts = {r["table_name"]: r["rows"] for r in wh.counts().collect() if r["table_name"] != "sales_mart"}
    assert first == {**counts, "stage_dim_customer": 0, "stage_dim_product": 0} and min(counts.values()) > 0
    profile = {(r["table_name"], r["column_name"]): r for r in wh.profile().collect()}
    assert {c for c, r in profile.items() if r["required"]} == {
        ("dim_customer", "customer_sk"), ("dim_customer", "customer_id"), ("dim_product", "product_sk"),
        ("dim_product", "product_id"), ("fact_orders", "order_id"), ("fact_order_details", "order_details_id")}
    status = profile["fact_orders", "order_status"]
    assert status["nulls"] == status["rows"] == first["fact_orders"] and status["max_length"] is None
    # Rows made up for the test: a real customer whose key is blanked out.
    bad = feeds[0].limit(1).withColumn("customer_id", F.lit(None).cast("string")).withColumn("batch_name", F.lit("bad"))
    with pytest.raises(FA.LoadRejected):
        wh.load(bad, *feeds[1:])
    assert rows() == first
    spark.sql("DROP DATABASE made_up_filled CASCADE")


def test_rows_whose_key_came_once_stay_in_their_task(spark, monkeypatch):
    # Made up for the test: some ids come again and some are missing.
    rows = materialize(spark.range(0, 200, 1, 4).select(
        F.when(F.col("id") % 50 == 7, F.lit("again")).when(F.col("id") % 50 != 9, F.col("id").cast("string")).alias("order_id"),
        F.lit("a").alias("batch_name"), (200 - F.col("id")).cast("int").alias("line_no"), F.spark_partition_id().alias("task")))
    first = FA.first_arrivals(rows, "order_id")
    got = {r["order_id"]: r for r in first.withColumn("now", F.spark_partition_id()).collect()}
    assert len(got) == first.count() == 194
    assert (got["again"]["line_no"], got[None]["line_no"]) == (43, 41)
    assert all(r["now"] == r["task"] for key, r in got.items() if key not in ("again", None))
    monkeypatch.setattr(FA, "MOST_REPEATED", 0)
    assert sorted(FA.first_arrivals(rows, "order_id").collect(), key=str) == sorted(first.collect(), key=str)
