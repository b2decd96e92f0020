"""Pipeline jobs over a folder of landed feed tables.

Each job takes a session and the folder holding the feed tables
(``customer_feed``, ``product_files``, ``order_feed``, ``order_line_feed``)
and returns its result as a DataFrame.  Jobs that store tables write them
below a fresh folder of the shared checkpoint location and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop import schemas
from lakeshop.functions import columns as C
from lakeshop.operators import facts as FA
from lakeshop.operators import mart as MA
from lakeshop.operators import scd2
from lakeshop.operators import transforms as X
from lakeshop.operators.baskets import bought_together
from lakeshop.operators.corrections import order_corrections
from lakeshop.operators.prices import price_at
from lakeshop.plans import daily, storage
from lakeshop.plans.warehouse import DeclaredWarehouse, Warehouse, create_warehouse as declare_warehouse
from lakeshop.session import materialize, workspace
from lakeshop.sources import bronze as BZ
from lakeshop.sources import product_files as PF
from lakeshop.sources import tables


def bronze(spark: SparkSession, root: str) -> daily.Bronze:
    return daily.Bronze.from_tables(spark, root)


# ---------------------------------------------------------------- parsing
def parse_product_files(spark: SparkSession, root: str) -> DataFrame:
    """Every raw product CSV file parsed into typed records."""
    return PF.parse_product_files(tables.product_files(spark, root))



# ----------------------------------------------------------------- silver
def _silver_job(spark: SparkSession, root: str, feed: str, columns: list[str]) -> DataFrame:
    silver_root = workspace(spark, f"silver-{feed}")
    daily.run_daily(spark, bronze(spark, root), silver_root, feeds=[feed])
    path = storage.join(silver_root, feed)
    expected = daily.silver_frame(bronze(spark, root), feed).select(*columns)
    if not storage.exists(spark, path):
        return expected.limit(0)
    return storage.read_as(spark, path, expected.schema)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every day's customer feed cleaned into Silver, partitioned by load date."""
    return _silver_job(spark, root, "customers", schemas.SILVER_CUSTOMER_COLUMNS)


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Every day's parsed product records cleaned into Silver."""
    return _silver_job(spark, root, "products", schemas.SILVER_PRODUCT_COLUMNS)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every day's orders cleaned into Silver, partitioned by year and load date."""
    return _silver_job(spark, root, "orders", schemas.SILVER_ORDER_COLUMNS)


def silver_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every day's order lines cleaned into Silver order details."""
    return _silver_job(spark, root, "order_details", schemas.SILVER_ORDER_LINE_COLUMNS)


def run_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job for every landing date; rows read per feed and date."""
    silver_root = workspace(spark, "daily")
    counts = daily.run_daily(spark, bronze(spark, root), silver_root)
    return counts


def rerun_day_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Restart after a stop: the first attempt stops midway on every other date
    (only the first two feeds finish there), then every date is run again;
    report each Silver partition's row count."""
    b = bronze(spark, root)
    silver_root = workspace(spark, "rerun")
    days = sorted(r.feed_date for r in b.feed_dates().collect())
    finished = days[1::2]
    # The interrupted attempt: customers and products for every date, orders
    # and order lines only for the dates that finished.
    daily.run_daily(spark, b, silver_root, days=days, feeds=daily.FEED_ORDER[:2])
    daily.run_daily(spark, b, silver_root, days=finished, feeds=daily.FEED_ORDER[2:])
    # The restart runs every date again.
    daily.run_daily(spark, b, silver_root, days=days)
    out = None
    for feed in daily.FEED_ORDER:
        path = storage.join(silver_root, feed)
        if not storage.exists(spark, path):
            continue
        c = (spark.read.parquet(path).groupBy(F.col("ingestion_date").cast("date").alias("ingestion_date"))
             .agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(feed).alias("feed"), "ingestion_date", "rows"))
        out = c if out is None else out.unionByName(c)
    return out


def skip_empty_batches(spark: SparkSession, root: str) -> DataFrame:
    """Product-job run dates that write nothing: no file, or only headers."""
    files = tables.product_files(spark, root)
    return daily.empty_run_dates(files, PF.parse_product_files(files), "2025-01-01")


# Bronze files as the landing zone writes them: feed and audit columns, then
# the line number the record had in its source file.
CUSTOMER_FILE = T.StructType(schemas.file_schema(schemas.CUSTOMER_FEED_FIELDS).fields
                             + [T.StructField("line_no", T.IntegerType())])
PRODUCT_FILE = T.StructType(schemas.file_schema(schemas.PRODUCT_FEED_FIELDS).fields
                            + [T.StructField("line_no", T.IntegerType())])
LAUNCH_TS = f"{C.LAUNCH} 00:00:00"
# A batch of the order history may be many files, so its lines are numbered within each file.
INITIAL_FILES = {
    "customers": CUSTOMER_FILE,
    "products": PRODUCT_FILE,
    "orders": schemas.file_schema(schemas.ORDER_FEED_FIELDS),
    "order_details": schemas.file_schema(schemas.ORDER_LINE_FEED_FIELDS),
}


def bronze_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every customer batch back to Bronze as CSV and read all of them back."""
    feed = tables.customer_feed(spark, root)
    landing = workspace(spark, "bronze")
    cols = CUSTOMER_FILE.fieldNames()
    BZ.write_bronze(feed, landing, "customers", cols)
    # Writing one batch again replaces that batch only.
    first = feed.select("feed_date", "batch_name").orderBy("feed_date", "batch_name").first()
    if first is not None:
        again = feed.where((F.col("feed_date") == F.lit(first.feed_date)) & (F.col("batch_name") == first.batch_name))
        BZ.write_bronze(again, landing, "customers", cols)
    return BZ.read_bronze(spark, landing, "customers", CUSTOMER_FILE)


def _land_initial(spark: SparkSession, bronze_root: str, feed: str, rows: DataFrame, files: int = 1,
                  compression: str = "none") -> DataFrame:
    """Land a batch in Bronze under the launch date with fresh audit stamps; return the date's rows."""
    file_schema = INITIAL_FILES[feed]
    rows = X.stamp_audit_columns(rows, op="I", run_ts=LAUNCH_TS, source="data_generator")
    BZ.write_bronze(rows.withColumn("feed_date", F.lit(C.LAUNCH).cast("date")), bronze_root, feed, file_schema.fieldNames(),
                    order_col="line_no" if "line_no" in rows.columns else None, files=files, compression=compression)
    return BZ.read_bronze(spark, bronze_root, feed, file_schema, days=[C.LAUNCH])


def initial_load(spark: SparkSession, root: str, base: str, history: bool) -> daily.Bronze:
    """Land the initial batches below ``base`` and take the launch date to Silver.

    With ``history``, every order and order line of the feeds, as it first
    arrived, lands beside the customers and products, spread over as many files
    as its size asks for.  A repeated load replaces its own batches only.
    Returns what has landed for the date.
    """
    bronze_root = storage.join(base, "bronze")
    records = parse_product_files(spark, root).where(F.col("batch_name").startswith("products_initial"))
    customers = tables.customer_feed(spark, root).where(F.col("batch_name").startswith("customers_initial"))
    feeds = {"orders": tables.order_feed(spark, root).limit(0), "order_details": tables.order_line_feed(spark, root).limit(0)}
    if history:
        for feed, rows in (("orders", tables.order_feed(spark, root)), ("order_details", tables.order_line_feed(spark, root))):
            first = materialize(FA.first_arrivals(rows, schemas.FEEDS[feed][1], ["feed_date", "batch_name", "line_no"]))
            feeds[feed] = _land_initial(
                spark, bronze_root, feed, first.drop("line_no").withColumn("batch_name", F.lit(f"{feed}_history")),
                files=-(-first.count() // daily.ROWS_PER_FILE), compression="gzip")
    landed = _land_initial(spark, bronze_root, "products", records)
    b = daily.Bronze(customers=_land_initial(spark, bronze_root, "customers", customers), product_files=landed.limit(0),
                     records=landed, **feeds)
    daily.run_daily(spark, b, storage.join(base, "silver"), days=[C.LAUNCH],
                    feeds=daily.FEED_ORDER if history else ["customers", "products"])
    return b


def _silver_of_launch(spark: SparkSession, base: str, b: daily.Bronze, feed: str) -> DataFrame:
    path = storage.join(base, "silver", feed)
    expected = daily.silver_frame(b, feed)
    if not storage.exists(spark, path):
        return expected.limit(0)
    return storage.read_as(spark, path, expected.schema).where(F.col("ingestion_date") == F.lit(C.LAUNCH).cast("date"))


def run_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Land the initial customer and product batches under 2025-01-01 with fresh
    audit stamps, then run the daily job for that date from Bronze."""
    base = workspace(spark, "initial")
    b = initial_load(spark, root, base, history=False)
    out = []
    for feed, landed in (("customers", b.customers), ("products", b.records)):
        out.append(spark.range(1).select(
            F.lit(feed).alias("feed"),
            landed.select(F.count(F.lit(1)).cast("long")).scalar().alias("bronze_rows"),
            _silver_of_launch(spark, base, b, feed).select(F.count(F.lit(1)).cast("long")).scalar().alias("silver_rows")))
    return out[0].unionByName(out[1])


def load_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Run the initial load with a year of orders; each order with its lines and units."""
    base = workspace(spark, "history")
    return order_history(spark, base, initial_load(spark, root, base, history=True))


def order_history(spark: SparkSession, base: str, b: daily.Bronze) -> DataFrame:
    """The Silver orders of the launch date with the number of their lines and units."""
    lines = _silver_of_launch(spark, base, b, "order_details").groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("product_quantity").alias("units"))
    return (_silver_of_launch(spark, base, b, "orders").select(*schemas.SILVER_ORDER_COLUMNS).join(lines, "order_id", "left")
            .withColumn("lines", F.coalesce("lines", F.lit(0).cast("long"))))


# ---------------------------------------------------------- dimensions
def _silver_changes(spark: SparkSession, root: str, which: str) -> DataFrame:
    b = bronze(spark, root)
    return daily.silver_frame(b, "customers" if which == "customer" else "products")


def _merge_replay(spark: SparkSession, root: str, which: str, guarded: bool) -> DataFrame:
    """Replay every day's Silver changes into a dimension that starts empty."""
    wh = Warehouse(spark, workspace(spark, f"dim-{which}"), guarded=guarded)
    wh.merge_dimension(which, _silver_changes(spark, root, which))
    return wh.dimension(which)


def merge_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer changes of all days merged with the classic rules."""
    return _merge_replay(spark, root, "customer", guarded=False)


def merge_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product changes of all days merged with the classic rules."""
    return _merge_replay(spark, root, "product", guarded=False)


def merge_dim_customer_guarded(spark: SparkSession, root: str) -> DataFrame:
    """Customer changes of all days merged with the guarded rules."""
    return _merge_replay(spark, root, "customer", guarded=True)


def merge_dim_product_guarded(spark: SparkSession, root: str) -> DataFrame:
    """Product changes of all days merged with the guarded rules."""
    return _merge_replay(spark, root, "product", guarded=True)


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """The guarded customer dimension after deleted customers' personal data was erased."""
    base = workspace(spark, "erasure")
    silver_root = storage.join(base, "silver")
    daily.run_daily(spark, bronze(spark, root), silver_root, feeds=["customers"])
    wh = Warehouse(spark, storage.join(base, "warehouse"), guarded=True)
    wh.merge_dimension("customer", _silver_changes(spark, root, "customer"))
    wh.erase_deleted_customers(storage.join(silver_root, "customers"))
    return wh.dimension("customer")


def dimension_frame(spark: SparkSession, root: str, which: str, guarded: bool) -> DataFrame:
    """A replayed dimension computed without storing it (for downstream reports)."""
    spec = scd2.CUSTOMER_DIM if which == "customer" else scd2.PRODUCT_DIM
    merged = scd2.scd2_merge(scd2.empty_dimension(spark, spec), _silver_changes(spark, root, which),
                             spec, guarded=guarded)
    return scd2.as_table(merged, spec)


# --------------------------------------------------------------- facts
def fact_orders_frame(spark: SparkSession, root: str) -> DataFrame:
    orders = daily.silver_frame(bronze(spark, root), "orders")
    return X.conform_to_table(FA.first_arrivals(orders, "order_id"), schemas.FACT_ORDERS)


def fact_order_details_frame(spark: SparkSession, root: str) -> DataFrame:
    lines = daily.silver_frame(bronze(spark, root), "order_details")
    return X.conform_to_table(FA.first_arrivals(lines, "order_details_id"), schemas.FACT_ORDER_DETAILS)


def load_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders appended to the order fact: one row per order, its first arrival."""
    wh = Warehouse(spark, workspace(spark, "fact-orders"))
    wh.append_fact("orders", daily.silver_frame(bronze(spark, root), "orders"))
    return wh.fact("orders")


def apply_order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The order fact after the feed's later corrections, with how many each order had."""
    wh = Warehouse(spark, workspace(spark, "corrected-orders"))
    wh.append_fact("orders", daily.silver_frame(bronze(spark, root), "orders"))
    corrections = materialize(order_corrections(tables.order_feed(spark, root)))
    wh.correct_orders(corrections)
    return (wh.fact("orders").join(corrections.select("order_id", "corrections"), "order_id", "left")
            .withColumn("corrections", F.coalesce("corrections", F.lit(0).cast("long"))))


def load_fact_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines appended to the line fact: one row per line id."""
    wh = Warehouse(spark, workspace(spark, "fact-lines"))
    wh.append_fact("order_details", daily.silver_frame(bronze(spark, root), "order_details"))
    return wh.fact("order_details")


def order_products(spark: SparkSession, root: str) -> DataFrame:
    """Order and product of every line of the line fact, with ids packed."""
    lines = daily.silver_frame(bronze(spark, root), "order_details").select(
        "order_details_id", "order_id", "product_id", *FA.ARRIVAL_ORDER)
    return FA.first_arrivals(lines, "order_details_id", packed=True).select("order_id", "product_id")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that share an order: how often, and how much more than by chance."""
    return bought_together(order_products(spark, root))


# ---------------------------------------------------------------- mart
def _mart(spark: SparkSession, root: str, versions: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    guarded = versions != "all"
    # The two dimensions are independent; their merges run at the same time.
    products, customers = daily.run_concurrently([
        lambda: dimension_frame(spark, root, "product", guarded),
        lambda: dimension_frame(spark, root, "customer", guarded),
    ])
    b = bronze(spark, root)
    orders = daily.silver_frame(b, "orders").select(*MA.ORDER_FIELDS, *FA.ARRIVAL_ORDER)
    details = daily.silver_frame(b, "order_details").select(*MA.LINE_FIELDS, *FA.ARRIVAL_ORDER)
    return MA.sales_mart(FA.first_arrivals(orders, "order_id", packed=True),
                         FA.first_arrivals(details, "order_details_id", packed=True),
                         products, customers, versions, columns)


def sales_mart_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every line joined to every version of its product and customer."""
    return _mart(spark, root, "all")


def sales_mart_current(spark: SparkSession, root: str) -> DataFrame:
    """Every line at the current product and customer versions."""
    return _mart(spark, root, "current")


def sales_mart_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every line at the versions in effect on its order day, stored by order year."""
    wh = Warehouse(spark, workspace(spark, "mart"))
    storage.write_parquet(_mart(spark, root, "as_of"), wh.mart_path, partition_by=["order_year"],
                          overwrite="static")
    return storage.read_as(spark, wh.mart_path, schemas.SALES_MART)


def sales_mart_as_of_frame(spark: SparkSession, root: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The as-of mart, or only the named ``columns`` of it, without storing it."""
    return _mart(spark, root, "as_of", columns)


def restate_revenue_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as loaded, beside that at the prices in force at each order's time."""
    records = parse_product_files(spark, root).where(F.col("op").isin("I", "U")).withColumnRenamed("productId", "product_id")
    place = ["feed_date", "batch_name", "line_no"]
    times = X.first_per_key(tables.order_feed(spark, root).select("orderId", "orderDate", *place), ["orderId"], place).select(
        F.col("orderId").alias("order_id"), F.col("orderDate").alias("ordered_at"))
    lines = _mart(spark, root, "as_of", (
        "order_id", "product_id", "product_quantity", "total_revenue", "order_year", "order_month")).join(times, "order_id")
    # Written once: the days on which a product sold are taken from the lines too.
    priced = price_at(materialize(lines), records, "ordered_at")
    restated = priced.withColumn("restated", C.line_revenue(C.round_price("price"), "product_quantity"))
    return restated.groupBy("order_year", "order_month").agg(
        F.count("*").alias("lines"), F.count_if(~F.col("restated").eqNullSafe(F.col("total_revenue"))).alias("changed_lines"),
        MA.revenue_total(restated).alias("revenue"),
        F.sum(C.money("restated")).cast("decimal(18,2)").alias("restated_revenue"))


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load all of Silver into the warehouse and report each table's rows."""
    b = bronze(spark, root)
    wh = Warehouse(spark, workspace(spark, "warehouse"), guarded=True)
    wh.load(daily.silver_frame(b, "customers"), daily.silver_frame(b, "products"),
            daily.silver_frame(b, "orders"), daily.silver_frame(b, "order_details"))
    return wh.counts()


def daily_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landing date: Silver rows, fact rows appended, dimension versions opened and closed."""
    return load_account(spark, bronze(spark, root))


def load_account(spark: SparkSession, b: daily.Bronze) -> DataFrame:
    """Load the landed feeds into empty tables and account for every landing date."""
    base = workspace(spark, "daily-load")
    silver_rows = daily.run_daily(spark, b, storage.join(base, "silver"))
    wh = Warehouse(spark, storage.join(base, "warehouse"), guarded=True)
    wh.load(*[daily.silver_frame(b, feed) for feed in daily.FEED_ORDER])
    silver = silver_rows.groupBy("feed_date").pivot("feed", list(daily.FEED_ORDER)).agg(F.sum("rows"))
    silver = silver.withColumnsRenamed({feed: f"silver_{feed}" for feed in daily.FEED_ORDER})
    # Every date with a file is among the Silver counts, header-only files included.
    return silver.join(wh.changes_by_day(), "feed_date", "left").na.fill(0)


def fill_declared_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Declare the warehouse, fill the declared tables by the full load and profile every column."""
    b = bronze(spark, root)
    wh = DeclaredWarehouse(spark, "sales_warehouse", workspace(spark, "declared-warehouse"))
    wh.load(*[daily.silver_frame(b, feed) for feed in daily.FEED_ORDER])
    return wh.profile()


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Declare the sales namespace and its tables, load the facts of the given
    feeds into the declared fact tables, and list every column with the
    table's row count."""
    catalogue = declare_warehouse(spark, "sales", workspace(spark, "warehouse-ddl"))
    fact_orders_frame(spark, root).write.insertInto("sales.fact_orders")
    fact_order_details_frame(spark, root).write.insertInto("sales.fact_order_details")
    counts = None
    for (name,) in catalogue.select("table_name").distinct().collect():
        c = spark.table(f"sales.{name}").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return catalogue.join(counts, "table_name", "left")
