"""Checks, profiles, demand models, samples and reports over the landed feeds.

Each job takes a session and the folder of feed tables and returns a
DataFrame; see the operator modules for the rules each one applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop import schemas
from lakeshop.functions import columns as C
from lakeshop.functions.random import pick_weighted, uniform
from lakeshop.operators import customers as CU
from lakeshop.operators import profiles as PR
from lakeshop.operators import quality as Q
from lakeshop.operators import reports as RP
from lakeshop.operators import retail as RT
from lakeshop.operators import scd2
from lakeshop.operators.baskets import bought_together
from lakeshop.operators.calendar_fit import fit_calendar_factors
from lakeshop.operators.prices import price_change_effect as effect_of_changes
from lakeshop.operators import sampling as SA
from lakeshop.operators import synth as SY
from lakeshop.operators import transforms as X
from lakeshop.plans import daily, jobs, storage
from lakeshop.plans.warehouse import Warehouse
from lakeshop.session import materialize, workspace
from lakeshop.sources import product_files as PF
from lakeshop.sources import tables

SEED = 20250101
YEAR_START = "2025-01-01"
YEAR_END = "2025-12-31"
AS_OF = "2026-01-01"


def _customers(spark, root):
    return tables.customer_feed(spark, root)


def _orders(spark, root):
    return tables.order_feed(spark, root)


def _lines(spark, root):
    return tables.order_line_feed(spark, root)


def _records(spark, root):
    return jobs.parse_product_files(spark, root)


# ------------------------------------------------------------ quality
def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated keys of the order and order-line feeds."""
    return Q.check_primary_key(_orders(spark, root), "orderId", "orders").unionByName(
        Q.check_primary_key(_lines(spark, root), "orderDetailId", "order_details"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with a NULL in a column the warehouse declares NOT NULL."""
    parts = [
        Q.check_not_null(_customers(spark, root), ["customerId"], "customers"),
        Q.check_not_null(_records(spark, root), ["productId"], "products"),
        Q.check_not_null(_orders(spark, root), ["orderId"], "orders"),
        Q.check_not_null(_lines(spark, root), ["orderDetailId"], "order_details"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _widths(pairs: dict[str, str | F.Column]) -> dict:
    out = {}
    for warehouse_name, value in pairs.items():
        out[warehouse_name] = (C._c(value), schemas.width_of(warehouse_name))
    return out


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    """Feed values longer than the warehouse column they load into."""
    cust = Q.check_max_length(_customers(spark, root), _widths({
        "customer_id": "customerId", "cust_email": "email", "cust_phone": "phone",
        "cust_address": "address", "cust_city": "city", "cust_country": "country",
        "cdc_operation": "op", "cust_first_name": C.name_part("name", 1),
        "cust_last_name": C.name_part("name", 2)}), "customers")
    prod = Q.check_max_length(_records(spark, root), _widths({
        "product_id": "productId", "product_name": "productName", "brand_name": "brandName",
        "product_category": "productCategory", "cdc_operation": "op"}), "products")
    orders = Q.check_max_length(_orders(spark, root), _widths({
        "order_id": "orderId", "order_customer_id": "customerId", "payment_method": "paymentMethod",
        "order_platform": "orderPlatform"}), "orders")
    lines = Q.check_max_length(_lines(spark, root), _widths({
        "order_details_id": "orderDetailId", "order_id": "orderId", "product_id": "productId"}),
        "order_details")
    return cust.unionByName(prod).unionByName(orders).unionByName(lines)


def _quarantine_job(spark, name: str, good: DataFrame, bad: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """Store bad rows with their reasons; carry good rows to Silver and on to the warehouse."""
    base = workspace(spark, f"quarantine-{name}")
    bad_path = storage.join(base, "quarantine")
    storage.write_parquet(bad.select(*columns), bad_path, partition_by=["feed_date"], overwrite="static")
    silver = daily.silver_frame(_good_bronze(feed, good), feed)
    per_day = {r["feed_date"]: r["count"] for r in good.groupBy("feed_date").count().collect()}
    daily.write_silver(silver, storage.join(base, "silver", feed), feed, rows_per_day=per_day)
    if feed == "products":
        Warehouse(spark, base).merge_dimension("product", silver)
    else:
        Warehouse(spark, base).append_fact(feed, silver)
    return storage.read_as(spark, bad_path, bad.select(*columns).schema)


def _good_bronze(feed: str, good: DataFrame) -> daily.Bronze:
    empty = good.limit(0)
    return daily.Bronze(customers=empty, product_files=empty,
                        orders=good if feed == "orders" else empty,
                        order_details=good if feed == "order_details" else empty,
                        records=good if feed == "products" else None)


def quarantine_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with no key, a bad quantity, or an unknown order or product."""
    lines = _lines(spark, root)
    orders = Q.known_keys(_orders(spark, root), "orderId", "_known_order")
    products = Q.known_keys(_records(spark, root), "productId", "_known_product")
    tagged = (lines.join(orders, lines["orderId"] == orders["__known_order"], "left")
              .join(products, lines["productId"] == products["__known_product"], "left"))
    good, bad = Q.quarantine(materialize(tagged), [
        ("null_key", F.col("orderDetailId").isNull()),
        ("bad_quantity", F.col("Quantity").isNull() | (F.col("Quantity") < 1)),
        ("unknown_order", F.col("_known_order").isNull()),
        ("unknown_product", F.col("_known_product").isNull()),
    ])
    good = good.select(*lines.columns)
    return _quarantine_job(spark, "lines", good, bad, "order_details",
                           ["feed_date", "batch_name", "line_no", "orderDetailId", "reasons"])


def quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order headers with no key or date, an unknown customer, payment or platform."""
    orders = _orders(spark, root)
    customers = Q.known_keys(_customers(spark, root), "customerId", "_known_customer")
    tagged = orders.join(customers, orders["customerId"] == customers["__known_customer"], "left")
    good, bad = Q.quarantine(materialize(tagged), [
        ("null_key", F.col("orderId").isNull()),
        ("null_date", F.col("orderDate").isNull()),
        ("unknown_customer", F.col("_known_customer").isNull()),
        ("bad_payment", ~F.coalesce(F.col("paymentMethod").isin(list(RT.PAYMENT_WEIGHTS)), F.lit(False))),
        ("bad_platform", ~F.coalesce(F.col("orderPlatform").isin(list(RT.PLATFORM_WEIGHTS)), F.lit(False))),
    ])
    good = good.select(*orders.columns)
    return _quarantine_job(spark, "orders", good, bad, "orders",
                           ["feed_date", "batch_name", "line_no", "orderId", "reasons"])


def quarantine_product_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw product records that are malformed, or cannot be versioned or priced."""
    records = materialize(PF.split_product_files(tables.product_files(spark, root)))
    good, bad = Q.quarantine(records, RT.product_record_rules())
    whole = F.col("n_fields") == F.col("n_header")
    return _quarantine_job(spark, "products", PF.typed_product_records(good),
                           bad.withColumn("productId", F.when(whole, F.col("productId"))), "products",
                           ["feed_date", "batch_name", "line_no", "productId", "reasons"])


def duplicate_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """File lines that landed more than once in the three row feeds."""
    return (Q.duplicate_rows(_customers(spark, root), "customers")
            .unionByName(Q.duplicate_rows(_orders(spark, root), "orders"))
            .unionByName(Q.duplicate_rows(_lines(spark, root), "order_details")))


def feed_dq_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, exact repeats, unusable codes and NULL keys per feed and landing date."""
    pos = Q.FILE_POSITION
    records = _records(spark, root)
    return (Q.dq_summary(_customers(spark, root), "customers", "customerId", pos)
            .unionByName(Q.dq_summary(records, "products", "productId",
                                      [c for c in records.columns if c != "line_no"]))
            .unionByName(Q.dq_summary(_orders(spark, root), "orders", "orderId", pos))
            .unionByName(Q.dq_summary(_lines(spark, root), "order_details", "orderDetailId", pos)))


def scd2_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose classic type-2 history breaks the rules."""
    dim = jobs.dimension_frame(spark, root, "customer", guarded=False)
    return Q.scd2_integrity_report(dim, "customer_id", "customer_sk")


# ----------------------------------------------------------- profiles
def latest_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest feed row."""
    return PR.latest_customer_profile(_customers(spark, root))


def latest_product_price(spark: SparkSession, root: str) -> DataFrame:
    """Each product's newest insert or update by change time."""
    return PR.latest_product_price(_records(spark, root))


def signup_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Customers, earliest and latest signup, and customers without one."""
    return PR.signup_date_range(latest_customer_profile(spark, root))


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, maximum and mean of the current prices."""
    return PR.price_summary(latest_product_price(spark, root))


def _catalogue(spark, root) -> DataFrame:
    return latest_product_price(spark, root).where(F.col("price").isNotNull()).withColumn(
        "weight", PR.purchase_weight("price"))


def normalize_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each current product's purchase weight as a share of the total."""
    return PR.normalize_weights(_catalogue(spark, root)).select("productId", "price", "weight", "share")


def _signup_counts(spark, root) -> DataFrame:
    return PR.eligible_counts(PR.customer_signups(_customers(spark, root)), YEAR_START, YEAR_END)


def eligible_customer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers signed up by each day of the year, days with at least 100."""
    return _signup_counts(spark, root).where(F.col("eligible") >= 100)


def customer_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: change codes carried by the feed, first and last dates."""
    return PR.customer_change_frequency(_customers(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing date of the order feed: late rows and the largest lag."""
    return PR.late_arrival_report(_orders(spark, root))


def orders_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders in written order, each with its 1-based position."""
    orders = daily.silver_frame(jobs.bronze(spark, root), "orders").select("order_id", "order_date", "ingestion_date")
    numbered = X.number_in_order(orders, "position", [
        F.col("order_date").desc_nulls_last(), F.col("order_id").asc(), F.col("ingestion_date").desc()])
    return numbered.select("position", "order_id", "order_date", "ingestion_date")


# ------------------------------------------------------------- ids
def random_ids(spark: SparkSession, root: str) -> DataFrame:
    """A fresh version-4 UUID per order-line row; counts of valid and distinct ids."""
    ids = _lines(spark, root).select(C.random_uuid().alias("id"))
    return ids.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                   F.sum(C.is_uuid_v4("id").cast("long")).cast("long").alias("valid"),
                   F.countDistinct("id").cast("long").alias("distinct"))


def stable_ids(spark: SparkSession, root: str) -> DataFrame:
    """A name-based UUID for every customer key."""
    keys = _customers(spark, root).select("customerId").distinct()
    return keys.select("customerId", C.stable_uuid(F.concat(F.lit("customer:"), F.col("customerId"))).alias("stable_id"))


# ------------------------------------------------------------ rules
def email_name_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each customer's email is derived from the name."""
    p = latest_customer_profile(spark, root).where(F.col("name").isNotNull() & F.col("email").isNotNull())
    prefix = F.replace(F.replace(F.lower(F.trim(F.col("name"))), F.lit(" "), F.lit(".")), F.lit("-"), F.lit(""))
    rest = F.substring(F.col("email"), F.char_length("_prefix") + 1, 1 << 30)
    ok = F.col("email").startswith(F.col("_prefix")) & rest.rlike(r"(?s)^([0-9]{1,3}|\.[0-9]{2}|_[0-9]{1,2})?@.+$")
    return p.withColumn("_prefix", prefix).select(
        "customerId", F.col("_prefix").alias("expected_prefix"), F.coalesce(ok, F.lit(False)).alias("matches"))


def product_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each product record's name follows brand, category, one word."""
    r = _records(spark, root)
    head = F.concat(F.col("brandName"), F.lit(" "), F.col("productCategory"), F.lit(" "))
    rest = F.substring(F.col("productName"), F.char_length(head) + 1, 1 << 30)
    ok = F.col("productName").startswith(head) & rest.rlike(r"^\p{Lu}\p{Ll}*$")
    return r.select("feed_date", "batch_name", "line_no", "productId",
                    F.substring_index(F.col("productName"), " ", 1).alias("expected_brand"),
                    F.coalesce(ok, F.lit(False)).alias("label_ok"))


def charm_prices(spark: SparkSession, root: str) -> DataFrame:
    """Charm prices of the current products."""
    return RT.charm_prices(latest_product_price(spark, root))


def business_day_flags(spark: SparkSession, root: str) -> DataFrame:
    """Business day number and new-product and repricing flags per landing date."""
    dates = jobs.bronze(spark, root).feed_dates()
    return RT.business_day_flags(dates, "feed_date")


def calendar_flags(spark: SparkSession, root: str) -> DataFrame:
    """Weekend, month-end, season and sale factor of each order date."""
    days = _orders(spark, root).where(F.col("orderDate").isNotNull()).select(
        F.to_date("orderDate").alias("order_day")).distinct()
    return RT.calendar_flags(days, "order_day")


# ------------------------------------------------------------ models
def tenure_segments(spark: SparkSession, root: str) -> DataFrame:
    """Tenure segment and order propensity of every customer with a signup date."""
    return RT.tenure_segments(latest_customer_profile(spark, root), AS_OF)


def expected_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Expected orders per day of the year from the customer count and calendar."""
    counts = _signup_counts(spark, root).withColumnRenamed("eligible", "customers")
    return RT.expected_order_volume(counts, "day", "customers").select("day", "customers", "expected")


def expected_signup_volume(spark: SparkSession, root: str) -> DataFrame:
    """Expected signups per landing date of the customer feed."""
    days = _customers(spark, root).select(F.col("feed_date").alias("day")).distinct()
    return days.select("day", RT.expected_signups("day").alias("expected"))


def _first_order_arrivals(spark, root) -> DataFrame:
    return X.first_per_key(_orders(spark, root).select("orderId", "orderDate", *Q.FILE_POSITION),
                           ["orderId"], Q.FILE_POSITION)


def _orders_per_day(spark: SparkSession, root: str) -> DataFrame:
    return _first_order_arrivals(spark, root).where(F.col("orderDate").isNotNull()).groupBy(
        F.to_date("orderDate").alias("day")).agg(F.count(F.lit(1)).alias("actual"))


def fit_order_calendar_factors(spark: SparkSession, root: str) -> DataFrame:
    """The calendar's multipliers as the year's orders show them, beside the configured ones."""
    days = spark.range(1).select(C.calendar(YEAR_START, YEAR_END, "day"))
    counts = days.join(_orders_per_day(spark, root), "day", "left").select(
        "day", F.coalesce("actual", F.lit(0)).alias("orders"))
    configured = F.create_map(*[F.lit(x) for pair in (
        ("weekend", RT.WEEKEND_LIFT), ("month_end", RT.MONTH_END_LIFT), ("holiday_season", RT.SEASON_LIFT)) for x in pair])
    return fit_calendar_factors(counts).withColumn("configured", F.try_element_at(configured, F.col("factor_name")))


def orders_vs_expected_volume(spark: SparkSession, root: str) -> DataFrame:
    """Actual distinct orders per day against the calendar model."""
    actual = _orders_per_day(spark, root)
    model = expected_order_volume(spark, root)
    return (model.join(actual, "day", "left")
            .select("day", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), "expected",
                    (F.coalesce("actual", F.lit(0)) / F.col("expected")).cast("double").alias("ratio")))


def signups_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    """Actual new customers per day against the signup model."""
    first = X.first_per_key(_customers(spark, root).select("customerId", "op", "updated_at", *Q.FILE_POSITION),
                            ["customerId"], ["feed_date", "updated_at", "batch_name", "line_no"])
    actual = first.where(F.col("op") == "I").groupBy(F.col("feed_date").alias("day")).agg(
        F.count(F.lit(1)).alias("actual"))
    days = spark.range(1).select(C.calendar("2025-01-02", YEAR_END, "day"))
    return (days.join(actual, "day", "left")
            .withColumn("expected", RT.expected_signups("day"))
            .select("day", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), "expected",
                    (F.coalesce("actual", F.lit(0)) / F.col("expected")).cast("double").alias("ratio")))


def segment_order_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each tenure segment's customers order, against its propensity."""
    return RP.segment_order_rates(tenure_segments(spark, root), jobs.fact_orders_frame(spark, root))


def signup_cohort_orders(spark: SparkSession, root: str) -> DataFrame:
    """Monthly signup cohorts: buyers, orders and buyers within 30 days."""
    return RP.signup_cohort_orders(latest_customer_profile(spark, root), jobs.fact_orders_frame(spark, root))


# ----------------------------------------------------------- sampling
def sample_exact_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 2% of the live customers, reproducibly."""
    live = PR.live_customers(latest_customer_profile(spark, root)).select("customerId")
    return SA.sample_exact_fraction(live, "customerId", 0.02, SEED).select("customerId")


def weighted_sample(spark: SparkSession, root: str) -> DataFrame:
    """10,000 customers drawn with replacement by tenure-segment propensity."""
    return SA.weighted_sample(spark, tenure_segments(spark, root), "customerId", "propensity", 10000, SEED)


def _order_line_counts(spark, root) -> DataFrame:
    orders = _orders(spark, root).select("orderId").distinct()
    k = _lines(spark, root).groupBy("orderId").agg(F.countDistinct("orderDetailId").alias("k"))
    return orders.join(k, "orderId", "inner").where(F.col("k") > 0)


def weighted_sample_per_group(spark: SparkSession, root: str) -> DataFrame:
    """For every order, as many distinct products as it has lines, cheap ones favoured."""
    return SA.weighted_sample_per_group(_order_line_counts(spark, root), "orderId", "k",
                                        _catalogue(spark, root), "productId", "weight", SEED)


def assign_weighted_category(spark: SparkSession, root: str) -> DataFrame:
    """A payment method and a platform for every order, by the shop's weights."""
    orders = _orders(spark, root).select("orderId").distinct()
    orders = SA.assign_weighted_category(orders, "orderId", RT.PAYMENT_WEIGHTS, "payment_method", SEED)
    return SA.assign_weighted_category(orders, "orderId", RT.PLATFORM_WEIGHTS, "order_platform", SEED)


def order_timestamps_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """A time of day for every order, the hour drawn from the hourly weights."""
    first = _first_order_arrivals(spark, root).where(F.col("orderDate").isNotNull())
    hours = {h: w for h, w in enumerate(RT.HOUR_WEIGHTS)}
    hour = pick_weighted(uniform(SEED, "hour", "orderId"), hours)
    minute = F.floor(uniform(SEED, "minute", "orderId") * 60)
    second = F.floor(uniform(SEED, "second", "orderId") * 60)
    day = F.to_date("orderDate")
    return first.select("orderId", day.alias("order_day"),
                        C.at_time_of_day(day, hour, minute, second).alias("order_ts"))


def reprice_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Weekly price updates for 5% of the current products."""
    return RT.reprice_by_category(_records(spark, root), 0.05, SEED)


def profile_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Profile-change rows for 2% of the live customers."""
    return RT.profile_change_feed(PR.live_customers(latest_customer_profile(spark, root)), 0.02, SEED)


def synthesize_table(spark: SparkSession, root: str) -> DataFrame:
    """A synthetic customer table as large as the feed's customer base."""
    n = _customers(spark, root).select("customerId").distinct().count()
    rules = [
        SY.Rule("customer_id", "id", prefix="customer:"),
        SY.Rule("segment", "split", values=tuple(b[0] for b in RT.TENURE_BANDS)),
        SY.Rule("phone", "digits", prefix="9", size=9),
        SY.Rule("signup_date", "date_offset", start="2025-01-01", mean=0.3 * 365, cap=364),
        SY.Rule("favourite_category", "pick", values=tuple(c[0] for c in RT.CATEGORY_PRICES)),
        SY.Rule("typical_price", "category_price", of="favourite_category"),
        SY.Rule("basket_value", "lognormal", median=1500.0, sigma=0.5),
    ]
    return SY.synthesize_table(spark, n, rules, SEED)


def fan_out_children(spark: SparkSession, root: str) -> DataFrame:
    """Every order expanded into one child row per line, each with a new id."""
    return SY.fan_out_children(_order_line_counts(spark, root), "orderId", "k")


# ------------------------------------------------------------ reports
def _mart(spark, root, *columns: str) -> DataFrame:
    return jobs.sales_mart_as_of_frame(spark, root, columns)


def daily_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and lines per order day and category."""
    return RP.daily_revenue_by_category(_mart(
        spark, root, "order_date", "product_category", "product_quantity", "total_revenue"))


def revenue_by_platform_payment_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and revenue per month, platform and payment method."""
    return RP.revenue_by_platform_payment_month(_mart(
        spark, root, "order_year", "order_month", "order_platform", "payment_method", "order_id", "total_revenue"))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products by revenue in each category."""
    return RP.top_products_by_revenue(_mart(
        spark, root, "product_category", "product_name", "brand_name", "product_quantity", "total_revenue"))


def customer_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenue, first and last order per customer."""
    return RP.customer_revenue_totals(_mart(
        spark, root, "customer_id", "order_id", "order_date", "total_revenue"))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and share per number of lines."""
    return RP.basket_size_distribution(jobs.fact_orders_frame(spark, root), jobs.fact_order_details_frame(spark, root))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price version of every product with its change from the previous one."""
    return RP.product_price_history(jobs.dimension_frame(spark, root, "product", guarded=True))


def customer_snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's profile as it stood on 2025-07-01 00:00:00."""
    dim = jobs.dimension_frame(spark, root, "customer", guarded=True)
    return RP.snapshot_as_of(dim, "2025-07-01 00:00:00", [
        "customer_id", "customer_sk", "cust_email", "cust_phone", "cust_address", "cust_city",
        "cust_country", "cust_first_name", "cust_last_name"])


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per order day."""
    return RP.approx_daily_buyers(jobs.fact_orders_frame(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line revenue per category."""
    return RP.approx_revenue_quantiles(_mart(spark, root, "product_category", "total_revenue"))


# ----------------------------------------------------------- merge audit
def _audit(spark, root, which: str) -> DataFrame:
    spec = scd2.CUSTOMER_DIM if which == "customer" else scd2.PRODUCT_DIM
    silver = daily.silver_frame(jobs.bronze(spark, root), "customers" if which == "customer" else "products")
    return scd2.merge_audit(scd2.empty_dimension(spark, spec), silver, spec, guarded=True)


def dimension_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension, merge day and outcome: how many keys the guarded merge
    inserted, updated, deleted, or left alone as stale, unchanged, without an
    active version or with an unusable change code."""
    out = None
    for which in ("customer", "product"):
        a = (_audit(spark, root, which).groupBy(F.col("day").alias("ingestion_date"), "outcome")
             .agg(F.count(F.lit(1)).cast("long").alias("keys"))
             .select(F.lit(which).alias("dimension"), "ingestion_date", "outcome", "keys"))
        out = a if out is None else out.unionByName(a)
    return out


def late_price_updates_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Product inserts and updates the guarded merge ignored because a newer
    change of the product had already been applied, with how late they landed."""
    a = _audit(spark, root, "product").where((F.col("outcome") == "stale") & F.col("op").isin("I", "U"))
    return a.select("product_id", F.col("day").alias("ingestion_date"), "op", "updated_at",
                    F.datediff(F.col("day"), F.to_date("updated_at")).alias("lag_days"))


def fact_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines the mart drops: their order is not in the order fact, their
    product has no version in the guarded product dimension, or their order's
    customer has none in the guarded customer dimension."""
    lines = jobs.fact_order_details_frame(spark, root)
    orders = jobs.fact_orders_frame(spark, root).select(
        F.col("order_id").alias("_oid"), F.col("order_customer_id").alias("_cust"), F.lit(True).alias("_known_order"))
    products = Q.known_keys(jobs.dimension_frame(spark, root, "product", guarded=True), "product_id",
                            "_known_product")
    customers = Q.known_keys(jobs.dimension_frame(spark, root, "customer", guarded=True), "customer_id",
                             "_known_customer")
    tagged = (lines.join(orders, lines["order_id"] == orders["_oid"], "left")
              .join(products, lines["product_id"] == products["__known_product"], "left")
              .join(customers, F.col("_cust") == customers["__known_customer"], "left"))
    _, bad = Q.quarantine(tagged, [
        ("unknown_order", F.col("_known_order").isNull()),
        ("unknown_product", F.col("_known_product").isNull()),
        ("unknown_customer", F.col("_known_order").isNotNull() & F.col("_known_customer").isNull()),
    ])
    return bad.select("order_details_id", "ingestion_date", "order_id", "product_id", "reasons")


def profile_dimension_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose latest feed profile is not what their active version says, and in which fields."""
    return CU.profile_drift(latest_customer_profile(spark, root), jobs.dimension_frame(spark, root, "customer", guarded=True))


def score_customers_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Every buying customer scored on recency, frequency and revenue."""
    return CU.rfm_scores(customer_revenue_totals(spark, root))


def _sold(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines whose order is known, with the order's customer and date."""
    orders = jobs.fact_orders_frame(spark, root).select(
        "order_id", F.col("order_customer_id").alias("customer_id"), "order_date")
    return jobs.fact_order_details_frame(spark, root).select("order_id", "product_id", "product_quantity").join(orders, "order_id")


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """How each price change moved its product's sales, compared with the shop's."""
    return effect_of_changes(product_price_history(spark, root), _sold(spark, root))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """For every active customer, the five products that best match past purchases."""
    customers, products = (jobs.dimension_frame(spark, root, which, guarded=True).where("active_flag = 1")
                           for which in ("customer", "product"))
    purchases = materialize(_sold(spark, root).where("product_id IS NOT NULL").select("customer_id", "product_id").distinct()
                            .join(customers.select("customer_id"), "customer_id", "left_semi"))
    pairs = bought_together(jobs.order_products(spark, root))
    return CU.recommendations(purchases, pairs, products)
