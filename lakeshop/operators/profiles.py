"""Current profiles and prices, and summaries over them.

The latest row of a key is picked with a map-side aggregate over an ordering
struct, so a key with very many rows is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.functions import columns as C
from lakeshop.operators import transforms as X

PROFILE_COLUMNS = ["customerId", "name", "email", "phone", "address", "city", "state", "zipcode",
                   "country", "signup_date", "op", "feed_date", "updated_at"]


def latest_customer_profile(feed: DataFrame) -> DataFrame:
    """Each customer's latest feed row, whatever its change code."""
    rows = feed.select(*PROFILE_COLUMNS, "batch_name", "line_no")
    latest = X.latest_per_key(rows, ["customerId"], ["feed_date", "updated_at", "batch_name", "line_no"])
    return latest.select(*PROFILE_COLUMNS)


def live_customers(profiles: DataFrame) -> DataFrame:
    """Profiles whose latest code is not a delete (NULL codes count as live)."""
    return profiles.where(~F.col("op").eqNullSafe(F.lit("D")))


def latest_product_price(records: DataFrame) -> DataFrame:
    """Each product's newest insert or update by change time."""
    rows = records.where(F.col("op").isin("I", "U")).select(
        "productId", "price", "productCategory", "updated_at", "feed_date", "batch_name", "line_no")
    latest = X.latest_per_key(rows, ["productId"], ["updated_at", "feed_date", "batch_name", "line_no"])
    return latest.select("productId", "price", "productCategory", "updated_at")


def signup_date_range(profiles: DataFrame) -> DataFrame:
    return profiles.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("last_signup"),
        F.sum(F.col("signup_date").isNull().cast("long")).cast("long").alias("missing"),
    )


def price_summary(prices: DataFrame) -> DataFrame:
    return prices.agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.count("price").cast("long").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").cast("double").alias("mean_price"),
    )


def purchase_weight(price) -> F.Column:
    """Cheaper products weigh more: ``1 / max(price, 100)``."""
    return F.lit(1.0) / F.greatest(C._c(price), F.lit(100.0))


def normalize_weights(df: DataFrame, weight: str = "weight") -> DataFrame:
    """Each row's weight as its share of the table total."""
    total = df.select(F.sum(weight)).scalar()
    return df.withColumn("share", F.col(weight) / total)


def customer_signups(feed: DataFrame) -> DataFrame:
    """Each customer's signup date: the earliest non-NULL one among its rows."""
    return feed.groupBy("customerId").agg(F.min("signup_date").alias("signup_date"))


def eligible_counts(signups: DataFrame, start: str, end: str) -> DataFrame:
    """For each day from ``start`` to ``end``, the customers signed up by then.

    Signups are counted per date first (one row per date), so the running
    total runs over the calendar, not over the customers.
    """
    clipped = signups.where(F.col("signup_date").isNotNull() & (F.col("signup_date") <= C.date_literal(end)))
    per_day = clipped.groupBy(F.greatest(F.col("signup_date"), C.date_literal(start)).alias("day")).agg(
        F.count(F.lit(1)).alias("_new"))
    days = signups.sparkSession.range(1).select(C.calendar(start, end, "day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(per_day, "day", "left")
            .select("day", F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("long").alias("eligible")))


def customer_change_frequency(feed: DataFrame) -> DataFrame:
    """Per customer: inserts, updates, deletes and unusable codes, first and last dates."""
    once = feed.dropDuplicates(["feed_date", "batch_name", "line_no"])
    op = F.col("op")
    return once.groupBy("customerId").agg(
        F.count(F.when(op == "I", 1)).alias("inserts"),
        F.count(F.when(op == "U", 1)).alias("updates"),
        F.count(F.when(op == "D", 1)).alias("deletes"),
        F.count(F.when(F.coalesce(~op.isin("I", "U", "D"), F.lit(True)), 1)).alias("other_ops"),
        F.min("feed_date").alias("first_feed"),
        F.max("feed_date").alias("last_feed"),
    ).select("customerId", *[F.col(c).cast("long").alias(c) for c in ("inserts", "updates", "deletes", "other_ops")],
             "first_feed", "last_feed")


def late_arrival_report(orders: DataFrame) -> DataFrame:
    """Per landing date: rows, rows for an earlier order day, largest lag, NULL dates."""
    day = F.to_date("orderDate")
    return orders.groupBy("feed_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum((day < F.col("feed_date")).cast("long")).alias("late"),
        F.max(F.datediff(F.col("feed_date"), day)).cast("int").alias("max_lag_days"),
        F.sum(F.col("orderDate").isNull().cast("long")).cast("long").alias("null_dates"),
    ).select("feed_date", "rows", F.coalesce("late", F.lit(0)).cast("long").alias("late"),
             "max_lag_days", "null_dates")


def eligible_customers(signups: DataFrame, start: str, end: str, minimum: int = 100) -> DataFrame:
    """Days from ``start`` to ``end`` with at least ``minimum`` customers signed up."""
    return eligible_counts(signups, start, end).where(F.col("eligible") >= minimum)
