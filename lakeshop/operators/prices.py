"""The price of a product at an instant, from its dated price records.

A best seller is on a large share of all lines, so its lines must not meet all
its prices in one task.  Prices are therefore laid out by day: each day on which
a product sold gets the price carried over from before and the changes of that
day, and lines look up their product and day.  A product's lines thus spread
over as many tasks as it has days, and only the short list of one day's changes
is searched per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.session import materialize

# Records rank by their time, then by where they landed.
RANK = ["updated_at", "feed_date", "batch_name", "line_no"]


def daily_prices(sold: DataFrame, records: DataFrame) -> DataFrame:
    """What is needed to price each ``product_id`` on each ``day`` of ``sold``.

    ``carried`` is the last price set before the day, ``changes`` lists the
    day's records in order, and ``first`` is the product's first price ever;
    each is a struct with a ``price``.  Products without a record are left out.
    ``day`` may be NULL.
    """
    change = F.struct(*RANK, "price")
    changes = (records.where(F.col("updated_at").isNotNull() & F.col("product_id").isNotNull())
               .groupBy("product_id", F.to_date("updated_at").alias("day"))
               .agg(F.array_sort(F.collect_list(change)).alias("changes")))
    wanted = sold.select("product_id", "day", F.lit(True).alias("wanted")).distinct()
    days = changes.unionByName(wanted, allowMissingColumns=True).groupBy("product_id", "day").agg(
        F.first("changes", ignorenulls=True).alias("changes"), F.max("wanted").alias("wanted"))
    in_order = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first())
    carried = F.last(F.element_at("changes", -1), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first(F.element_at("changes", 1), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (days.select("*", carried.alias("carried"), first.alias("first"))
            .where("wanted AND first IS NOT NULL").drop("wanted"))


def price_at(lines: DataFrame, records: DataFrame, time: str, name: str = "price") -> DataFrame:
    """Add each line's product price in force at ``time``.

    That is the price of the latest record not after ``time``; before the first
    record, or without a time, it is that of the first.  It is NULL for a
    product without dated records.  ``lines`` and ``records`` have ``product_id``;
    records also have ``price`` and the columns of ``RANK``.
    """
    dated = lines.withColumn("_day", F.to_date(time))
    days = daily_prices(dated.select("product_id", F.col("_day").alias("day")), records).select(
        F.col("product_id").alias("_product"), F.col("day").alias("_price_day"), "changes", "carried", "first")
    joined = dated.join(days, (F.col("product_id") == F.col("_product")) & F.col("_day").eqNullSafe(F.col("_price_day")), "left")
    earlier = F.filter("changes", lambda c: c["updated_at"] <= F.col(time))
    in_force = F.coalesce(F.try_element_at(earlier, F.lit(-1)), "carried", "first")
    return joined.select(*[F.col(c) for c in lines.columns], in_force["price"].alias(name))


def _around(changes: DataFrame, days: int) -> DataFrame:
    """One row for each of the ``days`` days before and from ``changed_on`` on."""
    return (changes.withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))))
            .withColumn("day", F.date_add("changed_on", F.col("offset"))))


def _units(sales: DataFrame, key: list[str]) -> DataFrame:
    """Units before and after, per ``key``, of sales that know their ``offset``."""
    return sales.groupBy(*key).agg(*[
        F.coalesce(F.sum(F.when(side, F.col("units"))), F.lit(0)).cast("long").alias(name)
        for name, side in (("before", F.col("offset") < 0), ("after", F.col("offset") >= 0))])


def price_change_effect(history: DataFrame, sold: DataFrame, days: int = 28) -> DataFrame:
    """How each price change moved its product's sales, against the whole shop's.

    ``history`` is a product price history and ``sold`` has ``product_id``,
    ``order_date`` and ``product_quantity``.  Units sold in the ``days`` days before
    the change are set beside those in as many days from the change on.  An
    ``effect`` of 1 means that the product moved with the shop; it is NULL where a
    sum that it divides by is 0.  Sales are summed by day first, so a best seller
    brings no more than one row a day.
    """
    changes = history.where("change <> 0").select(
        "product_id", F.to_date("record_start_ts").alias("changed_on"), "record_start_ts",
        F.col("previous_price").alias("old_price"), F.col("product_price").alias("new_price"))
    changes = materialize(changes)
    daily = materialize(sold.where("order_date IS NOT NULL").groupBy("product_id", F.col("order_date").alias("day"))
                        .agg(F.sum("product_quantity").alias("units")))
    own = _units(_around(changes, days).join(daily, ["product_id", "day"]), ["product_id", "record_start_ts"])
    shop_daily = daily.groupBy("day").agg(F.sum("units").alias("units"))
    shop = _units(_around(changes.select("changed_on").distinct(), days).join(shop_daily, "day"), ["changed_on"])
    joined = (changes.join(own.withColumnsRenamed({"before": "units_before", "after": "units_after"}),
                           ["product_id", "record_start_ts"], "left")
              .join(shop.withColumnsRenamed({"before": "shop_units_before", "after": "shop_units_after"}), "changed_on", "left"))
    sums = ["units_before", "units_after", "shop_units_before", "shop_units_after"]
    growth = F.col("units_after") / F.nullif("units_before", F.lit(0))
    shop_growth = F.nullif("shop_units_after", F.lit(0)) / F.nullif("shop_units_before", F.lit(0))
    return joined.na.fill(0, sums).select("product_id", "changed_on", "old_price", "new_price", *sums,
                                          (growth / shop_growth).alias("effect"))
