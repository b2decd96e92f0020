"""The sales mart: order lines with their order, product and customer.

Three ways to pick dimension versions:

* ``all``: every version of the product and of the customer, so a line
  repeats once per version pair (revenue is overstated where versions
  multiply; this is the classic mart's result);
* ``current``: only active versions;
* ``as_of``: the version in effect on the order day, i.e. the key's latest
  version starting before the end of that day, else its earliest version.

The as-of pick never pairs every line with every version of its key.  The
distinct ``(key, order day)`` pairs are taken first (a map-side aggregate,
so a best-selling product shrinks to at most one row per day), each pair
finds its version with a forward-filling window over the key's versions and
pairs, and the lines then join the result on ``(key, day)``.

Orders get their customer before they meet their lines, and lines their
product last: an order is sent once and not once per line, and the long
product names are not sent on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop import schemas
from lakeshop.functions import columns as C
from lakeshop.operators import transforms as X
from lakeshop.session import materialize

MART_COLUMNS = [f.name for f in schemas.SALES_MART.fields]

ORDER_FIELDS = ["order_id", "order_customer_id", "order_date", "payment_method", "order_platform", "order_month", "order_year"]
LINE_FIELDS = ["order_id", "order_details_id", "product_id", "product_quantity"]
PRODUCT_FIELDS = ["product_name", "brand_name", "product_category", "product_price"]
CUSTOMER_FIELDS = ["cust_city", "cust_country"]


def join_order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders with their lines; orders without lines and orphan lines vanish."""
    return orders.join(details.select(*LINE_FIELDS), "order_id", "inner")


def asof_pick(pairs: DataFrame, key: str, day: str, versions: DataFrame, vkey: str,
              fields: list[str]) -> DataFrame:
    """For each ``(key, day)`` pair, the version in effect at the end of that day.

    That is the version with the latest ``record_start_ts`` before ``day`` +
    1 day, else the key's earliest version; a NULL day takes the earliest.
    Returns ``key``, ``day`` and a struct ``_v`` of ``fields``.
    """
    probe_ts = (F.col(day).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
    p = pairs.select(F.col(key).alias("_k"), F.col(day).alias("_day"), probe_ts.alias("_ts"),
                     F.lit(0).alias("_kind"), F.lit(None).cast(
                         versions.select(F.struct(*fields)).schema[0].dataType).alias("_v"))
    v = versions.select(F.col(vkey).alias("_k"), F.lit(None).cast("date").alias("_day"),
                        F.col("record_start_ts").alias("_ts"), F.lit(1).alias("_kind"),
                        F.struct(*fields).alias("_v"))
    both = p.unionByName(v)
    order = [F.col("_ts").asc_nulls_first(), F.col("_kind")]
    before = Window.partitionBy("_k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_k").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    picked = both.select(
        "_k", "_day", "_kind",
        F.coalesce(F.last("_v", ignorenulls=True).over(before),
                   F.first("_v", ignorenulls=True).over(whole)).alias("_v"),
    ).where((F.col("_kind") == 0) & F.col("_v").isNotNull())
    return picked.select(F.col("_k").alias(key), F.col("_day").alias(day), "_v")


def _attach_asof(lines: DataFrame, pairs_from: DataFrame, key: str, versions: DataFrame, vkey: str,
                 fields: list[str]) -> DataFrame:
    pairs = pairs_from.select(key, "order_date").distinct()
    picked = asof_pick(pairs, key, "order_date", versions, vkey, fields)
    picked = picked.select(F.col(key).alias("_pk"), F.col("order_date").alias("_pd"),
                           *[F.col(f"_v.{f}").alias(f) for f in fields])
    cond = (lines[key] == picked["_pk"]) & lines["order_date"].eqNullSafe(picked["_pd"])
    return lines.join(picked, cond, "inner").drop("_pk", "_pd")


def sales_mart(orders: DataFrame, details: DataFrame, dim_product: DataFrame,
               dim_customer: DataFrame, versions: str = "all", columns: tuple[str, ...] | None = None) -> DataFrame:
    """The mart's 15 columns; ``versions`` is ``all``, ``current`` or ``as_of``.

    ``columns`` names others to return instead, of the mart or of the facts: what
    a report does not need is then left out before the joins.
    """
    columns = columns or tuple(MART_COLUMNS)
    if versions not in ("all", "current", "as_of"):
        raise ValueError(f"versions must be all, current or as_of, not {versions!r}")
    # Ids travel packed through all joins; only the result has them as texts.
    dim_product = X.pack_ids(dim_product.select("product_id", "record_start_ts", "active_flag", *PRODUCT_FIELDS))
    dim_customer = X.pack_ids(dim_customer.select("customer_id", "record_start_ts", "active_flag", *CUSTOMER_FIELDS))
    orders = X.pack_ids(orders.select(*ORDER_FIELDS))
    details = X.pack_ids(details.select(*LINE_FIELDS))
    if versions == "current":
        dim_product = dim_product.where(F.col("active_flag") == 1)
        dim_customer = dim_customer.where(F.col("active_flag") == 1)
    if versions == "as_of":
        placed = _attach_asof(orders, orders, "order_customer_id", dim_customer, "customer_id", CUSTOMER_FIELDS)
    else:
        placed = join_customer_dim(orders, dim_customer)
    lines = join_order_lines(placed.withColumn("customer_id", F.col("order_customer_id")), details)
    needed = {*columns, "order_date", "product_id", "product_quantity"}
    lines = lines.select(*[c for c in lines.columns if c in needed])
    if versions == "as_of":
        # Materialised once: the lookup takes its (key, day) pairs from it.
        lines = materialize(lines)
        joined = _attach_asof(lines, lines, "product_id", dim_product, "product_id", PRODUCT_FIELDS)
    else:
        joined = join_product_dim(lines, dim_product)
    return X.unpack_ids(joined.withColumn(
        "total_revenue", C.line_revenue("product_price", "product_quantity")
    ).select(*columns))


def revenue_total(mart: DataFrame) -> Column:
    """Sum of line revenue with each line rounded to cents, as ``decimal(18,2)``."""
    return F.sum(C.money("total_revenue")).cast("decimal(18,2)")


def join_product_dim(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines with every version of their product."""
    return lines.join(dim_product.select("product_id", *PRODUCT_FIELDS), "product_id", "inner")


def join_customer_dim(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lines with every version of their order's customer."""
    c = dim_customer.select(F.col("customer_id").alias("order_customer_id"), *CUSTOMER_FIELDS)
    return lines.join(c, "order_customer_id", "inner")
