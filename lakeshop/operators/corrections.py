"""Later corrections of orders that a fact holds as they first arrived.

The order feed sends some orders again with changed details.  A later row whose
change code is exactly ``U`` carries the whole order and replaces it; later rows
with any other code change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions import columns as C

PLACE = ["feed_date", "batch_name", "line_no"]
CORRECTED = ["order_customer_id", "order_date", "payment_method", "order_platform"]


def order_corrections(orders: DataFrame) -> DataFrame:
    """Each corrected order's last state, ``last``, and its number of ``corrections``.

    ``orders`` is the feed; a line that landed twice counts once.  The row an
    order first arrived with is no correction, whatever its code.
    """
    place = F.struct(*PLACE)
    is_update = F.coalesce(F.col("op") == "U", F.lit(False))
    state = F.struct(F.col("customerId").alias("order_customer_id"), C.to_order_date("orderDate").alias("order_date"),
                     F.col("paymentMethod").alias("payment_method"), F.col("orderPlatform").alias("order_platform"))
    per_order = (orders.where(F.col("orderId").isNotNull()).dropDuplicates(PLACE)
                 .groupBy(F.col("orderId").alias("order_id"))
                 .agg(F.max_by(state, F.when(is_update, place)).alias("last"), F.count_if(is_update).alias("updates"),
                      F.min_by(is_update, place).alias("began_as_update")))
    corrections = F.col("updates") - F.col("began_as_update").cast("long")
    return per_order.select("order_id", "last", corrections.alias("corrections")).where("corrections > 0")


def apply_corrections(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """The order fact with corrected orders replaced, a NULL replacing a value too.

    Load date and status stay; year and month follow the order date.  Applying
    the same corrections again changes nothing.
    """
    changed = F.col("last").isNotNull()
    joined = fact.join(corrections.select("order_id", "last"), "order_id", "left").withColumns(
        {c: F.when(changed, F.col("last")[c]).otherwise(F.col(c)) for c in CORRECTED})
    return (joined.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
            .select(*fact.columns))
