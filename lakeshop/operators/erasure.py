"""Erasing the personal data of customers who were deleted.

A customer is erased once every version in the dimension is closed.  Keys,
validity, city and country stay, so that sales keep their customers and places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSONAL = ["cust_email", "cust_phone", "cust_address", "cust_first_name", "cust_last_name", "hash_value"]


def deleted_customers(dim: DataFrame) -> DataFrame:
    """``customer_id`` of the customers without an active version."""
    return dim.groupBy("customer_id").agg(F.max("active_flag").alias("active")).where("active = 0").select("customer_id")


def with_personal_data(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of ``customers`` that still hold personal data."""
    held = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in PERSONAL])
    return rows.where(held).join(customers, "customer_id", "left_semi")


def erase_personal_data(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """The same rows, without personal data in those of ``customers`` (distinct ids)."""
    marked = rows.join(customers.select(F.col("customer_id").alias("_erased")), F.col("customer_id") == F.col("_erased"), "left")
    return marked.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in PERSONAL}).select(*rows.columns)
