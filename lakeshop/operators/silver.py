"""Bronze-to-Silver transforms of the four feeds.

Each transform is one projection: warehouse names, derived columns and the
opening version stamps, with no filter, deduplication or validation.  The
run time of a row is its landing date at 00:00:00, so a backfill of many
dates gives the same rows as one run per date.  Silver rows keep the file
name and line they came from (``batch_name``, ``line_no``) as lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop import schemas
from lakeshop.functions import columns as C
from lakeshop.operators import transforms as X


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in schemas.SILVER_LINEAGE if c in df.columns]


def silver_customers(bronze: DataFrame, lineage: bool = True) -> DataFrame:
    """Customer feed rows to Silver customers.

    The row hash covers phone, address, country, city and name in that
    order, joined without separator and skipping NULLs; the name is split at
    single spaces into first and second piece, then dropped.
    """
    run_ts = C.run_time("feed_date")
    df = bronze.select(
        *schemas.CUSTOMER_RENAMES.keys(), "name", "state", "zipcode", "signup_date",
        *schemas.AUDIT_COLUMNS, "feed_date", *_lineage(bronze),
        C.row_hash("phone", "address", "country", "city", "name").alias("hash_value"),
        C.name_part("name", 1).alias("cust_first_name"),
        C.name_part("name", 2).alias("cust_last_name"),
    )
    df = X.rename_columns(df, schemas.CUSTOMER_RENAMES)
    df = X.stamp_scd2_columns(df, run_ts).withColumn("ingestion_date", F.col("feed_date"))
    cols = schemas.SILVER_CUSTOMER_COLUMNS + (_lineage(bronze) if lineage else [])
    return df.select(*cols)


def silver_products(records: DataFrame, lineage: bool = True) -> DataFrame:
    """Parsed product records to Silver products.

    The hash covers name, brand, description, category and the unrounded
    price written as its shortest decimal; the stored price is then rounded
    half away from zero to cents.
    """
    run_ts = C.run_time("feed_date")
    df = records.select(
        *schemas.PRODUCT_RENAMES.keys(), "price", *schemas.AUDIT_COLUMNS, "feed_date",
        *_lineage(records),
        C.row_hash("productName", "brandName", "productDescription", "productCategory",
                   C.double_text("price")).alias("hash_value"),
    )
    df = X.rename_columns(df, schemas.PRODUCT_RENAMES)
    df = df.withColumn("product_price", C.round_price("price")).drop("price")
    df = X.stamp_scd2_columns(df, run_ts).withColumn("ingestion_date", F.col("feed_date"))
    cols = schemas.SILVER_PRODUCT_COLUMNS + (_lineage(records) if lineage else [])
    return df.select(*cols)


def silver_orders(bronze: DataFrame, lineage: bool = True) -> DataFrame:
    """Order headers to Silver orders: order date, its year and month, load date."""
    df = X.rename_columns(bronze, schemas.ORDER_RENAMES)
    df = X.drop_columns(df, "op")
    df = df.withColumns({
        "order_date": C.to_order_date("orderDate"),
    }).withColumns({
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "ingestion_date": F.col("feed_date"),
    })
    cols = schemas.SILVER_ORDER_COLUMNS + (_lineage(bronze) if lineage else [])
    return df.select(*cols)


def silver_order_details(bronze: DataFrame, lineage: bool = True) -> DataFrame:
    """Order lines to Silver order details; quantities are kept as they are."""
    df = X.rename_columns(bronze, schemas.ORDER_LINE_RENAMES)
    df = X.drop_columns(df, "op").withColumn("ingestion_date", F.col("feed_date"))
    cols = schemas.SILVER_ORDER_LINE_COLUMNS + (_lineage(bronze) if lineage else [])
    return df.select(*cols)
