"""Reading the landed feeds from a folder of Parquet tables.

A folder holds one ``{name}.parquet`` per table.  Feeds are read with their
declared schema so every later step sees the same names and types, whatever
the writer inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop import schemas


def table_path(root: str, name: str) -> str:
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder as it is."""
    return spark.read.parquet(table_path(root, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: named, typed columns; absent ones NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def customer_feed(spark: SparkSession, root: str) -> DataFrame:
    """Customer change records as landed, with file date, name and line."""
    return conform(load_table(spark, root, "customer_feed"), schemas.CUSTOMER_FEED)


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Order headers as landed."""
    return conform(load_table(spark, root, "order_feed"), schemas.ORDER_FEED)


def order_line_feed(spark: SparkSession, root: str) -> DataFrame:
    """Order lines as landed."""
    return conform(load_table(spark, root, "order_line_feed"), schemas.ORDER_LINE_FEED)


def product_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw product CSV files: path, date folder, file name and whole body."""
    return load_table(spark, root, "product_files").select(
        F.col("file_path").cast("string"),
        F.col("feed_date").cast("date"),
        F.col("batch_name").cast("string"),
        F.col("body").cast("string"),
    )
