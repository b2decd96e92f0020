"""lakeshop: a Spark-native retail lakehouse.

Dated change feeds of an online shop (customers, products, orders and order
lines) are cleaned into partitioned Silver Parquet, merged into type-2
customer and product dimensions, appended to order facts and joined into a
sales mart.  Data-quality checks, reproducible sampling, calendar demand
models and reports run beside the pipeline.  Every step is a DataFrame
transformation that Spark plans and runs on executors.
"""

__all__ = ["schemas"]
