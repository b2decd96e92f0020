"""The daily Bronze-to-Silver job.

One application takes the four feeds of one or more landing dates to
Silver.  Each feed is written with dynamic partition overwrite, so a run
replaces exactly the partitions of its own dates and a rerun after a crash
leaves Silver as one clean run would.  A feed with no data rows for the run
writes nothing, and a date with no file is an empty batch, not an error.
Running many dates at once (a backfill) gives the same Silver as one run
per date, because every derived value depends only on a row and its date.
"""

from __future__ import annotations

from collections.abc import Iterable
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop.operators import silver as SV
from lakeshop.operators import transforms as X
from lakeshop.plans import storage
from lakeshop.sources import product_files as PF
from lakeshop.sources import tables

FEED_ORDER = ("customers", "products", "orders", "order_details")

# Silver partition columns of each feed.
SILVER_PARTITIONS = {
    "customers": ["ingestion_date"],
    "products": ["ingestion_date"],
    "orders": ["order_year", "ingestion_date"],
    "order_details": ["ingestion_date"],
}

COUNTS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("written", T.BooleanType()),
])


@dataclass
class Bronze:
    """The landed feeds: three row feeds and the raw product files."""

    customers: DataFrame
    product_files: DataFrame
    orders: DataFrame
    order_details: DataFrame
    records: DataFrame | None = None
    """Parsed product records, when the products were landed as typed CSV."""

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> Bronze:
        return cls(
            customers=tables.customer_feed(spark, root),
            product_files=tables.product_files(spark, root),
            orders=tables.order_feed(spark, root),
            order_details=tables.order_line_feed(spark, root),
        )

    def restrict(self, days: Iterable | None) -> Bronze:
        if days is None:
            return self
        ds = [str(d) for d in days]
        pick = F.col("feed_date").isin([F.lit(d).cast("date") for d in ds]) if ds else F.lit(False)
        return Bronze(self.customers.where(pick), self.product_files.where(pick),
                      self.orders.where(pick), self.order_details.where(pick),
                      None if self.records is None else self.records.where(pick))

    def product_records(self) -> DataFrame:
        if self.records is not None:
            return self.records
        return PF.parse_product_files(self.product_files)

    def feed_dates(self) -> DataFrame:
        """Every landing date that has a file in any feed."""
        return (self.customers.select("feed_date")
                .union(self.product_files.select("feed_date"))
                .union(self.orders.select("feed_date"))
                .union(self.order_details.select("feed_date"))
                .distinct())


def silver_frame(bronze: Bronze, feed: str, lineage: bool = True) -> DataFrame:
    """Silver rows of one feed for the dates present in ``bronze``."""
    if feed == "customers":
        return SV.silver_customers(bronze.customers, lineage)
    if feed == "products":
        return SV.silver_products(bronze.product_records(), lineage)
    if feed == "orders":
        return SV.silver_orders(bronze.orders, lineage)
    if feed == "order_details":
        return SV.silver_order_details(bronze.order_details, lineage)
    raise ValueError(feed)


# Rows per written Silver file: a landing date larger than this is split
# over several files (and tasks) so a very large day never lands in one task.
ROWS_PER_FILE = 500_000


def spread_by_day(df: DataFrame, day_col: str, rows_per_day: dict | None,
                  rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Distribute rows over tasks by day, splitting large days into file slices.

    The number of slices of a day is its row count over ``rows_per_file``
    (at least 1), taken from the small per-day count table of the run.
    """
    slices = {d: -(-n // rows_per_file) for d, n in (rows_per_day or {}).items() if n > rows_per_file}
    if slices:
        m = F.create_map(*[x for d, k in slices.items() for x in (F.lit(str(d)).cast("date"), F.lit(k))])
        k = F.coalesce(F.try_element_at(m, F.col(day_col)), F.lit(1))
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), k)
    else:
        salt = F.lit(0)
    return X.unpack_ids(X.pack_ids(df.withColumn("_slice", salt)).repartition(day_col, "_slice").drop("_slice"))


def write_silver(df: DataFrame, path: str, feed: str, overwrite: str = "dynamic",
                 rows_per_day: dict | None = None) -> None:
    """Write Silver rows, replacing only their own partitions by default."""
    parts = SILVER_PARTITIONS[feed]
    df = spread_by_day(df, "ingestion_date", rows_per_day)
    if feed == "orders":
        df = X.sort_orders_newest_first(df, parts)
    storage.write_parquet(df, path, partition_by=parts, overwrite=overwrite)


def _dates_with_files(bronze: Bronze, feed: str) -> DataFrame:
    products = bronze.product_files if bronze.records is None else bronze.records
    src = {"customers": bronze.customers, "products": products,
           "orders": bronze.orders, "order_details": bronze.order_details}[feed]
    return src.select("feed_date").distinct()


def run_feed(spark: SparkSession, bronze: Bronze, feed: str, silver_root: str) -> DataFrame:
    """Run one feed's Silver job for every date in ``bronze``; return its counts."""
    rows = silver_frame(bronze, feed)
    per_day = rows.groupBy(F.col("ingestion_date").alias("feed_date")).agg(F.count(F.lit(1)).alias("rows"))
    counts = (_dates_with_files(bronze, feed).join(per_day, "feed_date", "left")
              .select(F.lit(feed).alias("feed"), "feed_date",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
              .withColumn("written", F.col("rows") > 0))
    collected = counts.collect()
    if any(r.rows > 0 for r in collected):
        write_silver(rows, storage.join(silver_root, feed), feed,
                     rows_per_day={r.feed_date: r.rows for r in collected})
    return spark.createDataFrame(collected, COUNTS_SCHEMA)


def run_daily(spark: SparkSession, bronze: Bronze, silver_root: str, days: Iterable | None = None,
              feeds: Iterable[str] = FEED_ORDER) -> DataFrame:
    """Take the given landing dates (default: all) of each feed to Silver.

    Returns one row per feed and date with a file: data rows read, and
    whether the feed wrote Silver for that date.
    """
    b = bronze.restrict(days)
    results = run_concurrently([lambda f=feed: run_feed(spark, b, f, silver_root) for feed in feeds])
    out = None
    for c in results:
        out = c if out is None else out.unionByName(c)
    return out


def run_concurrently(tasks: list[Callable]) -> list:
    """Run independent Spark actions at the same time from one session.

    Each task submits its own jobs; the scheduler shares the executors among
    them, so small jobs stop waiting on each other.  Results come back in
    task order and the first failure is raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def read_silver(spark: SparkSession, silver_root: str, feed: str) -> DataFrame:
    return spark.read.parquet(storage.join(silver_root, feed))


def empty_run_dates(product_files: DataFrame, records: DataFrame, start: str) -> DataFrame:
    """Product-job run dates that write nothing: no file, or header-only files.

    Run dates go from ``start`` to the last landing date of the files.
    """
    last = product_files.agg(F.max("feed_date").alias("_last"))
    days = last.select(F.explode(F.sequence(F.lit(start).cast("date"), F.col("_last"),
                                            F.expr("INTERVAL 1 DAY"))).alias("run_date"))
    with_files = product_files.select(F.col("feed_date").alias("run_date")).distinct().withColumn("_file", F.lit(True))
    with_rows = records.select(F.col("feed_date").alias("run_date")).distinct().withColumn("_rows", F.lit(True))
    return (days.join(with_files, "run_date", "left").join(with_rows, "run_date", "left")
            .where(F.col("_rows").isNull())
            .select("run_date", F.when(F.col("_file").isNull(), F.lit("no_file"))
                    .otherwise(F.lit("empty")).alias("reason")))



def skip_empty_batch(df: DataFrame, sink: str | None = None) -> bool:
    """True when the batch has no rows, so its sink must stay untouched."""
    return df.isEmpty()


def write_silver_by_ingestion_date(df: DataFrame, path: str, overwrite: str = "dynamic") -> None:
    """Customers, products or order lines as Parquet by load date."""
    storage.write_parquet(spread_by_day(df, "ingestion_date", None), path,
                          partition_by=["ingestion_date"], overwrite=overwrite)


def write_silver_by_year(df: DataFrame, path: str, overwrite: str = "dynamic") -> None:
    """Orders as Parquet by order year and load date, newest first in each file."""
    write_silver(df, path, "orders", overwrite=overwrite)


def batch_row_counts(batches: dict[str, DataFrame]) -> DataFrame:
    """Rows of each named batch of a run, one row per name."""
    out = None
    for name, df in batches.items():
        c = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("batch"), "rows")
        out = c if out is None else out.unionByName(c)
    return out
