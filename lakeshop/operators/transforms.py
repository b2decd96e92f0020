"""Generic table transformations: renames, stamps, latest rows and numbering.

The latest or first row per key is taken with an aggregate (``max_by`` over
an ordering struct) rather than a window: the aggregate combines map-side,
so a key holding a large share of the rows never lands whole in one task.
Numbering rows at scale uses buckets: counts per bucket are small, their
running offsets are computed on that small table, and each bucket is
numbered in its own task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop.functions import columns as C
from lakeshop.session import materialize


def rename_columns(df: DataFrame, mapping: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Rename feed columns to warehouse names; names match ignoring case.

    With ``strict`` an unknown source name raises instead of being skipped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    resolved = {}
    for src, dst in mapping.items():
        actual = by_lower.get(src.lower())
        if actual is None:
            if strict:
                raise ValueError(f"column {src!r} not found among {df.columns}")
            continue
        resolved[actual] = dst
    return df.withColumnsRenamed(resolved)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def stamp_audit_columns(df: DataFrame, op: str, run_ts: str, source: str) -> DataFrame:
    """Replace the audit columns with one batch's change code, stamps and source."""
    ts = C.ts_literal(run_ts)
    return df.withColumns({
        "op": F.lit(op),
        "created_at": ts,
        "updated_at": ts,
        "batch_id": F.date_format(ts, "yyyyMMdd_HHmmss"),
        "source": F.lit(source),
    })


def stamp_scd2_columns(df: DataFrame, run_ts: Column) -> DataFrame:
    """Open a version: start at the run time, open end, active."""
    return df.withColumns({
        "record_start_ts": run_ts,
        "record_end_ts": C.open_end(),
        "active_flag": F.lit(1).cast("int"),
    })


def filter_cdc_operations(df: DataFrame, ops: Iterable[str], column: str = "cdc_operation") -> DataFrame:
    """Keep changes whose code is one of ``ops`` (case-sensitive; NULL matches none)."""
    return df.where(F.col(column).isin(list(ops)))


def current_versions(dim: DataFrame) -> DataFrame:
    """Active versions of a dimension."""
    return dim.where(F.col("active_flag") == 1)


def conform_to_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project rows onto a table's named, typed columns, dropping extras."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


# Columns of random digits, which no codec shortens; they are most of what a feed row weighs.
PACKED = ("orderDetailId", "orderId", "productId", "customerId", "order_details_id", "order_id", "product_id",
          "customer_id", "order_customer_id", "hash_value")


def pack_ids(df: DataFrame) -> DataFrame:
    """Turn id and digest columns into short bytes before rows are sent to other tasks."""
    return df.withColumns({f.name: C.packed_text(f.name) for f in df.schema.fields
                           if f.name in PACKED and isinstance(f.dataType, T.StringType)})


def unpack_ids(df: DataFrame) -> DataFrame:
    """Turn what :func:`pack_ids` packed into texts again."""
    return df.withColumns({f.name: C.unpacked_text(f.name) for f in df.schema.fields
                           if f.name in PACKED and isinstance(f.dataType, T.BinaryType)})


def _pick_per_key(df: DataFrame, keys: list[str], order: list[str], largest: bool, packed: bool) -> DataFrame:
    # Keys are not sent a second time among the other columns.
    rest = [c for c in df.columns if c not in keys]
    agg = F.max_by if largest else F.min_by
    picked = pack_ids(df).groupBy(*keys).agg(agg(F.struct(*rest), F.struct(*order)).alias("_row"))
    chosen = picked.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])
    return chosen if packed else unpack_ids(chosen)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], packed: bool = False) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple; with ``packed``, ids stay as :func:`pack_ids` leaves them."""
    return _pick_per_key(df, keys, order, True, packed)


def first_per_key(df: DataFrame, keys: list[str], order: list[str], packed: bool = False) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple; ``packed`` as in :func:`latest_per_key`."""
    return _pick_per_key(df, keys, order, False, packed)


def number_rows(
    df: DataFrame,
    name: str,
    major: list[str],
    tie: list[str],
    start_after: Column | int = 0,
    buckets: int = 64,
) -> DataFrame:
    """Give every row a unique, dense number after ``start_after``.

    Numbers increase with the ``major`` columns; inside one major value the
    order is a hash bucket of ``tie`` and then ``tie`` itself.  Each
    ``(major, bucket)`` is numbered in its own task; a small table of bucket
    sizes supplies the offsets.
    """
    b = F.pmod(F.xxhash64(*[F.col(t) for t in tie]), F.lit(buckets)).alias("_bucket")
    tagged = df.withColumn("_bucket", b)
    sizes = tagged.groupBy(*major, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(*[F.col(m) for m in major], F.col("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    within = Window.partitionBy(*major, "_bucket").orderBy(*[F.col(t) for t in tie])
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    numbered = (
        tagged.join(F.broadcast(offsets), on=[*major, "_bucket"], how="inner")
        .withColumn(name, (start + F.col("_offset") + F.row_number().over(within)).cast("long"))
    )
    return numbered.drop("_bucket", "_offset")


def number_in_order(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Number rows 1..N in a total order, without funnelling them into one task.

    The rows are range-partitioned and sorted, written once to the shared
    checkpoint folder so both passes see the same placement, then each
    partition's rows are offset by the sizes of the partitions before it.
    """
    sorted_df = materialize(df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ))
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + 1).cast("long"))
        .drop("_part", "_mono", "_offset")
    )


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def sort_orders_newest_first(orders: DataFrame, partition_cols: list[str] | None = None) -> DataFrame:
    """Orders newest first; within files when ``partition_cols`` are given."""
    if partition_cols:
        return orders.sortWithinPartitions(*partition_cols, F.col("order_date").desc())
    return orders.orderBy(F.col("order_date").desc())
