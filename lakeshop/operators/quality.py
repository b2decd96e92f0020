"""Data-quality checks: table constraints as queries, quarantine and profiling.

The warehouse's key, NOT NULL and width constraints are expressed as
queries that return the violating rows, so a load can fail before it
appends anything.  Quarantine splits a feed into good rows and bad rows
carrying the names of the rules they broke.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_POSITION = ["feed_date", "batch_name", "line_no"]


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"), "key_value", F.col("rows").cast("long"),
        F.when(F.col("key_value").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"),
    )


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """The names of the rules whose condition holds, in the given order."""
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Rows with a NULL in a required column, and which columns failed."""
    failed = failed_rules([(c, F.col(c).isNull()) for c in cols])
    return (df.select(F.lit(table_name).alias("table_name"), *FILE_POSITION, failed.alias("failed"))
            .where(F.size("failed") > 0))


def check_max_length(df: DataFrame, widths: Mapping[str, tuple[Column, int]], table_name: str) -> DataFrame:
    """One row per row and column whose value is longer than its width.

    ``widths`` maps a warehouse column name to (value expression, width);
    lengths count characters, not bytes, and NULLs never fail.
    """
    checks = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.char_length(value).cast("int").alias("length"),
                 F.lit(width).alias("width"))
        for name, (value, width) in widths.items()
    ])
    over = F.filter(checks, lambda s: s["length"] > s["width"])
    return (df.select(*FILE_POSITION, F.explode(over).alias("_c"))
            .select(F.lit(table_name).alias("table_name"), F.col("_c.column_name").alias("column_name"),
                    *FILE_POSITION, F.col("_c.length").alias("length")))


def quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into good ones and bad ones with a ``reasons`` array."""
    tagged = df.withColumn("reasons", failed_rules(rules))
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return good, bad


def known_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` with a marker column, for lookups."""
    return df.select(F.col(key).alias(f"_{flag}")).where(F.col(f"_{flag}").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Groups of file lines that landed more than once.

    Rows equal in landing date, file name and line are equal in every
    column, so those three identify a group.
    """
    return (df.groupBy(*FILE_POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), *FILE_POSITION, F.col("copies").cast("long")))


def dq_summary(df: DataFrame, feed: str, key: str, compare: Sequence[str]) -> DataFrame:
    """Per landing date: rows, exact repeats, unusable change codes, NULL keys.

    ``compare`` lists the columns that make two rows the same row.
    """
    usable = F.col("op").isin("I", "U", "D")
    per_row = df.groupBy(*compare).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.coalesce(~usable, F.lit(True))).alias("_bad_op"),
        F.first(F.col(key).isNull()).alias("_null_key"),
    )
    return per_row.groupBy("feed_date").agg(
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.sum(F.when(F.col("_bad_op"), F.col("_n")).otherwise(0)).cast("long").alias("bad_op"),
        F.sum(F.when(F.col("_null_key"), F.col("_n")).otherwise(0)).cast("long").alias("null_key"),
    ).select(F.lit(feed).alias("feed"), "feed_date", "rows", "repeated", "bad_op", "null_key")


def scd2_integrity_report(dim: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Keys whose history breaks the type-2 rules.

    Counts active versions, inverted intervals and overlapping pairs of
    closed ranges.  Overlaps are counted with a sweep over the key's start
    and end events, so no pair of versions is ever materialised.
    """
    valid = dim.where(F.col("record_end_ts") >= F.col("record_start_ts"))
    starts = valid.select(key, F.col("record_start_ts").alias("_t"), F.lit(0).alias("_kind"),
                          F.col(surrogate).alias("_id"))
    ends = valid.select(key, F.col("record_end_ts").alias("_t"), F.lit(1).alias("_kind"),
                        F.col(surrogate).alias("_id"))
    w = Window.partitionBy(key).orderBy("_t", "_kind", "_id").rowsBetween(Window.unboundedPreceding, 0)
    swept = starts.unionByName(ends).select(
        key, "_kind",
        F.sum(1 - F.col("_kind")).over(w).alias("_starts"),
        F.sum(F.col("_kind")).over(w).alias("_ends"),
    ).where(F.col("_kind") == 0)
    overlaps = swept.groupBy(key).agg(F.sum(F.col("_starts") - 1 - F.col("_ends")).cast("long").alias("overlaps"))
    per_key = dim.groupBy(key).agg(
        F.count(F.when(F.col("active_flag") == 1, 1)).alias("active_versions"),
        F.count(F.when(F.col("record_end_ts") < F.col("record_start_ts"), 1)).alias("inverted"),
    )
    return (per_key.join(overlaps, key, "left")
            .select(key, "active_versions", "inverted", F.coalesce("overlaps", F.lit(0)).cast("long").alias("overlaps"))
            .where((F.col("active_versions") > 1) | (F.col("inverted") > 0) | (F.col("overlaps") > 0)))
