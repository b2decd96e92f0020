"""Parsing raw product CSV files into typed records.

The product feed arrives as whole CSV files.  Each file is parsed where it
lies, in an executor task: the records are split with standard CSV quoting
(a quoted field may hold commas, line breaks and doubled quotes), numbered
from 1 after the header, and typed with the declared schema in Spark.
Files are independent, so the work spreads over as many tasks as there are
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop import schemas

# Timestamps in product files are written "yyyy-MM-dd HH:mm:ss.SSSSSS" without a
# time zone; they are cast straight to timestamps without time zone, so the
# session's zone never shifts them.

_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.PRODUCT_FILE_HEADER]
    + [
        T.StructField("feed_date", T.DateType()),
        T.StructField("batch_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("n_header", T.IntegerType()),
    ]
)


def _record_splitter(header_cols: list[str], out_cols: list[str]):
    """Build the per-task function that splits file bodies into records.

    It is built as a closure over plain values so the workers receive it by
    value and need nothing of this package installed.
    """

    def split(batches):
        import csv
        import io

        import pandas as pd

        csv.field_size_limit(2 ** 31 - 1)  # descriptions may have any length
        for pdf in batches:
            for body, feed_date, batch_name in zip(pdf["body"], pdf["feed_date"], pdf["batch_name"]):
                out = {c: [] for c in out_cols}
                rows = [r for r in csv.reader(io.StringIO(body or "", newline="")) if r]
                if not rows:
                    continue
                position = {name: i for i, name in enumerate(rows[0])}
                for n, rec in enumerate(rows[1:], start=1):
                    for c in header_cols:
                        i = position.get(c)
                        v = rec[i] if i is not None and i < len(rec) else None
                        out[c].append(v if v != "" else None)
                    out["feed_date"].append(feed_date)
                    out["batch_name"].append(batch_name)
                    out["line_no"].append(n)
                    out["n_fields"].append(len(rec))
                    out["n_header"].append(len(rows[0]))
                if out["line_no"]:
                    yield pd.DataFrame(out, columns=out_cols)

    return split


def split_product_files(files: DataFrame) -> DataFrame:
    """Every data record of ``files`` as texts, with its number of fields and its header's.

    Fields beyond the header's are left out and missing ones are NULL, like
    empty ones.
    """
    splitter = _record_splitter(list(schemas.PRODUCT_FILE_HEADER), _RAW_SCHEMA.fieldNames())
    return files.select("feed_date", "batch_name", "body").mapInPandas(splitter, _RAW_SCHEMA)


def typed_product_records(raw: DataFrame) -> DataFrame:
    """Apply the product feed's declared types to string records."""
    return raw.select(
        "productId", "productName", "brandName", "productDescription",
        F.expr("try_cast(price AS DOUBLE)").alias("price"),
        "productCategory", "op",
        F.col("created_at").try_cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").try_cast("timestamp_ntz").alias("updated_at"),
        "batch_id", "source", "feed_date", "batch_name",
        F.col("line_no").cast("int").alias("line_no"),
    )


def parse_product_files(files: DataFrame) -> DataFrame:
    """One typed row per data record of every file in ``files``.

    ``files`` has ``feed_date``, ``batch_name`` and ``body`` (the whole file).
    A repeated line gives two records; a header-only file gives none.
    """
    return typed_product_records(split_product_files(files))
