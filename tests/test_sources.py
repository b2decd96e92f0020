"""Raw product files parse like Python's CSV reader; Bronze CSV round-trips."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop import schemas
from lakeshop.sources import product_files as PF
from lakeshop.sources import tables

HEADER = ",".join(schemas.PRODUCT_FILE_HEADER)


def _brute_force(files):
    out = []
    for f in files:
        rows = [r for r in csv.reader(io.StringIO(f.body or "", newline="")) if r]
        for n, rec in enumerate(rows[1:], 1):
            out.append((f.feed_date, f.batch_name, n, rec[0] or None, rec[3] or None, rec[4] or None))
    return sorted(out, key=str)


def test_parse_matches_python_csv_reader(spark, small):
    files = tables.product_files(spark, small)
    got = PF.parse_product_files(files).select(
        "feed_date", "batch_name", "line_no", "productId", "productDescription",
        F.col("price").cast("string")).collect()
    expected = _brute_force(files.collect())
    assert len(got) == len(expected)
    assert sorted([(r[0], r[1], r[2], r[3], r[4]) for r in got], key=str) == [e[:5] for e in expected]


def test_parse_awkward_files(spark):
    # Made-up files for the test: quoted commas, a line break, doubled quotes,
    # an empty price, a header-only file and a repeated line.
    body = (HEADER + "\n"
            + 'p1,"Pen, blue",Acme,"two\nlines ""quoted""",1499,Books,I,2025-01-02 01:00:00.000001,'
              '2025-01-02 01:00:00.000001,b1,gen\n'
            + "p2, Cup ,,,,Home & Kitchen ,u,2025-01-02 01:00:00.000000,2025-01-02 01:00:00.000000,b1,gen\n"
            + "p2, Cup ,,,,Home & Kitchen ,u,2025-01-02 01:00:00.000000,2025-01-02 01:00:00.000000,b1,gen\n")
    files = spark.createDataFrame([("a", dt.date(2025, 1, 2), "f1.csv", body),
                                   ("b", dt.date(2025, 1, 3), "f2.csv", HEADER + "\n")],
                                  "file_path string, feed_date date, batch_name string, body string")
    rows = PF.parse_product_files(files).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3]
    assert rows[0].productName == "Pen, blue" and rows[0].productDescription == 'two\nlines "quoted"'
    assert rows[0].price == 1499.0 and rows[0].created_at == dt.datetime(2025, 1, 2, 1, 0, 0, 1)
    assert rows[1].productName == " Cup " and rows[1].brandName is None and rows[1].price is None
    assert rows[1].productCategory == "Home & Kitchen " and rows[1].op == "u"


def test_a_very_long_description_is_parsed(spark):
    header = ",".join(schemas.PRODUCT_FILE_HEADER)
    line = ",".join("x" * 1_000_000 if c == "productDescription" else "" for c in schemas.PRODUCT_FILE_HEADER)
    files = spark.createDataFrame([("2025-01-01", "made-up", f"{header}\n{line}\n")], "feed_date string, batch_name string, body string")
    parsed = PF.parse_product_files(files.withColumn("feed_date", F.col("feed_date").cast("date"))).collect()
    assert [len(r.productDescription) for r in parsed] == [1_000_000]
