"""Raw product records: every reason for quarantine, and what good ones become."""

from __future__ import annotations

import datetime as dt

from lakeshop import schemas
from lakeshop.operators import quality as Q
from lakeshop.operators import retail as RT
from lakeshop.plans import analytics
from lakeshop.sources import product_files as PF

TIME = "2025-03-01 10:00:00.000000"


def _record(product="p1", price="12.5", category="Books", op="U", updated=TIME, more=()):
    return ",".join([product, "name", "brand", '"a, ""b""\nc"', price, category, op, TIME, updated, "b", "s", *more])


# Made up for the test.
RECORDS = [
    (_record(), []),
    (_record(op="D", price="", category=""), []),
    (_record(price="1e3"), []),
    (_record(more=["x"]), ["field_count"]),
    ("p1,name", ["field_count"]),
    (_record(product=""), ["null_key"]),
    (_record(op="u"), ["bad_op"]),
    (_record(op="", price="0"), ["bad_op", "bad_price"]),
    (_record(updated=""), ["bad_time"]),
    (_record(updated="2025-02-30 10:00:00.000000"), ["bad_time"]),
    (_record(updated="2025-03-01"), ["bad_time"]),
    (_record(price="NaN"), ["bad_price"]),
    (_record(price="Infinity"), ["bad_price"]),
    (_record(price="12f"), ["bad_price"]),
    (_record(price="-1"), ["bad_price"]),
    (_record(category="books"), ["bad_category"]),
    (_record(product="", op="X", updated="?", price="", category="Books "),
     ["null_key", "bad_op", "bad_time", "bad_price", "bad_category"]),
    (_record(), []),
]


def _files(spark):
    body = "\n".join([",".join(schemas.PRODUCT_FILE_HEADER), *[text for text, _ in RECORDS]]) + "\n"
    return spark.createDataFrame([("f", dt.date(2025, 3, 1), "b.csv", body)],
                                 "file_path string, feed_date date, batch_name string, body string")


def test_every_reason_is_found(spark):
    good, bad = Q.quarantine(PF.split_product_files(_files(spark)), RT.product_record_rules())
    assert {r["line_no"]: r["reasons"] for r in bad.collect()} == {
        n: reasons for n, (_, reasons) in enumerate(RECORDS, start=1) if reasons}
    assert sorted(r["line_no"] for r in good.collect()) == [n for n, (_, reasons) in enumerate(RECORDS, start=1) if not reasons]


def test_quarantined_records_are_stored_with_their_reasons(spark, tmp_path):
    _files(spark).write.parquet(str(tmp_path / "product_files.parquet"))
    rows = analytics.quarantine_product_records(spark, str(tmp_path)).collect()
    assert {r["line_no"]: (r["productId"], r["reasons"]) for r in rows} == {
        n: (None if reasons[0] in ("field_count", "null_key") else "p1", reasons)
        for n, (_, reasons) in enumerate(RECORDS, start=1) if reasons}
