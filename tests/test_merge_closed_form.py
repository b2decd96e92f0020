"""The classic customer merge, replayed from empty, agrees with its closed form
in DuckDB: a version opened on a day is closed by the key's next later U or D
day, one second before that day starts."""

from __future__ import annotations

import os

import pytest

from lakeshop.plans import jobs
from tests.compare import duckdb_rows, normalized

CLOSED_FORM = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerId, feed_date
                               ORDER BY updated_at DESC, batch_name DESC, line_no DESC) AS rn
  FROM customer_feed
), ev AS (SELECT * FROM ranked WHERE rn = 1 AND op IN ('I', 'U', 'D'))
SELECT a.op AS cdc_operation, a.customerId AS customer_id, a.email AS cust_email, a.phone AS cust_phone,
       a.address AS cust_address, a.country AS cust_country, a.city AS cust_city,
       sha256(concat_ws('', a.phone, a.address, a.country, a.city, a.name)) AS hash_value,
       CAST(a.feed_date AS TIMESTAMP) AS record_start_ts,
       coalesce((SELECT CAST(min(b.feed_date) AS TIMESTAMP) - INTERVAL 1 SECOND FROM ev b
                 WHERE b.customerId = a.customerId AND b.feed_date > a.feed_date AND b.op IN ('U', 'D')),
                TIMESTAMP '9999-12-31') AS record_end_ts,
       CASE WHEN EXISTS (SELECT 1 FROM ev b WHERE b.customerId = a.customerId AND b.feed_date > a.feed_date
                         AND b.op IN ('U', 'D')) THEN 0 ELSE 1 END AS active_flag,
       string_split(a.name, ' ')[1] AS cust_first_name, string_split(a.name, ' ')[2] AS cust_last_name
FROM ev a WHERE a.op IN ('I', 'U')
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classic_customer_merge_matches_closed_form(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    cols, expected = duckdb_rows(root, CLOSED_FORM)
    got = jobs.merge_dim_customer(spark, root).drop("customer_sk")
    assert got.columns == cols
    assert normalized(got.collect()) == normalized(expected)
