"""The guarded customer merge agrees with a plain day-by-day replay of its rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakeshop.plans import daily, jobs
from tests.compare import normalized

OPEN = dt.datetime(9999, 12, 31)
ATTRS = ["cust_email", "cust_phone", "cust_address", "cust_city", "cust_country", "cust_first_name",
         "cust_last_name"]
KEEP = ["cdc_operation", "customer_id", "cust_email", "cust_phone", "cust_address", "cust_country", "cust_city",
        "hash_value", "cust_first_name", "cust_last_name"]


def replay(rows):
    """Merge each day's latest row per key in day order, following the guarded rules."""
    by_day = {}
    for r in rows:
        if r["customer_id"] is None:
            continue
        best = by_day.setdefault(r["ingestion_date"], {}).get(r["customer_id"])
        rank = (r["updated_at"], r["batch_name"], r["line_no"])
        if best is None or rank > best[0]:
            by_day[r["ingestion_date"]][r["customer_id"]] = (rank, r)
    versions, last = {}, {}
    for day in sorted(by_day):
        for key, (_, r) in by_day[day].items():
            op = r["cdc_operation"]
            if op not in ("I", "U", "D"):
                continue
            if key in last and not r["updated_at"] > last[key]:
                continue
            vs = versions.setdefault(key, [])
            active = [v for v in vs if v["active_flag"] == 1]
            start = r["record_start_ts"]
            if op == "D":
                if not active:
                    continue
                for v in active:
                    v["record_end_ts"], v["active_flag"] = start - dt.timedelta(seconds=1), 0
                last[key] = r["updated_at"]
                continue
            if active and all(active[-1][c] == r[c] for c in ATTRS):
                continue
            for v in active:
                v["record_end_ts"], v["active_flag"] = start - dt.timedelta(seconds=1), 0
            vs.append({**{c: r[c] for c in KEEP}, "record_start_ts": start, "record_end_ts": OPEN,
                       "active_flag": 1})
            last[key] = r["updated_at"]
    return versions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_guarded_merge_matches_replay(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    silver = daily.silver_frame(jobs.bronze(spark, root), "customers")
    cols = KEEP + ["record_start_ts", "record_end_ts", "active_flag"]
    expected = [tuple(v[c] for c in cols)
                for vs in replay([r.asDict() for r in silver.collect()]).values() for v in vs]
    got = jobs.merge_dim_customer_guarded(spark, root).select(*cols).collect()
    assert normalized(got) == normalized(expected)
