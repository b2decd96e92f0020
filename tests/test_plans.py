"""Plan shapes: no row-at-a-time Python, no cartesian products."""

from __future__ import annotations

import pytest

from lakeshop.plans import analytics, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.sales_mart_as_of_frame, analytics.latest_customer_profile, analytics.check_max_length,
    analytics.top_products_by_revenue, analytics.quarantine_orders,
])
def test_no_python_udf_or_cartesian(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_latest_rows_use_partial_aggregation(spark, small):
    plan = _plan(analytics.latest_customer_profile(spark, small))
    assert "partial_max_by" in plan
