"""Fitted calendar factors: the optimum's own equations, and exact recovery."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from lakeshop.functions.columns import SALE_FACTORS
from lakeshop.operators.calendar_fit import fit_calendar_factors

DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=n) for n in range(365)]


def _applies(day):
    return {"base": True, "weekend": day.isoweekday() > 5, "month_end": day.day >= 25,
            "holiday_season": day.month >= 10, "sale": day.strftime("%m-%d") in SALE_FACTORS}


def _fit(spark, counts):
    rows = fit_calendar_factors(spark.createDataFrame(list(zip(DAYS, counts)), "day date, orders long")).collect()
    return {r["factor_name"]: r["factor"] for r in rows}, {r["factor_name"]: r["days"] for r in rows}


def test_no_other_factors_make_the_counts_likelier(spark):
    draw = random.Random(3)
    counts = [draw.randrange(60) * (2 if day.month >= 10 else 1) for day in DAYS]
    factors, days = _fit(spark, counts)

    def likelihood(f):
        expected = [math.prod(f[k] for k, yes in _applies(day).items() if yes) for day in DAYS]
        return sum(n * math.log(e) - e for n, e in zip(counts, expected))

    best = likelihood(factors)
    for name in factors:
        assert days[name] == sum(_applies(day)[name] for day in DAYS)
        for shift in (0.999, 1.001):
            assert likelihood(factors | {name: factors[name] * shift}) < best


def test_counts_that_follow_the_model_give_its_factors(spark):
    model = {"base": 400, "weekend": 1.5, "month_end": 1.25, "holiday_season": 2, "sale": 3}
    factors, _ = _fit(spark, [int(math.prod(model[k] for k, yes in _applies(day).items() if yes)) for day in DAYS])
    assert factors == pytest.approx(model, rel=1e-6)


def test_a_year_without_orders_has_no_factors(spark):
    factors, _ = _fit(spark, [0] * len(DAYS))
    assert factors == {"base": 0.0, "weekend": None, "month_end": None, "holiday_season": None, "sale": None}
