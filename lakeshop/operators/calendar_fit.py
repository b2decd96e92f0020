"""Learning the calendar's multipliers from daily order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions import columns as C

FACTORS = ("base", "weekend", "month_end", "holiday_season", "sale")


def _groups(day: str) -> list:
    """For each factor, whether it applies to a day."""
    return [F.lit(True), C.is_weekend(day), C.is_month_end(day), C.is_holiday_season(day), C.sale_factor(day).isNotNull()]


def _most_likely(cells: list[tuple[tuple[bool, ...], int, int]], tolerance: float = 1e-10,
                 passes: int = 100_000) -> list[float | None]:
    """Factors that make the counts of ``cells`` most likely.

    At the optimum each factor's days have as many orders as expected, so every
    factor in turn is set to meet that, until none changes.
    """
    factors = [1.0] * len(FACTORS)
    for _ in range(passes):
        change = 0.0
        for k in range(len(factors)):
            expected = orders = 0.0
            for applies, n_days, n_orders in cells:
                if applies[k]:
                    product = float(n_days)
                    for other, factor in enumerate(factors):
                        if applies[other] and other != k:
                            product *= factor
                    expected += product
                    orders += n_orders
            new = orders / expected if expected else factors[k]
            change = max(change, abs(new - factors[k]) / (new or 1.0))
            factors[k] = new
        if change <= tolerance:
            break
    known = [any(applies[k] and (k == 0 or factors[0]) for applies, _, _ in cells) for k in range(len(factors))]
    return [factor if ok else None for factor, ok in zip(factors, known)]


def fit_calendar_factors(counts: DataFrame, day: str = "day", orders: str = "orders") -> DataFrame:
    """The base volume and calendar factors under which daily counts are most likely.

    ``counts`` has one row per day, with 0 for days without orders.  A day's
    expected orders are the base times the factor of every group of days it
    belongs to, and counts are taken as Poisson-distributed around that.  Only
    the totals of the 16 possible kinds of day matter, so these alone leave the
    executors.  Returns ``factor_name``, ``factor`` and the number of ``days``
    it applies to.  A factor is NULL if no day or no order tells anything about it.
    """
    kinds = counts.groupBy(F.array(*_groups(day)).alias("applies")).agg(
        F.count("*").alias("days"), F.sum(orders).alias("orders")).collect()
    cells = [(tuple(r["applies"]), r["days"], r["orders"] or 0) for r in kinds]
    rows = [(name, factor, sum(n for applies, n, _ in cells if applies[k]))
            for k, (name, factor) in enumerate(zip(FACTORS, _most_likely(cells)))]
    return counts.sparkSession.createDataFrame(rows, "factor_name string, factor double, days long")
