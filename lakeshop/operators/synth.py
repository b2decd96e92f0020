"""Building test tables from column rules, and fanning parents out to children.

``synthesize_table`` makes ``n`` rows with ``spark.range`` and computes each
column from its rule and a per-row uniform value, so any size is built in
parallel and the same seed gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.functions import columns as C
from lakeshop.functions.random import exponential, standard_normal, uniform
from lakeshop.operators.retail import CATEGORY_PRICES, PRICE_SIGMA, charm_price


@dataclass(frozen=True)
class Rule:
    """How one column is made.

    ``kind`` is one of: ``id`` (name-based UUID of ``prefix`` and the row
    number), ``split`` (values taken in turn, an even split), ``pick`` (a
    uniform pick from ``values``), ``digits`` (``prefix`` then ``size``
    random digits), ``uniform`` (between ``low`` and ``high``), ``date_offset``
    (``start`` plus an exponential number of days with mean ``mean`` days,
    capped at ``cap``), ``lognormal`` (median ``median``, sigma ``sigma``) and
    ``category_price`` (log-normal by the category in column ``of``, clamped
    and charm-rounded).
    """

    name: str
    kind: str
    values: tuple = ()
    prefix: str = ""
    size: int = 0
    low: float = 0.0
    high: float = 1.0
    start: str = ""
    mean: float = 1.0
    cap: int = 0
    median: float = 1.0
    sigma: float = 0.5
    of: str = ""


def _array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _column(rule: Rule, seed: int) -> Column:
    u = uniform(seed, rule.name, "row")
    if rule.kind == "id":
        return C.stable_uuid(F.concat(F.lit(rule.prefix), F.col("row").cast("string")))
    if rule.kind == "split":
        return F.element_at(_array(rule.values), (F.pmod(F.col("row") - 1, F.lit(len(rule.values))) + 1).cast("int"))
    if rule.kind == "pick":
        return F.element_at(_array(rule.values), (F.floor(u * len(rule.values)) + 1).cast("int"))
    if rule.kind == "digits":
        digits = [F.floor(uniform(seed, f"{rule.name}:{i}", "row") * 10).cast("int").cast("string")
                  for i in range(rule.size)]
        return F.concat(F.lit(rule.prefix), *digits)
    if rule.kind == "uniform":
        return F.lit(rule.low) + (F.lit(rule.high) - F.lit(rule.low)) * u
    if rule.kind == "date_offset":
        days = F.least(F.floor(exponential(u, float(rule.mean))), F.lit(rule.cap)).cast("int")
        return F.date_add(C.date_literal(rule.start), days)
    if rule.kind == "lognormal":
        z = standard_normal(u, uniform(seed, rule.name + ":2", "row"))
        return F.lit(float(rule.median)) * F.exp(F.lit(float(rule.sigma)) * z)
    if rule.kind == "category_price":
        cat = F.col(rule.of)
        med = lo = hi = None
        for name, mn, mx, md in CATEGORY_PRICES:
            cond = cat == name
            med = F.when(cond, F.lit(float(md))) if med is None else med.when(cond, F.lit(float(md)))
            lo = F.when(cond, F.lit(float(mn))) if lo is None else lo.when(cond, F.lit(float(mn)))
            hi = F.when(cond, F.lit(float(mx))) if hi is None else hi.when(cond, F.lit(float(mx)))
        z = standard_normal(u, uniform(seed, rule.name + ":2", "row"))
        raw = med * F.exp(F.lit(PRICE_SIGMA) * z)
        return charm_price(raw, lo, hi)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def synthesize_table(spark: SparkSession, n: int, rules: list[Rule], seed: int) -> DataFrame:
    """``n`` rows numbered from 1 in column ``row``, one column per rule, in order."""
    df = spark.range(1, n + 1).select(F.col("id").alias("row"))
    for rule in rules:
        df = df.withColumn(rule.name, _column(rule, seed))
    return df


def fan_out_children(parents: DataFrame, key: str, count: str) -> DataFrame:
    """Each parent becomes ``count`` child rows numbered 1.. with a fresh UUID."""
    return (parents.where(F.col(count) > 0)
            .select(key, F.explode(F.sequence(F.lit(1), F.col(count).cast("int"))).alias("child"))
            .withColumn("lineId", C.random_uuid()))
