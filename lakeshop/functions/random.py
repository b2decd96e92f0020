"""Reproducible randomness.

A draw is a pure function of a seed, a purpose and a row key, so a sample
is the same on any number of partitions and after any task retry.  The
uniform value is built from a 64-bit hash of those three values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A value uniform in (0, 1) hashed from ``(seed, purpose, keys)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    top52 = F.shiftrightunsigned(h, 12)
    return (top52.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def exponential(u: Column, mean) -> Column:
    """Exponential variate with the given mean from a uniform ``u``."""
    return -F.lit(mean) * F.log(u) if not isinstance(mean, Column) else -mean * F.log(u)


def standard_normal(u1: Column, u2: Column) -> Column:
    """Standard normal variate by the Box-Muller transform of two uniforms."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def pick_weighted(u: Column, weights: dict) -> Column:
    """The label whose cumulative-weight interval holds ``u`` times the total."""
    total = float(sum(weights.values()))
    expr = None
    acc = 0.0
    items = list(weights.items())
    for i, (label, w) in enumerate(items):
        acc += float(w)
        cond = u * F.lit(total) < F.lit(acc)
        value = F.lit(label)
        if expr is None:
            expr = F.when(cond, value)
        elif i < len(items) - 1:
            expr = expr.when(cond, value)
        else:
            expr = expr.otherwise(value)
    if len(items) == 1:
        expr = F.lit(items[0][0])
    return expr
