"""Appending Silver rows to the fact tables.

A fact keeps one row per key, taken from the key's first arrival: earliest
load date, then file name, then line.  A batch of any number of load dates
is reduced to first arrivals, projected onto the fact's declared columns,
checked, and anti-joined with the keys already in the fact, so replaying a
batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop import schemas
from lakeshop.operators import transforms as X
from lakeshop.session import materialize

ARRIVAL_ORDER = ["ingestion_date", "batch_name", "line_no"]
# Digests of repeated keys that every task may hold; with more, all rows are gathered by key.
MOST_REPEATED = 1_000_000


class LoadRejected(ValueError):
    """A batch broke a key, NOT NULL or width rule of its target table."""


def first_arrivals(batch: DataFrame, key: str, order: list[str] = ARRIVAL_ORDER, packed: bool = False) -> DataFrame:
    """One row per key: its first arrival.

    Most keys arrive once.  Digests of all keys show which may have come again,
    and only the rows of those are sent between tasks and gathered by key.
    """
    places = [c for c in order if c in batch.columns]
    tagged = batch.withColumn("_digest", F.xxhash64(key))
    repeated = materialize(tagged.groupBy("_digest").count().where("count > 1").select("_digest"))
    if repeated.count() > MOST_REPEATED:
        return X.first_per_key(batch, [key], places, packed)
    once, again = (tagged.join(F.broadcast(repeated), "_digest", how).select(*batch.columns) for how in ("left_anti", "left_semi"))
    return (X.pack_ids(once) if packed else once).unionByName(X.first_per_key(again, [key], places, packed))


def load_rule_violations(df: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    """One row of counts: NULLs per required column and over-width values per bounded one.

    Columns that the batch lacks, such as keys given later, are not checked.
    """
    required = [key] + [f.name for f in schema.fields if not f.nullable and f.name != key and f.name in df.columns]
    widths = {c: w for c, w in schemas.string_widths(schema).items() if c in df.columns}
    aggs = [F.sum(F.col(c).isNull().cast("long")).alias(f"null:{c}") for c in required]
    aggs += [F.sum((F.char_length(F.col(c)) > w).cast("long")).alias(f"width:{c}") for c, w in widths.items()]
    return df.agg(*aggs)


def check_load_rules(df: DataFrame, key: str, schema: T.StructType) -> None:
    """Raise :class:`LoadRejected` when the batch breaks a table rule."""
    row = load_rule_violations(df, key, schema).first()
    bad = {k: v for k, v in row.asDict().items() if v}
    if bad:
        raise LoadRejected(f"batch rejected: {bad}")


def rows_to_append(fact: DataFrame, batch: DataFrame, key: str, schema: T.StructType,
                   check: bool = True) -> DataFrame:
    """The rows of ``batch`` a fact gains: first arrivals of keys it lacks.

    They are written once to the checkpoint folder, so the check and the append
    see the same rows, also when the append has changed the fact.
    """
    chosen = materialize(X.conform_to_table(first_arrivals(batch, key), schema))
    if check:
        check_load_rules(chosen, key, schema)
    return chosen if fact.isEmpty() else materialize(chosen.join(fact.select(key), key, "left_anti"))
