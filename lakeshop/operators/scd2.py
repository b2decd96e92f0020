"""Type-2 slowly changing dimensions.

A merge applies a stage of changes to a dimension.  The stage may hold one
day or many (a catch-up after an outage, or a replay of history); its days
are applied in date order, exactly as if each day had been merged on its own.

Per key and stage day only the latest change counts (greatest
``updated_at``, then file name and line; exact repeats count once).  The
key's changes are then folded, in day order, over its existing versions
with Spark's ``aggregate`` higher-order function, so the whole merge is one
distributed job and stays in the JVM.  The number of changes of one key is
bounded by the number of stage days, because they are reduced per day with
a map-side aggregate before they are gathered.

Two rule sets are offered:

* default: ``U`` and ``D`` close every active version, ``I`` and ``U`` append
  a version, any other code does nothing (a repeated ``I`` leaves two active
  versions, a late ``U`` may close a version before it starts);
* guarded: a change no newer than the key's last applied change is ignored,
  ``I`` on a live key acts as ``U``, a change equal to the active version
  does nothing and ``D`` on a key without an active version does nothing,
  so each key has at most one active version and a replay changes nothing.

The dimension stores, beside its declared columns, the ``updated_at`` of the
change that opened each version and of the one that closed it; the guarded
rules read the key's last applied change from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop import schemas
from lakeshop.functions import columns as C
from lakeshop.operators import transforms as X
from lakeshop.session import materialize

OPENED = "change_opened_at"
CLOSED = "change_closed_at"
CHANGE_OPS = ("I", "U", "D")
# Column naming the stage day of a staged row: one merge per value, in order.
STAGE_DAY = "ingestion_date"


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed, what it stores and what a no-op compares."""

    key: str
    surrogate: str
    table: T.StructType
    compare: tuple[str, ...]

    @property
    def payload(self) -> list[str]:
        skip = {self.surrogate, "record_start_ts", "record_end_ts", "active_flag"}
        return [f.name for f in self.table.fields if f.name not in skip]

    @property
    def stored(self) -> T.StructType:
        """Schema of a stored snapshot: declared columns plus change stamps."""
        return T.StructType(list(self.table.fields) + [
            T.StructField(OPENED, T.TimestampNTZType()),
            T.StructField(CLOSED, T.TimestampNTZType()),
        ])

    def version_type(self) -> T.StructType:
        fields = [T.StructField(self.surrogate, T.LongType())]
        by_name = {f.name: f for f in self.table.fields}
        fields += [T.StructField(c, by_name[c].dataType) for c in self.payload]
        fields += [
            T.StructField("record_start_ts", T.TimestampNTZType()),
            T.StructField("record_end_ts", T.TimestampNTZType()),
            T.StructField("active_flag", T.IntegerType()),
            T.StructField(OPENED, T.TimestampNTZType()),
            T.StructField(CLOSED, T.TimestampNTZType()),
        ]
        return T.StructType(fields)


CUSTOMER_DIM = DimensionSpec(
    key="customer_id",
    surrogate="customer_sk",
    table=schemas.DIM_CUSTOMER,
    compare=("cust_email", "cust_phone", "cust_address", "cust_city", "cust_country",
             "cust_first_name", "cust_last_name"),
)
PRODUCT_DIM = DimensionSpec(
    key="product_id",
    surrogate="product_sk",
    table=schemas.DIM_PRODUCT,
    compare=("product_name", "brand_name", "product_description", "product_price",
             "product_category"),
)


def empty_dimension(spark, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], spec.stored)


def latest_change_per_day(stage: DataFrame, spec: DimensionSpec, day: str = STAGE_DAY) -> DataFrame:
    """Each key's latest staged row per stage day, keeping only usable codes.

    Rows rank by start, then ``updated_at``, then the file name and line they
    came from.  The code filter comes after the ranking: an unusable latest
    code hides the key's earlier changes of that day.  Rows without a key
    cannot be versioned and are left out.
    """
    lineage = [c for c in schemas.SILVER_LINEAGE if c in stage.columns]
    order = ["record_start_ts", "updated_at", *lineage]
    if day not in stage.columns:
        stage = stage.withColumn(day, F.lit(None).cast("date"))
    cols = [spec.key, day, "record_start_ts", "updated_at"] + [c for c in spec.payload if c != spec.key]
    rows = stage.where(F.col(spec.key).isNotNull()).select(*cols, *lineage)
    latest = X.latest_per_key(rows, [spec.key, day], order)
    return X.filter_cdc_operations(latest, CHANGE_OPS).select(*cols)


def _open(e: Column, spec: DimensionSpec) -> Column:
    vt = spec.version_type()
    fields = []
    for f in vt.fields:
        if f.name == spec.surrogate:
            v = F.lit(None).cast(T.LongType())
        elif f.name == "record_end_ts":
            v = C.open_end()
        elif f.name == "active_flag":
            v = F.lit(1)
        elif f.name == OPENED:
            v = e["updated_at"]
        elif f.name == CLOSED:
            v = F.lit(None).cast(T.TimestampNTZType())
        else:
            v = e[f.name]
        fields.append(v.cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def _close(v: Column, e: Column) -> Column:
    return (
        v.withField("record_end_ts", C.one_second_before(e["record_start_ts"]))
        .withField("active_flag", F.lit(0))
        .withField(CLOSED, e["updated_at"])
    )


def _outcome_entry(e: Column, outcome: Column) -> Column:
    return F.struct(e[STAGE_DAY].alias("day"), e["cdc_operation"].alias("op"),
                    e["updated_at"].alias("updated_at"), outcome.alias("outcome"))


def _result(acc: Column, versions: Column, last: Column, e: Column, outcome: Column, audit: bool) -> Column:
    fields = [versions.alias("versions"), last.alias("last_ts")]
    if audit:
        fields.append(F.concat(acc["outcomes"], F.array(_outcome_entry(e, outcome))).alias("outcomes"))
    return F.struct(*fields)


def _default_step(spec: DimensionSpec, audit: bool = False):
    def step(acc: Column, e: Column) -> Column:
        versions = acc["versions"]
        op = e["cdc_operation"]
        closes = op.isin("U", "D")
        opens = op.isin("I", "U")
        open_now = F.exists(versions, lambda v: (v["active_flag"] == 1) & (v["record_end_ts"] > e["record_start_ts"]))
        closed = F.transform(versions, lambda v: F.when(
            closes & (v["active_flag"] == 1) & (v["record_end_ts"] > e["record_start_ts"]),
            _close(v, e)).otherwise(v))
        grown = F.when(opens, F.concat(closed, F.array(_open(e, spec)))).otherwise(closed)
        outcome = (F.when((op == "U") & open_now, "update").when(op == "U", "insert")
                   .when((op == "I") & open_now, "repeat_insert").when(op == "I", "insert")
                   .when(open_now, "delete").otherwise("no_active"))
        return _result(acc, grown, acc["last_ts"], e, outcome, audit)
    return step


def _guarded_step(spec: DimensionSpec, audit: bool = False):
    def step(acc: Column, e: Column) -> Column:
        versions = acc["versions"]
        last = acc["last_ts"]
        op = e["cdc_operation"]
        fresh = F.coalesce(last.isNull() | (e["updated_at"] > last), F.lit(False))
        actives = F.filter(versions, lambda v: v["active_flag"] == 1)
        has_active = F.size(actives) > 0
        active = F.try_element_at(actives, F.lit(-1))
        same = has_active & reduce(
            lambda a, b: a & b, [active[c].eqNullSafe(e[c]) for c in spec.compare])
        opens = F.coalesce(fresh & op.isin("I", "U") & ~same, F.lit(False))
        closes = F.coalesce(fresh & has_active & ((op == "D") | opens), F.lit(False))
        closed = F.transform(versions, lambda v: F.when(
            closes & (v["active_flag"] == 1), _close(v, e)).otherwise(v))
        grown = F.when(opens, F.concat(closed, F.array(_open(e, spec)))).otherwise(closed)
        new_last = F.when(opens | closes, e["updated_at"]).otherwise(last)
        outcome = (F.when(~fresh, "stale").when(opens & closes, "update").when(opens, "insert")
                   .when(closes, "delete").when(same, "no_change").otherwise("no_active"))
        return _result(acc, grown, new_last, e, outcome, audit)
    return step


def _fold(dim: DataFrame, events: DataFrame, spec: DimensionSpec, guarded: bool, audit: bool):
    """Fold each touched key's day-ordered changes over its versions.

    Returns the per-key events (materialised) and the folded accumulator ``acc``.
    """
    vt = spec.version_type()
    event_struct = F.struct(STAGE_DAY, "record_start_ts", "updated_at", *[
        c for c in events.columns if c not in (STAGE_DAY, "record_start_ts", "updated_at")])
    # Materialised once: the keys it holds drive three joins with the dimension.
    per_key_events = materialize(events.groupBy(spec.key).agg(
        F.array_sort(F.collect_list(event_struct)).alias("_events")))

    touched = dim.join(per_key_events.select(spec.key), spec.key, "left_semi")
    version_cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in vt.fields]
    per_key_versions = touched.groupBy(spec.key).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("record_start_ts").alias("_order"), F.struct(*version_cols).alias("_v")))).alias("_sorted"),
        F.max(F.greatest(F.col(OPENED), F.col(CLOSED))).alias("_last_ts"),
    ).select(spec.key, F.transform("_sorted", lambda s: s["_v"]).alias("_versions"), "_last_ts")

    empty_versions = F.slice(F.array(F.lit(None).cast(vt)), 1, 0)
    joined = per_key_events.join(per_key_versions, spec.key, "left")
    init_fields = [
        F.coalesce(F.col("_versions"), empty_versions).alias("versions"),
        F.col("_last_ts").cast(T.TimestampNTZType()).alias("last_ts"),
    ]
    if audit:
        entry = T.StructType([T.StructField("day", T.DateType()), T.StructField("op", T.StringType()),
                              T.StructField("updated_at", T.TimestampNTZType()),
                              T.StructField("outcome", T.StringType())])
        init_fields.append(F.slice(F.array(F.lit(None).cast(entry)), 1, 0).alias("outcomes"))
    step = _guarded_step(spec, audit) if guarded else _default_step(spec, audit)
    folded = joined.select(spec.key, F.aggregate("_events", F.struct(*init_fields), step).alias("acc"))
    return per_key_events, folded


def scd2_merge(dim: DataFrame, stage: DataFrame, spec: DimensionSpec, guarded: bool = False) -> DataFrame:
    """Apply a stage of Silver changes (one day or many) to a stored dimension.

    Returns the new snapshot with the stored schema.  Versions of keys the
    stage does not touch pass through unchanged; existing surrogate keys
    never change; new versions get keys above the current maximum,
    increasing with their start.
    """
    events = latest_change_per_day(stage, spec)
    per_key_events, folded = _fold(dim, events, spec, guarded, audit=False)
    untouched = dim.join(per_key_events.select(spec.key), spec.key, "left_anti")
    # Materialised once: kept versions, new versions and their numbering all read it.
    versions = materialize(folded.select(F.explode("acc.versions").alias("v")).select("v.*"))

    kept = versions.where(F.col(spec.surrogate).isNotNull())
    new = versions.where(F.col(spec.surrogate).isNull()).drop(spec.surrogate)
    start_after = F.coalesce(dim.select(F.max(spec.surrogate)).scalar(), F.lit(0).cast("long"))
    numbered = X.number_rows(new, spec.surrogate, major=["record_start_ts"], tie=[spec.key],
                             start_after=start_after)
    out_cols = [f.name for f in spec.stored.fields]
    return (
        untouched.select(*out_cols)
        .unionByName(kept.select(*out_cols))
        .unionByName(numbered.select(*out_cols))
    )


def merge_audit(dim: DataFrame, stage: DataFrame, spec: DimensionSpec, guarded: bool = True) -> DataFrame:
    """What a merge does with each key's latest change of each stage day.

    One row per key and day: the change code, its ``updated_at`` and the
    outcome: ``insert``, ``update``, ``delete``, ``repeat_insert`` (classic
    rules), ``stale``, ``no_change``, ``no_active`` (nothing to close) or
    ``unusable_code`` (a code other than I, U or D, which hides the day's
    earlier changes of the key).
    """
    lineage = [c for c in schemas.SILVER_LINEAGE if c in stage.columns]
    rows = stage.where(F.col(spec.key).isNotNull()).select(
        spec.key, STAGE_DAY, "record_start_ts", "updated_at", "cdc_operation", *lineage)
    latest = X.latest_per_key(rows, [spec.key, STAGE_DAY], ["record_start_ts", "updated_at", *lineage])
    unusable = latest.where(~F.coalesce(F.col("cdc_operation").isin(*CHANGE_OPS), F.lit(False))).select(
        spec.key, F.col(STAGE_DAY).alias("day"), F.col("cdc_operation").alias("op"), "updated_at",
        F.lit("unusable_code").alias("outcome"))
    _, folded = _fold(dim, latest_change_per_day(stage, spec), spec, guarded, audit=True)
    applied = folded.select(spec.key, F.explode("acc.outcomes").alias("o")).select(spec.key, "o.*")
    return applied.unionByName(unusable)


def as_table(snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A stored snapshot projected onto the dimension's declared columns."""
    return X.conform_to_table(snapshot, spec.table)


def match_open_versions(dim: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Active versions paired with their key's latest ``U`` or ``D`` change of a
    one-day stage, where the version ends after the change starts."""
    closing = filter_ops(latest, ("U", "D")).select(
        F.col(key).alias("_k"), F.col("record_start_ts").alias("_start"), F.col("updated_at").alias("_upd"))
    return dim.join(closing, (dim[key] == closing["_k"]) & (dim["active_flag"] == 1)
                    & (dim["record_end_ts"] > closing["_start"]), "inner")


def scd2_expire(dim: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Close matched versions: end one second before the change, inactive."""
    closing = filter_ops(latest, ("U", "D")).select(
        F.col(key).alias("_k"), F.col("record_start_ts").alias("_start"), F.col("updated_at").alias("_upd"))
    j = dim.join(closing, (dim[key] == closing["_k"]) & (dim["active_flag"] == 1)
                 & (dim["record_end_ts"] > closing["_start"]), "left")
    hit = F.col("_k").isNotNull()
    return j.withColumns({
        "record_end_ts": F.when(hit, C.one_second_before("_start")).otherwise(F.col("record_end_ts")),
        "active_flag": F.when(hit, F.lit(0)).otherwise(F.col("active_flag")),
        CLOSED: F.when(hit, F.col("_upd")).otherwise(F.col(CLOSED)),
    }).drop("_k", "_start", "_upd")


def scd2_insert(dim: DataFrame, latest: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Append each key's latest ``I`` or ``U`` change as an open, active version."""
    opening = filter_ops(latest, ("I", "U")).withColumns({
        "record_end_ts": C.open_end(), "active_flag": F.lit(1), OPENED: F.col("updated_at"),
        CLOSED: F.lit(None).cast(T.TimestampNTZType())})
    start_after = F.coalesce(dim.select(F.max(spec.surrogate)).scalar(), F.lit(0).cast("long"))
    numbered = X.number_rows(opening, spec.surrogate, major=["record_start_ts"], tie=[spec.key],
                             start_after=start_after)
    cols = [f.name for f in spec.stored.fields]
    return dim.select(*cols).unionByName(X.conform_to_table(numbered, spec.stored))


def filter_ops(df: DataFrame, ops) -> DataFrame:
    return X.filter_cdc_operations(df, ops)


def merge_one_day(dim: DataFrame, stage: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The classic merge of a one-day stage as two steps: expire, then insert."""
    latest = latest_change_per_day(stage, spec)
    return scd2_insert(scd2_expire(dim, latest, spec.key), latest, spec)


assign_surrogate_keys = X.number_rows
