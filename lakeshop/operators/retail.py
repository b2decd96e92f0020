"""The shop's demand models and catalogue rules, as table operations.

Tenure segments, the calendar's expected order and signup volumes, charm
pricing, weekly repricing and profile changes.  Constants are the shop's
published parameters; every operator runs on executors over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.functions import columns as C
from lakeshop.functions.random import pick_weighted, uniform
from lakeshop.operators import sampling as SA
from lakeshop.operators import transforms as X

# Tenure segments: name, first day, last day (since signup), order propensity.
TENURE_BANDS = [
    ("New", 0, 30, 0.15),
    ("Active", 31, 180, 0.08),
    ("Loyal", 181, 365, 0.12),
    ("At Risk", 366, 730, 0.03),
    ("Dormant", 731, 9999, 0.01),
]
UNKNOWN_SEGMENT_PROPENSITY = 0.05

# Category price ranges: name, minimum, maximum, median (log-normal, sigma 0.5).
CATEGORY_PRICES = [
    ("Electronics", 500, 100000, 15000),
    ("Clothing", 200, 15000, 2000),
    ("Home & Kitchen", 300, 50000, 5000),
    ("Books", 50, 5000, 500),
    ("Sports & Fitness", 300, 30000, 3000),
    ("Toys & Games", 100, 10000, 1500),
    ("Beauty & Personal Care", 50, 10000, 800),
    ("Automotive", 200, 50000, 5000),
    ("Food & Grocery", 10, 5000, 300),
    ("Office Supplies", 50, 20000, 1000),
]
PRICE_SIGMA = 0.5

# Weekly repricing bands (fractional change) by category; others get the default.
REPRICE_BANDS = {
    "Electronics": (-0.10, 0.10),
    "Clothing": (-0.30, 0.05),
    "Beauty & Personal Care": (-0.30, 0.05),
}
DEFAULT_REPRICE_BAND = (-0.05, 0.05)

# Payment methods and platforms with their weights.
PAYMENT_WEIGHTS = {"Credit Card": 0.35, "Debit Card": 0.25, "UPI": 0.22, "Net Banking": 0.10,
                   "Cash on Delivery": 0.06, "Wallet": 0.02}
PLATFORM_WEIGHTS = {"Mobile App": 0.55, "Website": 0.28, "Mobile Web": 0.12, "Partner API": 0.05}
# Order weights of the hours 0 to 23.
HOUR_WEIGHTS = [1, 1, 1, 1, 1, 2, 4, 7, 9, 8, 7, 10, 12, 11, 9, 8, 9, 10, 13, 15, 14, 12, 8, 4]

# Daily order rate per customer and calendar multipliers.
ORDER_RATE = 0.003
WEEKEND_LIFT = 1.5
MONTH_END_LIFT = 1.3
SEASON_LIFT = 1.8
# Signup curve: base, growth per day as a share of base, cap, weekend lift.
SIGNUP_BASE = 30
SIGNUP_GROWTH = 0.02
SIGNUP_CAP = 50
SIGNUP_WEEKEND_LIFT = 1.3


def _category_key(col) -> Column:
    return F.lower(F.trim(C._c(col)))


def _category_map(values: dict) -> Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k.lower()), v)])


def tenure_segments(profiles: DataFrame, as_of: str) -> DataFrame:
    """Days since signup, segment and propensity for customers with a signup date."""
    days = F.datediff(C.date_literal(as_of), F.col("signup_date"))
    seg = None
    prop = None
    for name, lo, hi, p in TENURE_BANDS:
        cond = (days >= lo) & (days <= hi)
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
        prop = F.when(cond, F.lit(p)) if prop is None else prop.when(cond, F.lit(p))
    return profiles.where(F.col("signup_date").isNotNull()).select(
        "customerId", days.cast("int").alias("days"), seg.alias("segment"),
        prop.otherwise(F.lit(UNKNOWN_SEGMENT_PROPENSITY)).alias("propensity"))


def expected_order_volume(days: DataFrame, day: str, customers: str) -> DataFrame:
    """Expected orders per day: rate times customers, then calendar lifts.

    Computed in doubles and truncated after every step; at least 1.
    """
    d = F.col(day)
    v = F.floor(F.col(customers).cast("double") * F.lit(ORDER_RATE))
    v = F.when(C.is_weekend(d), F.floor(v * F.lit(WEEKEND_LIFT))).otherwise(v)
    v = F.when(C.is_month_end(d), F.floor(v * F.lit(MONTH_END_LIFT))).otherwise(v)
    v = F.when(C.is_holiday_season(d), F.floor(v * F.lit(SEASON_LIFT))).otherwise(v)
    f = C.sale_factor(d)
    v = F.when(f.isNotNull(), F.floor(v * f)).otherwise(v)
    return days.withColumn("expected", F.greatest(F.lit(1), v).cast("long"))


def expected_signups(day) -> Column:
    """Expected signups on a date: capped growth curve, then the weekend lift."""
    bd = C.business_day(day)
    v = F.least(F.lit(SIGNUP_BASE) + F.floor(F.lit(float(SIGNUP_BASE)) * F.lit(SIGNUP_GROWTH) * bd),
                F.lit(SIGNUP_CAP))
    v = F.when(C.is_weekend(C._c(day)), F.floor(v.cast("double") * F.lit(SIGNUP_WEEKEND_LIFT))).otherwise(v)
    return v.cast("long")


def business_day_flags(days: DataFrame, day: str = "feed_date") -> DataFrame:
    bd = C.business_day(day)
    return days.select(day, bd.cast("int").alias("business_day"),
                       (F.pmod(bd, F.lit(7)) == 0).alias("new_product_day"),
                       (F.pmod(bd, F.lit(7)) == 3).alias("repricing_day"))


def calendar_flags(days: DataFrame, day: str) -> DataFrame:
    d = F.col(day)
    return days.select(day, C.is_weekend(d).alias("weekend"), C.is_month_end(d).alias("month_end"),
                       C.is_holiday_season(d).alias("holiday_season"), C.sale_factor(d).alias("sale_factor"))


def charm_price(price, low, high) -> Column:
    """Clamp to ``[low, high]``, round half to even to 100 above 1000 (else 10), minus 1."""
    clamped = F.least(F.greatest(C._c(price), C._c(low)), C._c(high))
    rounded = F.when(clamped > 1000, F.bround(clamped, -2)).otherwise(F.bround(clamped, -1))
    return (rounded - 1).cast("double")


def charm_prices(prices: DataFrame) -> DataFrame:
    """Charm prices of current products whose category has a range."""
    lows = _category_map({n: F.lit(float(lo)) for n, lo, _, _ in CATEGORY_PRICES})
    highs = _category_map({n: F.lit(float(hi)) for n, _, hi, _ in CATEGORY_PRICES})
    k = _category_key("productCategory")
    low, high = F.try_element_at(lows, k), F.try_element_at(highs, k)
    return (prices.where(F.col("price").isNotNull())
            .withColumn("_low", low).withColumn("_high", high)
            .where(F.col("_low").isNotNull())
            .select("productId", "price", "productCategory",
                    charm_price("price", F.col("_low"), F.col("_high")).alias("charm_price")))


# How product files write a time, and what they may hold as a price.
FEED_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def product_record_rules() -> list[tuple[str, Column]]:
    """Why a product record, split into texts, cannot go on to the product dimension.

    A record with a wrong number of fields has no other reason, since its values
    may stand in the wrong columns.  Deletes need neither price nor category.
    """
    whole = F.col("n_fields") == F.col("n_header")
    priced = whole & ~F.col("op").eqNullSafe("D")
    price = F.expr("try_cast(price AS DOUBLE)")
    good_price = F.col("price").rlike(NUMBER) & (price > 0) & (price < float("inf"))
    good_time = F.col("updated_at").rlike(FEED_TIME) & F.col("updated_at").try_cast("timestamp_ntz").isNotNull()
    return [
        ("field_count", ~whole),
        ("null_key", whole & F.col("productId").isNull()),
        ("bad_op", whole & ~F.coalesce(F.col("op").isin("I", "U", "D"), F.lit(False))),
        ("bad_time", whole & ~F.coalesce(good_time, F.lit(False))),
        ("bad_price", priced & ~F.coalesce(good_price, F.lit(False))),
        ("bad_category", priced & ~F.coalesce(
            F.col("productCategory").isin([name for name, *_ in CATEGORY_PRICES]), F.lit(False))),
    ]


def reprice_band(category) -> tuple[Column, Column]:
    lows = _category_map({k: F.lit(v[0]) for k, v in REPRICE_BANDS.items()})
    highs = _category_map({k: F.lit(v[1]) for k, v in REPRICE_BANDS.items()})
    k = _category_key(category)
    return (F.coalesce(F.try_element_at(lows, k), F.lit(DEFAULT_REPRICE_BAND[0])),
            F.coalesce(F.try_element_at(highs, k), F.lit(DEFAULT_REPRICE_BAND[1])))


# Weekly repricing runs on business days with remainder 3 mod 7.
REPRICE_FIRST = "2025-01-04"
REPRICE_LAST = "2025-12-31"


def _first_repricing_after(day: Column, first: str) -> Column:
    steps = F.greatest(F.lit(0), F.floor(F.datediff(day, C.date_literal(first)) / F.lit(7)) + 1)
    return F.date_add(C.date_literal(first), (steps * 7).cast("int"))


def current_products_on(records: DataFrame, first: str = REPRICE_FIRST, last: str = REPRICE_LAST) -> DataFrame:
    """For each repricing date, each product's latest insert or update landed before it.

    A product's best record can change only on its landing dates.  Each
    landing date's best record holds until the product's next landing date,
    and only the repricing dates inside that span are generated for it.
    """
    rows = records.where(F.col("op").isin("I", "U")).select(
        "productId", "price", "productCategory", "updated_at", "feed_date", "batch_name", "line_no")
    order = F.struct("updated_at", "feed_date", "batch_name", "line_no", "price", "productCategory")
    per_day = rows.groupBy("productId", "feed_date").agg(F.max(order).alias("_best"))
    w = Window.partitionBy("productId").orderBy("feed_date")
    spans = per_day.select(
        "productId", "feed_date",
        F.max("_best").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_best"),
        F.lead("feed_date").over(w).alias("_next"))
    start = _first_repricing_after(F.col("feed_date"), first)
    stop = F.least(F.coalesce(F.col("_next"), C.date_literal(last)), C.date_literal(last))
    dates = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 7 DAYS")))
    return spans.select("productId", F.explode(dates).alias("change_date"),
                        F.col("_best.price").alias("price"),
                        F.col("_best.productCategory").alias("productCategory"))


def reprice_by_category(records: DataFrame, rate: float, seed: int,
                        first: str = REPRICE_FIRST, last: str = REPRICE_LAST) -> DataFrame:
    """Weekly price updates for ``rate`` of the current products of each date.

    Each drawn product moves by a uniform fraction of its category's band,
    floored at 1 and rounded to cents.
    """
    current = current_products_on(records, first, last).where(F.col("price").isNotNull())
    drawn = SA.sample_exact_fraction(current, ["productId", "change_date"], rate, seed, group=["change_date"])
    low, high = reprice_band("productCategory")
    x = low + (high - low) * uniform(seed, "reprice", "productId", "change_date")
    new_price = F.greatest(F.lit(1.0), F.round(F.col("price") * (F.lit(1.0) + x), 2))
    return drawn.select("change_date", "productId", "productCategory", F.col("price").alias("old_price"),
                        new_price.alias("price"), F.lit("U").alias("op"))


PROFILE_FIELDS = ["name", "email", "phone", "address", "city", "state", "zipcode", "country"]
ADDRESS_GROUP = ["address", "city", "state", "zipcode", "country"]
CHANGE_KINDS = {"address": 1, "phone": 1, "email": 1, "all": 1}


def profile_change_feed(live: DataFrame, rate: float, seed: int) -> DataFrame:
    """``U`` rows for ``rate`` of the live customers, one change kind each.

    Changed fields come from one other live customer, drawn uniformly by
    position in a dense numbering of the population.
    """
    numbered = X.number_rows(live.select("customerId", *PROFILE_FIELDS), "_pos", major=[],
                             tie=["customerId"], start_after=-1)
    n = numbered.count()
    drawn = SA.sample_exact_fraction(numbered, "customerId", rate, seed)
    kind = pick_weighted(uniform(seed, "change-kind", "customerId"), CHANGE_KINDS)
    other = F.floor(uniform(seed, "donor", "customerId") * F.lit(float(max(n - 1, 1)))).cast("long")
    donor_pos = F.when(F.lit(n) <= 1, F.col("_pos")).otherwise(
        F.when(other >= F.col("_pos"), other + 1).otherwise(other))
    drawn = drawn.withColumn("change_kind", kind).withColumn("_donor", donor_pos)
    donors = numbered.select(F.col("_pos").alias("_donor"), *[F.col(c).alias(f"_d_{c}") for c in PROFILE_FIELDS])
    joined = drawn.join(donors, "_donor", "left")

    def field(c: str) -> Column:
        kinds = {"phone": ["phone", "all"], "email": ["email", "all"]}.get(c, ["address", "all"])
        if c == "name":
            return F.col(c)
        return F.when(F.col("change_kind").isin(kinds), F.col(f"_d_{c}")).otherwise(F.col(c))

    return joined.select("customerId", "change_kind", *[field(c).alias(c) for c in PROFILE_FIELDS],
                         F.lit("U").alias("op"))
