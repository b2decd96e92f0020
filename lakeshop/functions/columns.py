"""Column expressions shared by the jobs.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and run on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshop import schemas


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def row_hash(*cols, sep: str = "") -> Column:
    """Lower-case hex SHA-256 of the values joined by ``sep``; NULLs are skipped."""
    return F.sha2(F.concat_ws(sep, *[_c(c) for c in cols]), 256)


UUID_TEXT = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
SHA256_TEXT = r"\A[0-9a-f]{64}\z"


def packed_text(x) -> Column:
    """A text as bytes that are equal for equal texts, in half the room for UUIDs and digests.

    The first byte tells the form, so that :func:`unpacked_text` gives any text back.
    """
    x = _c(x)
    uuid, digest = ((F.octet_length(x) == n) & x.rlike(form) for n, form in ((36, UUID_TEXT), (64, SHA256_TEXT)))
    return (F.when(uuid, F.concat(F.lit(b"\x01"), F.unhex(F.replace(x, F.lit("-"), F.lit("")))))
            .when(digest, F.concat(F.lit(b"\x02"), F.unhex(x)))
            .otherwise(F.concat(F.lit(b"\x00"), x.cast("binary"))))


def unpacked_text(x) -> Column:
    """The text that :func:`packed_text` turned into ``x``."""
    x = _c(x)
    form, body = F.substring(x, 1, 1), F.substring(x, 2, 1 << 30)
    uuid = F.concat_ws("-", *[F.hex(F.substring(x, at, n)) for at, n in ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))])
    return (F.when(form == F.lit(b"\x01"), F.lower(uuid)).when(form == F.lit(b"\x02"), F.lower(F.hex(body)))
            .otherwise(body.cast("string")))


def double_text(x) -> Column:
    """A double written as the shortest decimal that reads back as the same value."""
    return _c(x).cast("string")


def name_part(name, n: int) -> Column:
    """The ``n``-th piece of ``name`` split at every single space (NULL if absent)."""
    return F.try_element_at(F.split(_c(name), " "), F.lit(n))


def to_order_date(x) -> Column:
    """Calendar date of a timestamp or date text; NULL when it cannot be read."""
    return _c(x).try_cast("date")


def ts_literal(text: str) -> Column:
    """A timestamp without time zone, built from its text."""
    return F.lit(text).cast("timestamp_ntz")


def date_literal(day) -> Column:
    return F.lit(str(day)).cast("date")


def run_time(feed_date) -> Column:
    """Run time of a daily job: its date at 00:00:00, without time zone."""
    return _c(feed_date).cast("timestamp_ntz")


def open_end() -> Column:
    """The open end of a current version."""
    return ts_literal(schemas.OPEN_END)


def one_second_before(ts) -> Column:
    return _c(ts) - F.expr("INTERVAL 1 SECOND")


def round_price(x) -> Column:
    """Half away from zero to 2 places."""
    return F.round(_c(x), 2)


def line_revenue(price, quantity) -> Column:
    """Price times quantity, unrounded; NULL if either is NULL."""
    return _c(price) * _c(quantity).cast("double")


def money(x) -> Column:
    """A double rounded half up to cents, as ``decimal(18,2)``."""
    return F.round(_c(x), 2).cast("decimal(18,2)")


def random_uuid() -> Column:
    """A fresh random version-4 UUID per row."""
    return F.expr("uuid()")


# Namespace of name-based UUIDs derived from object identifiers (RFC 4122).
OID_NAMESPACE_HEX = "6ba7b8129dad11d180b400c04fd430c8"


def stable_uuid(name) -> Column:
    """Version-5 (SHA-1, name-based) UUID of ``name`` in the OID namespace."""
    digest = F.sha1(F.concat(F.unhex(F.lit(OID_NAMESPACE_HEX)), F.encode(_c(name), "UTF-8")))
    variant = F.lower(F.conv(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3)
         .bitwiseOR(8)).cast("string"), 10, 16))
    hexs = F.concat(
        F.substring(digest, 1, 12), F.lit("5"), F.substring(digest, 14, 3),
        variant, F.substring(digest, 18, 15),
    )
    return F.concat_ws(
        "-", F.substring(hexs, 1, 8), F.substring(hexs, 9, 4), F.substring(hexs, 13, 4),
        F.substring(hexs, 17, 4), F.substring(hexs, 21, 12),
    )


UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def is_uuid_v4(x) -> Column:
    return _c(x).rlike(UUID_V4_PATTERN)


# Launch day of the shop: business days count from here.
LAUNCH = "2025-01-01"


def business_day(day, launch: str = LAUNCH) -> Column:
    """``max(1, days since launch)``."""
    return F.greatest(F.lit(1), F.datediff(_c(day), date_literal(launch)))


# Sale-event multipliers of the shop's calendar, by month and day.
SALE_FACTORS = {
    "01-01": 2.0, "02-14": 1.8, "03-08": 1.5, "05-01": 1.4, "07-15": 1.9,
    "08-15": 1.6, "10-02": 1.5, "11-11": 2.5, "11-29": 2.2, "12-25": 1.7,
}


def sale_factor(day, factors: dict[str, float] = SALE_FACTORS) -> Column:
    """The sale-event factor of a date's month and day, NULL on other days."""
    m = F.create_map(*[x for k, v in factors.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(m, F.date_format(_c(day), "MM-dd"))


def is_weekend(day) -> Column:
    return F.dayofweek(_c(day)).isin(1, 7)


def is_month_end(day) -> Column:
    return F.dayofmonth(_c(day)) >= 25


def is_holiday_season(day) -> Column:
    return F.month(_c(day)).isin(10, 11, 12)


def at_time_of_day(day, hour, minute, second) -> Column:
    """A date plus an hour, minute and second, without time zone."""
    return _c(day).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), _c(hour).cast("int"), _c(minute).cast("int"), _c(second).cast("double"))


def calendar(start: str, end: str, name: str = "day"):
    """Expression exploding every date from ``start`` to ``end`` inclusive."""
    return F.explode(F.sequence(date_literal(start), date_literal(end), F.expr("INTERVAL 1 DAY"))).alias(name)



def split_name(name) -> tuple[Column, Column]:
    """First and second piece of a name split at every single space."""
    return name_part(name, 1), name_part(name, 2)


def date_parts(day) -> tuple[Column, Column]:
    """Year and month of a date."""
    return F.year(_c(day)), F.month(_c(day))


def ingestion_date(run_ts: str | None = None) -> Column:
    """The date of the run: of ``run_ts`` when given, else today."""
    return F.to_date(F.lit(run_ts)) if run_ts else F.current_date()


def validity_bounds(next_start) -> Column:
    """End of a version: one second before the next start, else the open end."""
    return F.coalesce(one_second_before(next_start), open_end())


random_id = random_uuid
stable_id = stable_uuid


def email_from_name(name, suffix, domain) -> Column:
    """An address from a name: lower case, spaces to dots, hyphens removed."""
    local = F.replace(F.replace(F.lower(F.trim(_c(name))), F.lit(" "), F.lit(".")), F.lit("-"), F.lit(""))
    return F.concat(local, _c(suffix), F.lit("@"), _c(domain))


def product_label(company, category, word) -> tuple[Column, Column]:
    """Brand (the company's first word) and the label brand, category, word."""
    brand = F.substring_index(_c(company), " ", 1)
    return brand, F.concat_ws(" ", brand, _c(category), F.initcap(_c(word)))
