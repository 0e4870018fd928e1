"""Column expressions shared by the reports.

Everything here is a built-in Spark expression, so it compiles into
whole-stage generated code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Parts of the day by UTC hour, bounds inclusive; any other hour (and a
# missing time) is 'night'.
DAYPARTS = (("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 22))
DAYPART_ORDER = ("morning", "afternoon", "evening", "night")

# Price bands: below 50 'budget', below 200 'mid-range', otherwise 'premium'.
PRICE_CUTS = ((50, "budget"), (200, "mid-range"))
TOP_BAND = "premium"

# The three funnel stages, in funnel order.
FUNNEL_STAGES = ("view", "cart", "purchase")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of an instant, in UTC whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def _unix_day(ts: Column | str) -> Column:
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_unix_day(ts))


def unix_hour(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC."""
    return F.floor(F.unix_seconds(ts) / 3600)


def utc_day_of_week(ts: Column | str) -> Column:
    """Day of week in UTC, 1 = Sunday ... 7 = Saturday (1970-01-01 was a Thursday)."""
    return (F.pmod(_unix_day(ts) + 4, F.lit(7)) + 1).cast("int")


def is_weekend(dow: Column | str) -> Column:
    """1 on Sundays and Saturdays, else 0; a missing day is not a weekend."""
    return F.when(_col(dow).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def daypart(hour: Column | str, bands=DAYPARTS) -> Column:
    """Part of the day of an hour; hours outside every band, and null, are 'night'."""
    h = _col(hour)
    expr = None
    for name, lo, hi in bands:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("night"))


def price_band(price: Column | str, cuts=PRICE_CUTS, top: str = TOP_BAND) -> Column:
    """Price band from the cleaned price; negative prices are the lowest band."""
    p = _col(price)
    expr = None
    for cut, name in cuts:
        expr = F.when(p < cut, F.lit(name)) if expr is None else expr.when(p < cut, F.lit(name))
    return expr.otherwise(F.lit(top))


def cents(price: Column | str) -> Column:
    """Price as whole cents (prices carry at most two decimals).

    Summing cents as 64-bit integers is exact and independent of row order,
    unlike summing doubles, so revenue totals and the VIP spend limit never
    depend on how the data happened to be partitioned.
    """
    return F.round(_col(price) * 100).cast("long")


def money(total_cents: Column | str) -> Column:
    """Cents back to a currency amount as a double."""
    return _col(total_cents).cast("double") / 100


def guarded_pct(n: Column | str, d: Column | str) -> Column:
    """n / d * 100 where a zero (or negative) denominator counts as 1."""
    den = _col(d)
    return _col(n).cast("double") / F.when(den > 0, den).otherwise(F.lit(1)) * 100


def add_one_pct(n: Column | str, d: Column | str) -> Column:
    """n / (d + 1) * 100: the add-one smoothed rate used for dayparts and products."""
    return _col(n).cast("double") / (_col(d) + 1) * 100


def type_count(event_type: str, col: str = "event_type") -> Column:
    """Rows whose event type equals ``event_type`` exactly (case and spaces matter)."""
    return F.count_if(F.col(col) == F.lit(event_type))


def top_category(code: Column | str) -> Column:
    """Text of a dotted category path before its first dot (the whole text if none)."""
    return F.substring_index(_col(code), ".", 1)


def segment_rule(recency: Column | str, frequency: Column | str, monetary_cents: Column | str) -> Column:
    """RFM segment, first rule that holds; a null recency fails every rule.

    VIP: recency <= 7 days, at least 3 purchases and at least 500.00 spent;
    Loyal: recency <= 15 and at least 2 purchases; Active: recency <= 30;
    otherwise At-Risk.  Spend is compared in exact cents.
    """
    r, f, m = _col(recency), _col(frequency), _col(monetary_cents)
    return (F.when((r <= 7) & (f >= 3) & (m >= 50000), F.lit("VIP"))
            .when((r <= 15) & (f >= 2), F.lit("Loyal"))
            .when(r <= 30, F.lit("Active"))
            .otherwise(F.lit("At-Risk")))


def split_hash(user_id: Column | str, seed: int = 42) -> Column:
    """Stable 32-bit hash of a user: the first 8 hex digits of md5('<seed>:<id>')."""
    text = F.concat(F.lit(f"{seed}:"), _col(user_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def engagement(views: Column | str, carts: Column | str, cart_weight: int = 2) -> Column:
    """Engagement score: views plus ``cart_weight`` times cart additions."""
    return _col(views) + cart_weight * _col(carts)


def buyer_label(purchase_count: Column | str) -> Column:
    """1 when the count of purchases is positive, else 0."""
    return (_col(purchase_count) > 0).cast("int")


def recency(anchor: Column, last: Column | str) -> Column:
    """Whole calendar days from ``last`` to ``anchor``."""
    return F.datediff(anchor, _col(last))
