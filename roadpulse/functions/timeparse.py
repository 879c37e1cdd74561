"""Per-value time parsing and UTC calendar fields.

Export times come in several ISO-like spellings.  Each value is parsed on its
own: ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, an optional fraction and
an optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset; no offset means UTC.
Anything else, or an impossible date or time, becomes null.

Calendar fields are computed from epoch arithmetic, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.text import ustrip

_TIME_RE = (r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?"
            r"(Z|[+-]\d{2}:\d{2})?$")
_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000


def parse_utc(col: Column | str) -> Column:
    """Parse one export time text to a timestamp (an absolute instant).

    One regular expression tells the accepted spellings, all of which Spark's own
    cast understands once the offset is there; the cast gives null for impossible
    dates and times and cuts the fraction to six digits.
    """
    s = ustrip(col)
    has_offset = (F.right(s, F.lit(1)) == "Z") | F.substring(s, -6, 1).isin("+", "-")
    return F.when(s.rlike(_TIME_RE), F.when(has_offset, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp"))


def parse_utc_by_parts(col: Column | str) -> Column:
    """Same parse, building the instant from its numeric parts (slower; kept for checks)."""
    s = ustrip(col)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _TIME_RE, i)

    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    secs = F.concat(part(6), F.lit("."), frac).cast("decimal(8,6)")
    offset = F.when(part(8).isin("", "Z"), F.lit("+00:00")).otherwise(part(8))
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), secs, offset)
    valid = s.rlike(_TIME_RE) & (part(6).cast("int") < 60)
    return F.when(valid, ts)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date."""
    return F.floor(_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(3_600_000_000)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """0 = Monday .. 6 = Sunday (1970-01-01 was a Thursday)."""
    return F.pmod(utc_day_number(ts) + F.lit(3), F.lit(7)).cast("int")


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts)).cast("int")


def utc_month_start(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, from the microsecond difference."""
    return (_micros(later) - _micros(earlier)) / F.lit(_MICROS_PER_HOUR)
