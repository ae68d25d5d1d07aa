"""Time expressions. Calendar values are computed in UTC whatever the session
time zone, from the microsecond epoch value of a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a 'Z' or a numeric offset; fractional seconds allowed.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})\z"

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def is_iso_with_zone(col: Column) -> Column:
    """True when the string is an ISO-8601 date-time carrying a zone."""
    return col.rlike(ISO_WITH_ZONE)


def parse_iso_timestamp(col: Column) -> Column:
    """Parse an ISO-8601 date-time with a zone into a UTC timestamp.

    '', NULL and any other text give NULL and never fail the job.
    """
    return F.when(is_iso_with_zone(col), F.try_to_timestamp(col))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_week_monday(ts: Column) -> Column:
    """Monday of the UTC week of a timestamp."""
    d = utc_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_HOUR_US))
