"""UTC calendar fields of a timestamp, independent of the session time zone.

Every field is integer arithmetic on the epoch microseconds of the instant, so the
same reading falls on the same date and slot whatever ``spark.sql.session.timeZone``
says, and the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattscope.config import STEP_MINUTES, SUMMER_MONTHS, WINTER_MONTHS

_US_PER_DAY = 86_400_000_000
_US_PER_MINUTE = 60_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros_of_day(ts: str | Column) -> Column:
    return F.pmod(F.unix_micros(_col(ts)), F.lit(_US_PER_DAY))


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC date (floor division)."""
    us = F.unix_micros(_col(ts))
    return ((us - _micros_of_day(ts)) / F.lit(_US_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_minute_of_day(ts: str | Column) -> Column:
    """Minutes since UTC midnight, seconds ignored."""
    return (_micros_of_day(ts) / F.lit(_US_PER_MINUTE)).cast("int")


def utc_hour(ts: str | Column) -> Column:
    """Fractional UTC hour: hour + minute / 60, seconds ignored."""
    return utc_minute_of_day(ts) / F.lit(60.0)


def weekday(d: str | Column) -> Column:
    """Day of week of a date with Monday 0 and Sunday 6."""
    # 1970-01-01 was a Thursday (3 with Monday as 0).
    return F.pmod(F.unix_date(_col(d)) + F.lit(3), F.lit(7)).cast("int")


def is_weekend(d: str | Column) -> Column:
    return weekday(d) >= F.lit(5)


def slot_index(ts: str | Column, step_minutes: int = STEP_MINUTES) -> Column:
    """UTC step of the day, 0 .. 24 * 60 / step_minutes - 1 (0..47 for 30-minute steps)."""
    return (utc_minute_of_day(ts) / F.lit(step_minutes)).cast("int")


def season_of_month(m: str | Column) -> Column:
    """'winter' for December to February, 'summer' for June to August, else 'mid'."""
    m = _col(m)
    return (
        F.when(m.isin(*WINTER_MONTHS), F.lit("winter"))
        .when(m.isin(*SUMMER_MONTHS), F.lit("summer"))
        .otherwise(F.lit("mid"))
    )


def day_type(weekend: str | Column) -> Column:
    return F.when(_col(weekend), F.lit("weekend")).otherwise(F.lit("weekday"))


def clock_label(slot: str | Column, step_minutes: int = STEP_MINUTES) -> Column:
    """Start of a slot as 'HH:MM' (slot 13 of 30-minute steps is '06:30')."""
    minutes = _col(slot) * F.lit(step_minutes)
    return F.format_string(
        "%02d:%02d", (minutes / F.lit(60)).cast("int"), F.pmod(minutes, F.lit(60)).cast("int")
    )
