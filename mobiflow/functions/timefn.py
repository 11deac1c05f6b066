"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def epoch_seconds_rounded(t: Column) -> Column:
    """Epoch seconds of a timestamp rounded to the nearest second, halves away from zero.

    The division is exact enough for floor(): |micros| stays below 2**53 until
    the year 2255, and a quotient that is not an integer differs from the next
    integer by at least 1e-6, far more than one ulp.
    """
    m = F.unix_micros(t)
    half = F.lit(MICROS_PER_SECOND // 2)
    per = F.lit(float(MICROS_PER_SECOND))
    return F.when(m >= 0, F.floor((m + half) / per)).otherwise(-F.floor((-m + half) / per)).cast("long")


def seconds_between(a: Column, b: Column) -> Column:
    """b minus a in seconds with fractions (microsecond precision)."""
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(float(MICROS_PER_SECOND))


def local_wall_clock(t: Column, zone: str) -> Column:
    """The local date-time (timestamp_ntz) of instant ``t`` in ``zone``."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(t), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(t: Column, zone: str) -> Column:
    return F.to_date(local_wall_clock(t, zone))


def end_of_local_day(day: Column) -> Column:
    """23:59:59.000000 of a date, as a local date-time (the last instant a day export accepts)."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(23), F.lit(59), F.lit(59))


def local_hour(t: Column, zone: str) -> Column:
    """The local date-time (timestamp_ntz) of ``t`` in ``zone``, truncated to the hour."""
    w = local_wall_clock(t, zone)
    return F.make_timestamp_ntz(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.lit(0), F.lit(0))


def hour_floor_utc(t: Column) -> Column:
    """The instant truncated to its whole UTC hour (timestamp)."""
    m = F.unix_micros(t)
    return F.timestamp_micros((F.floor(m / F.lit(float(MICROS_PER_HOUR))) * F.lit(MICROS_PER_HOUR)).cast("long"))


def zone_info(zone: str) -> dt.tzinfo:
    """A named zone, or an offset such as +07:00."""
    offset = re.fullmatch(r"([+-])(\d\d):(\d\d)", zone)
    if not offset:
        return ZoneInfo(zone)
    size = dt.timedelta(hours=int(offset[2]), minutes=int(offset[3]))
    return dt.timezone(-size if offset[1] == "-" else size)


def day_bounds(day: dt.date | str, zone: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """00:00:00 and 23:59:59.000000 of ``day`` in ``zone``, as aware UTC datetimes."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    tz = zone_info(zone)
    lo = dt.datetime(day.year, day.month, day.day, 0, 0, 0, tzinfo=tz)
    hi = dt.datetime(day.year, day.month, day.day, 23, 59, 59, tzinfo=tz)
    return lo.astimezone(dt.timezone.utc), hi.astimezone(dt.timezone.utc)
