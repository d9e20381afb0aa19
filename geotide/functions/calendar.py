"""Date and time Column functions.  Every event time is UTC epoch seconds or a UTC timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

#: month/day/four-digit-year, zero padding optional, nothing around it.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
#: hour:minute:second, zero padding optional.
HMS_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO string and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def epoch_to_date(epoch_s: Column) -> Column:
    """UTC calendar date of epoch seconds (no time-zone dependence)."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), day_index(epoch_s).cast("int"))


def epoch_to_timestamp(epoch_s: Column) -> Column:
    return F.timestamp_seconds(epoch_s)


def day_index(epoch_s: Column) -> Column:
    """UTC day number since 1970-01-01: ``floor(epoch_s / 86400)``."""
    return F.floor(epoch_s / F.lit(SECONDS_PER_DAY)).cast("bigint")


def week_index(epoch_s: Column) -> Column:
    """Monday-based week number: week 0 starts on Monday 1969-12-29."""
    return F.floor((day_index(epoch_s) + F.lit(3)) / F.lit(7)).cast("bigint")


def day_to_date(day: Column) -> Column:
    return F.date_add(F.lit(dt.date(1970, 1, 1)), day.cast("int"))


def week_start(week: Column) -> Column:
    """Monday of a :func:`week_index` week."""
    return F.date_add(F.lit(dt.date(1969, 12, 29)), (week * F.lit(7)).cast("int"))


def epoch_bounds(start, end) -> tuple[int, int]:
    """Epoch seconds of midnight UTC of two dates, for filters on the raw epoch column."""
    s, e = as_date(start), as_date(end)
    epoch = dt.date(1970, 1, 1)
    return (s - epoch).days * SECONDS_PER_DAY, (e - epoch).days * SECONDS_PER_DAY


def parse_mdy(text: Column) -> Column:
    """Parse ``M/d/yyyy`` (padding optional) to a date; null for anything that is not a real date."""
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def parse_hms_seconds(text: Column) -> Column:
    """Seconds after midnight of an ``H:m:s`` time of day (hour 0-23); null when invalid."""
    h = F.regexp_extract(text, HMS_PATTERN, 1)
    m = F.regexp_extract(text, HMS_PATTERN, 2)
    s = F.regexp_extract(text, HMS_PATTERN, 3)
    ok = text.rlike(HMS_PATTERN)
    hi, mi, si = h.cast("int"), m.cast("int"), s.cast("int")
    valid = ok & (hi <= 23) & (mi <= 59) & (si <= 59)
    return F.when(valid, hi * 3600 + mi * 60 + si)


def date_time_to_timestamp(date_col: Column, time_text: Column) -> Column:
    """UTC timestamp of a parsed date plus an ``H:m:s`` text; null if either part is null/invalid."""
    secs = parse_hms_seconds(time_text)
    epoch = F.unix_date(date_col).cast("bigint") * F.lit(SECONDS_PER_DAY) + secs
    return F.timestamp_seconds(epoch)


def hour_floor(epoch_s: Column) -> Column:
    """Epoch seconds truncated to the UTC hour, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_s / F.lit(3600)) * F.lit(3600))


def weekday_monday0(d: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(d)
