"""UTC calendar parts of a timestamp, independent of the session time zone.

Reports are cut at UTC days and UTC clock hours. Working on epoch microseconds
keeps the expressions exact whatever ``spark.sql.session.timeZone`` says, and
they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def floor_to(us: Column, unit: int) -> Column:
    """``us`` rounded down to a whole multiple of ``unit`` microseconds (exact, in BIGINT)."""
    return us - F.pmod(us, F.lit(unit))


def whole_units(us: Column, unit: int) -> Column:
    """How many whole ``unit``s fit in ``us`` (floor); exact for epoch microseconds
    (below 2^53, i.e. until the year 2255)."""
    return (floor_to(us, unit) / F.lit(unit)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(whole_units(micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC clock hour (0-23) of a timestamp."""
    return whole_units(F.pmod(micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_minute_text(ts: Column | str) -> Column:
    """A timestamp as UTC text to the minute, e.g. 2026-03-02 12:00."""
    minute = whole_units(F.pmod(micros(ts), F.lit(MICROS_PER_HOUR)), MICROS_PER_MINUTE).cast("int")
    return F.format_string("%s %02d:%02d", utc_day(ts).cast("string"), utc_hour(ts), minute)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_micros(floor_to(micros(ts), MICROS_PER_HOUR))


def day_start(day: Column | str) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def shift_minutes(ts: Column | str, minutes: int) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(minutes * MICROS_PER_MINUTE))


def in_hours(hour: Column, start: int, end: int) -> Column:
    """True when ``hour`` lies in the clock interval [start, end), which may wrap
    midnight; equal bounds describe an empty interval."""
    width = (end - start) % 24
    if width == 0:
        return F.lit(False)
    return F.pmod(hour - F.lit(start), F.lit(24)) < F.lit(width)
