"""Time expressions that do not depend on the session time zone.

Every bucket here is computed from epoch microseconds, so a UTC day, hour or
minute is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_literal(moment: dt.datetime) -> Column:
    """A timestamp literal of ``moment``, which is in UTC if it names no zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def floor_to_period(ts: Column, seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the epoch-aligned period of ``seconds`` holding ``ts``.

    ``offset_seconds`` shifts the alignment (periods start at epoch + offset).
    """
    width = seconds * MICROS_PER_SECOND
    offset = offset_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts) - F.lit(offset)
    # Integer arithmetic: pmod is non-negative, so this floors before 1970 too.
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)) + F.lit(offset))


def utc_minute(ts: Column) -> Column:
    return floor_to_period(ts, 60)


def utc_hour(ts: Column) -> Column:
    return floor_to_period(ts, 3600)


def _epoch_day(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_epoch_day(ts))


def iso_week_monday(ts: Column) -> Column:
    """Monday (UTC date) of the ISO week holding ``ts``; 1970-01-01 was a Thursday."""
    day = _epoch_day(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
