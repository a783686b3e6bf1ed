"""Calendar buckets and elapsed time on zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_from_jan1(day: Column) -> Column:
    """Week number counted in 7-day blocks from 1 January (1 January starts week 1).

    These are not ISO weeks: 31 December can fall in week 53 and weeks never span two years.
    """
    return (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int")


def weekday_name(ts: Column) -> Column:
    """Lower-case English day name without padding, 'monday' .. 'sunday'."""
    return F.lower(F.date_format(ts, "EEEE"))


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, seconds dropped; hours are kept."""
    return F.timestamp_diff("MINUTE", start, end)


def hour_start(ts: Column) -> Column:
    """The calendar hour a zone-less time falls in, whatever the session's time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)


def as_instant(ts: Column) -> Column:
    """A zone-less time as the instant at which clocks in UTC show it; event times must be instants."""
    since = (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    return F.timestamp_micros((since.cast("decimal(20,6)") * 1_000_000).cast("long"))


def as_wall_time(instant: Column) -> Column:
    """The zone-less time that clocks in UTC show at an instant; undoes :func:`as_instant`."""
    whole, micros = F.unix_micros(instant), F.lit(1_000_000)
    since = F.make_dt_interval(secs=(whole / micros).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def month_start(day: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(day), "month")
