"""Event-time column expressions.

Windows are computed with integer arithmetic on epoch microseconds, so they
are aligned to the epoch for times before 1970 too, and grouping keys stay
plain longs inside whole-stage code generation. Text times and calendar
days are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(value: Column | str, step: int) -> Column:
    """``value`` rounded down to a multiple of ``step`` (also when negative)."""
    v = _col(value)
    return v - F.pmod(v, F.lit(step))


def floor_div(value: Column | str, step: int) -> Column:
    """Integer division rounding down, exact for every long."""
    return (floor_to(value, step) / F.lit(step)).cast("long")


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def epoch_millis_floor(ts: Column | str) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return floor_div(epoch_micros(ts), MICROS_PER_MILLI)


def tumble_start_us(ts: Column | str, size_ms: int) -> Column:
    """Start, in epoch microseconds, of the ``[start, start+size)`` window."""
    return floor_to(epoch_micros(ts), size_ms * MICROS_PER_MILLI)


def micros_to_ts(us: Column | str) -> Column:
    return F.timestamp_micros(_col(us))


def result_time_us(window_start_us: Column | str, size_ms: int) -> Column:
    """Event time given to a window's aggregate: its last millisecond.

    This is the end-of-window convention of the Dataflow model; it is kept
    here so that it can change in one place.
    """
    return _col(window_start_us) + F.lit((size_ms - 1) * MICROS_PER_MILLI)


def iso_instant(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of an instant, in UTC in any session.

    Built from epoch microseconds with integer arithmetic: the UTC day is
    cast to text and the time of day is formatted from its parts, so no time
    zone, daylight-saving gap or calendar conversion is involved.
    """
    us = epoch_micros(ts)
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        floor_div(of_day, 3600 * MICROS_PER_SECOND),
        F.pmod(floor_div(of_day, 60 * MICROS_PER_SECOND), F.lit(60)),
        F.pmod(floor_div(of_day, MICROS_PER_SECOND), F.lit(60)),
        F.pmod(floor_div(of_day, MICROS_PER_MILLI), F.lit(1000)),
    )
    return F.concat(utc_date_of_micros(us).cast("string"), F.lit("T"), clock, F.lit("Z"))



def utc_date_of_micros(us: Column | str) -> Column:
    """UTC calendar day of epoch microseconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), floor_div(us, MICROS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, in any session time zone."""
    return utc_date_of_micros(epoch_micros(ts))


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), floor_div(seconds, 86_400).cast("int"))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down."""
    return floor_div(epoch_micros(later) - epoch_micros(earlier), MICROS_PER_MILLI)
