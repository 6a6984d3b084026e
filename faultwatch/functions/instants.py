"""Arithmetic on instants. Everything here is in UTC, whatever the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

# Lengths of time in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(time: datetime | timedelta) -> int:
    """A length of time, or an instant's distance from the epoch, in microseconds."""
    length = time if isinstance(time, timedelta) else time - _EPOCH
    return length // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """The instant that lies so many microseconds after the epoch."""
    return _EPOCH + timedelta(microseconds=micros)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Exact integer division, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end``, truncated toward zero: 61 seconds is 1."""
    return integer_divide(elapsed_micros(start, end), MINUTE)


def shift_timestamp(instant: Column | str, by: timedelta) -> Column:
    """The instant that lies ``by`` later in elapsed time, unaffected by daylight saving."""
    return timestamp_micros(unix_micros(instant) + to_micros(by))


def period_index(instant: Column | str, length: int) -> Column:
    """Which period of ``length`` microseconds, counted from the epoch, holds the instant."""
    micros = unix_micros(instant)
    return integer_divide(micros - pmod(micros, lit(length)), length)


def utc_date(instant: Column | str) -> Column:
    """The UTC date of an instant."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def parse_utc(text: Column) -> Column:
    """Read ``yyyy-mm-dd hh:mm:ss[.fff]`` as UTC; null if the calendar has no such time."""
    return when(~text.startswith("0000"), concat(text, lit("Z")).try_cast("timestamp"))


def format_utc(instant: Column | str) -> Column:
    """Write an instant for people, as ``2024-01-16 08:30 UTC``."""
    hour = pmod(period_index(instant, HOUR), lit(24))
    minute = pmod(period_index(instant, MINUTE), lit(60))
    clock = format_string(" %02d:%02d UTC", hour, minute)
    return concat(utc_date(instant).cast("string"), clock)
