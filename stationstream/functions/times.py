"""Time columns computed in UTC from epoch microseconds.

Day and hour buckets are derived arithmetically from epoch microseconds, so
they do not depend on the session time zone.  Text renderings go through
``date_format`` and need a UTC session (see ``session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC; null stays null."""
    return F.date_format(col_(ts), TEXT_FORMAT)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def floor_micros(ts: Column | str, width_micros: int) -> Column:
    """A timestamp truncated to a multiple of ``width_micros`` since the epoch."""
    us = F.unix_micros(col_(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros)))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its whole UTC hour."""
    return floor_micros(ts, MICROS_PER_HOUR)


def epoch_hour(seconds: Column | str) -> Column:
    """Epoch seconds truncated to the whole UTC hour, as a timestamp."""
    s = col_(seconds).cast("long")
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, keeping microseconds."""
    diff = F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_SECOND))


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as fractional epoch seconds (double)."""
    return F.unix_micros(col_(ts)).cast("double") / F.lit(float(MICROS_PER_SECOND))
