"""Time arithmetic on timestamps and epoch milliseconds.

Day and window boundaries are computed on epoch microseconds, so they do not
depend on the session time zone. A UTC+8 calendar day starts at 16:00 UTC the
day before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
UTC8_OFFSET_HOURS = 8

_MAX_MILLIS = 9_223_372_036_854_775  # largest epoch millisecond a timestamp holds


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _safe_micros(ts) -> Column:
    """Epoch microseconds, kept two days off the limits of a timestamp, so that windows around them exist."""
    most = 2**63 - 1 - 2 * MICROS_PER_DAY
    return F.greatest(F.least(F.unix_micros(_col(ts)), F.lit(most)), F.lit(-most))


def tumble_start(ts, width_micros: int, offset_micros: int = 0) -> Column:
    """Start of the tumbling window of ``width_micros`` holding ``ts``.

    Windows are aligned to the epoch shifted by ``offset_micros``; the start is
    inclusive and the end exclusive.
    """
    us = _safe_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(offset_micros), F.lit(width_micros)))


def tumble_end(ts, width_micros: int, offset_micros: int = 0) -> Column:
    return F.timestamp_micros(F.unix_micros(tumble_start(ts, width_micros, offset_micros)) + F.lit(width_micros))


def local_day_start(ts, utc_offset_hours: int = UTC8_OFFSET_HOURS) -> Column:
    """Start instant of the local calendar day holding ``ts`` in a fixed UTC offset."""
    return tumble_start(ts, MICROS_PER_DAY, -utc_offset_hours * MICROS_PER_HOUR)


def utc8_day_start(ts) -> Column:
    """Start of the UTC+8 calendar day holding ``ts`` (16:00 UTC the day before)."""
    return local_day_start(ts, UTC8_OFFSET_HOURS)


def utc8_date(ts) -> Column:
    """The UTC+8 calendar date of ``ts`` as a DATE."""
    us = _safe_micros(ts) + F.lit(UTC8_OFFSET_HOURS * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))


def utc8_date_start(date) -> Column:
    """The instant at which a UTC+8 calendar date begins."""
    return F.timestamp_micros(F.unix_date(_col(date)) * F.lit(MICROS_PER_DAY) - F.lit(UTC8_OFFSET_HOURS * MICROS_PER_HOUR))


def millis_to_ts(ms) -> Column:
    """Epoch milliseconds to a timestamp; null when out of the timestamp range."""
    c = _col(ms)
    return F.when(c.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(c))


def format_millis(ms, utc_offset_hours: int = 0, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds as text in a fixed UTC offset; milliseconds are truncated.

    The shift goes through the session zone and back, so the text is the same
    whatever ``spark.sql.session.timeZone`` says.
    """
    c = _col(ms)
    seconds_us = (c - F.pmod(c, F.lit(1000))) * F.lit(MICROS_PER_MS) + F.lit(utc_offset_hours * MICROS_PER_HOUR)
    as_wall = F.to_utc_timestamp(F.timestamp_micros(seconds_us), F.current_timezone())
    return F.date_format(as_wall, fmt)
