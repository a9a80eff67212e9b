"""Arithmetic on UTC timestamps (``TIMESTAMP_NTZ``), independent of the session time zone.

``date_trunc``, ``date_format`` and ``to_timestamp`` convert through the session time zone and shift
timestamps that fall in its daylight-saving gap. This module uses interval arithmetic to avoid that.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Message timestamp format: yyyy-MM-dd HH:mm:ss, in UTC.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def utc_literal(value: date) -> Column:
    """Convert a date or naive UTC datetime to a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function("div", end - start, _microsecond())


def millis_between(start: Column, end: Column) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.001' SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval_seconds(1))


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(_epoch(), time)


def floor_time(time: Column, seconds: int) -> Column:
    """Round ``time`` down to the start of its tumbling window of length ``seconds``."""
    return time - _microsecond() * F.pmod(
        epoch_micros(time), F.lit(seconds * MICROS_PER_SECOND)
    )


def to_instant(time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP``, the only type a watermark accepts."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return _epoch() + _microsecond() * F.unix_micros(instant)


def parse_time(text: Column) -> Column:
    """Parse a message timestamp, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(time: Column) -> Column:
    """Format a timestamp for a message, truncated to whole seconds."""
    return F.substring_index(time.cast("string"), ".", 1)
