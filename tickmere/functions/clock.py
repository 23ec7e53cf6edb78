"""Helpers for timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_trunc`` and ``date_format`` convert these values through the session time zone, which
shifts those that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_CALENDAR_GRAINS = ("week", "month", "quarter", "year")
_SECONDS_PER_GRAIN = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate(timestamp: Column, grain: str) -> Column:
    """Truncate a timestamp to the start of its second, minute, hour, day, week, month, quarter or year."""
    day = timestamp.cast("date")
    if grain in _CALENDAR_GRAINS:
        return F.trunc(day, grain).cast("timestamp_ntz")
    if grain not in _SECONDS_PER_GRAIN:
        raise ValueError(
            f"unknown grain {grain!r}; use one of {(*_SECONDS_PER_GRAIN, *_CALENDAR_GRAINS)}"
        )
    seconds = F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    return F.timestamp_add(
        "SECOND",
        seconds - seconds % _SECONDS_PER_GRAIN[grain],
        day.cast("timestamp_ntz"),
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss``, with six fractional digits unless the fraction is zero."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)


def epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01 as an exact decimal."""
    return (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")


def to_instant(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to an instant, interpreting it as UTC. Watermarks accept only instants."""
    return F.timestamp_seconds(epoch_seconds(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC. Inverse of :func:`to_instant`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )
