"""UTC time bucketing and duration arithmetic based on epoch microseconds."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``. Period 0 starts at the epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add exactly ``duration`` to ``timestamp``, regardless of daylight saving time transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def clamp_after_epoch(timestamp: Column | str) -> Column:
    """Clamp a non-null ``timestamp`` to at least 1 ms after the epoch for watermarking.

    The initial watermark is the epoch, so events with an unset clock or a pre-epoch timestamp
    would otherwise always be treated as late data.
    """
    return greatest(timestamp, timestamp_millis(lit(1)))
