"""Watermark helpers that control when streams close windows and evict state.

Spark's watermark starts at the epoch, so any earlier timestamp would immediately count as late. Streams therefore
use an event-time column shifted about two thousand years forward, and subtract the shift from their output.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from event_refinery.functions.periods import (
    DAY,
    clamp_after_epoch,
    to_interval_string,
    add_duration,
)

CLOCK = "_clock"
_CLOCK_SHIFT = 2000 * 366 * DAY

# Sets a watermark on ``CLOCK`` with the given allowed lateness. A job may pass its own to delay the watermark.
Watermark = Callable[[DataFrame, timedelta], DataFrame]


def _aligned_clock_shift(period: timedelta) -> timedelta:
    return _CLOCK_SHIFT + -_CLOCK_SHIFT % period


def with_clock(rows: DataFrame, time_col: str, period: timedelta = DAY) -> DataFrame:
    """Add ``CLOCK``: ``time_col`` shifted by a multiple of ``period``, which preserves window boundaries."""
    return rows.withColumn(
        CLOCK, clamp_after_epoch(add_duration(time_col, _aligned_clock_shift(period)))
    )


def from_clock(clock_col: str, period: timedelta = DAY) -> Column:
    """Convert ``clock_col`` back to event time by reversing the shift from :func:`with_clock`."""
    return add_duration(clock_col, -_aligned_clock_shift(period))


def set_watermark(rows: DataFrame, lateness: timedelta) -> DataFrame:
    """Set the default watermark, which trails the maximum ``CLOCK`` value by ``lateness``."""
    return rows.withWatermark(CLOCK, to_interval_string(lateness))
