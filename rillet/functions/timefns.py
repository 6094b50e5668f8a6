"""Time conversions between epoch numbers and event-time timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_event_time(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp at whole seconds (milliseconds dropped)."""
    return F.timestamp_seconds(F.floor(ms / 1000))


def seconds_to_event_time(sec: Column) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(sec)


def epoch_millis(ts: Column) -> Column:
    """Timestamp to 13-digit epoch milliseconds, rounding toward negative infinity."""
    return F.unix_millis(ts)


def processing_time() -> Column:
    """Wall-clock time of processing; one value per query or micro-batch."""
    return F.current_timestamp()


def window_start_seconds(sec: Column, size: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` seconds holding ``sec``."""
    return sec - F.pmod(sec, F.lit(size))
