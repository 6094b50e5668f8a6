"""Event-time windows that a stream publishes once, when they are closed.

Spark's own watermark closes the windows: an aggregate in append mode keeps only
open windows in its state and emits each one when the watermark passes its end.
Rows carry the end of their window as event time, so that every stateful step
(removing copies, aggregating) takes a row as long as its window is open, not
only as long as the row itself is newer than the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.timefns import window_start_seconds


def with_window_end(events: DataFrame, time_col: str, size: int, delay: int, name: str = "window_end") -> DataFrame:
    """Add the end of each row's epoch-aligned window of ``size`` seconds and close windows by it.

    A window stays open until an event ``delay`` seconds after its end has been
    seen: the latest end seen so far can be a window's size ahead of the latest event.
    """
    start = window_start_seconds(F.unix_seconds(time_col), size)
    return events.withColumn(name, F.timestamp_seconds(start + size)).withWatermark(name, f"{size + delay} seconds")


def closed_windows(events: DataFrame, aggs: list, size: int, end: str = "window_end") -> DataFrame:
    """One row per window of ``events`` (see :func:`with_window_end`), in append mode."""
    return events.groupBy(end).agg(*aggs).withColumn(
        "window_start", F.col(end) - F.make_dt_interval(secs=F.lit(size)))
