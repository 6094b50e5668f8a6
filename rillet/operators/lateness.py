"""Watermarks in arrival order and the three kinds of lateness.

A row's watermark is the largest event time among earlier rows (in arrival
order) minus a fixed delay; the first row has none. Against a window that
ends at ``end`` a row is

* on time   while ``watermark < end`` (or there is no watermark),
* a refire  while ``end <= watermark < end + lateness`` (the window has
  already fired and fires again with the straggler),
* late      once ``watermark >= end + lateness`` (dropped from the window,
  routed to a side output by callers that want it).

The watermark is a scan over the whole stream; :func:`with_watermark`
computes it with the chunked scan so it never runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan

ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def with_watermark(df: DataFrame, *, arrival: str, event: Column, delay,
                   name: str = "watermark",
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, bounds=None,
                   range_name: str | None = None) -> DataFrame:
    """Add ``name`` = max(event over earlier rows in ``arrival`` order) - delay.

    ``event`` and ``delay`` share a unit (seconds as numbers, or a timestamp
    with an interval ``delay``). ``range_name`` is passed to :func:`ordered_scan`.
    """
    scanned = ordered_scan(
        df, order=[arrival],
        aggs=[Running("_wm_max", "max", event, inclusive=False)],
        rows_per_chunk=rows_per_chunk, bounds=bounds, range_name=range_name)
    return scanned.withColumn(name, F.col("_wm_max") - delay).drop("_wm_max")


def lateness_class(watermark: Column, window_end: Column, lateness) -> Column:
    """ON_TIME, REFIRE or LATE for a row against its window's end."""
    return (F.when(watermark.isNull() | (watermark < window_end), F.lit(ON_TIME))
            .when(watermark < window_end + lateness, F.lit(REFIRE))
            .otherwise(F.lit(LATE)))
