"""The changelog of an unbounded left join, in arrival order.

When a left row arrives before any matching right row, a streaming left
join emits it padded with NULLs; when the first match arrives it retracts
the padded row and adds the joined one; later matches only add. This
operator derives that changelog from both inputs and their arrival times
with ordinary joins and aggregates (no per-key Python), so a replay of a
stream gives the same records the stream would have emitted with
record-at-a-time processing.

Events: ``event_ts``, ``event_order`` (retract before add at equal times),
``is_add`` and the left and right columns (right ones NULL when padded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_changelog(left: DataFrame, right: DataFrame, *, key: str, left_time: str,
                        right_time: str, left_cols: list[str], right_cols: list[str]) -> DataFrame:
    first = right.groupBy(key).agg(F.min(right_time).alias("_first_r"))
    l = left.select(key, F.col(left_time).alias("_tl"), *[c for c in left_cols if c != key]) \
        .join(first, key, "left")
    r = right.select(key, F.col(right_time).alias("_tr"), *[c for c in right_cols if c != key])
    right_nulls = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols if c != key]
    left_vals = [F.col(key)] + [F.col(c) for c in left_cols if c != key]

    padded_first = F.col("_first_r").isNull() | (F.col("_first_r") > F.col("_tl"))
    pad_add = l.where(padded_first).select(
        F.col("_tl").alias("event_ts"), F.lit(1).alias("event_order"), F.lit(True).alias("is_add"),
        *left_vals, *right_nulls)
    pad_retract = l.where(F.col("_first_r").isNotNull() & (F.col("_first_r") > F.col("_tl"))).select(
        F.col("_first_r").alias("event_ts"), F.lit(0).alias("event_order"),
        F.lit(False).alias("is_add"), *left_vals, *right_nulls)
    joined = l.join(r, key, "inner").select(
        F.greatest("_tl", "_tr").alias("event_ts"), F.lit(1).alias("event_order"),
        F.lit(True).alias("is_add"), *left_vals, *[F.col(c) for c in right_cols if c != key])
    return pad_add.unionByName(pad_retract).unionByName(joined)
