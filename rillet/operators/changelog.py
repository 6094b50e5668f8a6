"""Retract changelogs: ``(is_add, row)`` records that describe how a keyed
table evolves, and folding them back into the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan


def retract_changelog(changes: DataFrame, *, key: str, seq: str, value_cols: list[str],
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, bounds=None) -> DataFrame:
    """Changelog of a keyed table fed ``changes`` in ``seq`` order.

    A key's first change is one add row; every later change is a retract row
    holding the previous values followed by an add row with the new ones.
    Output: ``seq, is_add, key, *value_cols``. The previous row per key comes
    from a chunked scan, so hot keys do not serialize.
    """
    row = F.struct(*[F.col(c) for c in value_cols])
    s = ordered_scan(changes.select(seq, key, *value_cols).withColumn("_row", row),
                     keys=[key], order=[seq],
                     aggs=[Running("_prev", "last", F.col("_row"), inclusive=False)],
                     rows_per_chunk=rows_per_chunk, bounds=bounds)
    events = F.filter(F.array(
        F.struct(F.lit(0).alias("_o"), F.lit(False).alias("is_add"), F.col("_prev").alias("r")),
        F.struct(F.lit(1).alias("_o"), F.lit(True).alias("is_add"), F.col("_row").alias("r"))),
        lambda e: e["r"].isNotNull())
    return s.select(seq, key, F.explode(events).alias("_e")).select(
        seq, F.col("_e.is_add").alias("is_add"), key,
        *[F.col(f"_e.r.{c}").alias(c) for c in value_cols])


def payloads(changelog: DataFrame, adds_only: bool = False) -> DataFrame:
    """Drop the flag; by default retracted rows stay as ordinary rows."""
    out = changelog.where("is_add") if adds_only else changelog
    return out.drop("is_add")


def fold_changelog(changelog: DataFrame, *, key: str, seq: str) -> DataFrame:
    """The table a changelog describes: per key the last add, unless a later
    retract removed it."""
    last = changelog.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in changelog.columns if c != key]),
                 F.struct(seq, "is_add")).alias("_l"))
    return last.where("_l.is_add").select(key, "_l.*").drop("is_add")
