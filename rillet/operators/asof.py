"""As-of (temporal) joins: each probe row meets the version of its key that
was valid at the probe's time.

Versions and probes are unioned into one stream per key, ordered by time
with versions before probes at equal time (a version at the probe's time
applies) and versions ordered by their tie-break column. The latest version
seen so far is then a running "last value" (:func:`ordered_scan`), which is
chunked on time, so a hot key is spread over many tasks and no pairs of
probe and version rows are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan


def asof_join(probe: DataFrame, versions: DataFrame, *, key: str, probe_time: str,
              probe_id: str, version_time: str, version_tiebreak: str,
              version_cols: list[str], how: str = "left",
              rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Probe rows with ``version_cols`` of the key's latest version at or before
    ``probe_time`` (ties to the highest ``version_tiebreak``).

    ``how="left"`` keeps probes without a version (NULL version columns);
    ``how="inner"`` drops them. Probes with a NULL key never match.
    ``probe_id`` must be unique among probes; both time columns share a type.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    probe_cols = probe.columns
    ver_struct = F.struct(*[F.col(c) for c in version_cols])
    p = probe.select(
        F.col(key).alias("_k"), F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"),
        F.col(probe_id).cast("bigint").alias("_tb"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
        F.lit(None).cast(versions.select(ver_struct.alias("v")).schema["v"].dataType).alias("_ver"))
    v = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(version_time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(version_tiebreak).cast("bigint").alias("_tb"),
        F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"), ver_struct.alias("_ver"))
    scanned = ordered_scan(p.unionByName(v), keys=["_k"], order=["_t", "_kind", "_tb"],
                           aggs=[Running("_cur", "last", F.col("_ver"))],
                           rows_per_chunk=rows_per_chunk)
    out = scanned.where(F.col("_kind") == 1).withColumn(
        "_cur", F.when(F.col("_k").isNotNull(), F.col("_cur")))
    if how == "inner":
        out = out.where(F.col("_cur").isNotNull())
    return out.select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
                      *[F.col(f"_cur.{c}").alias(c) for c in version_cols if c not in probe_cols])


def latest_versions(versions: DataFrame, *, key: str, order: list[str]) -> DataFrame:
    """One row per key: the version that is last in ``order`` (partial aggregate)."""
    others = [c for c in versions.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return versions.groupBy(key).agg(best.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in others])
