"""Exact per-row watermarks inside micro-batches.

Spark's streaming watermark moves only between micro-batches. When a job
needs each row's own watermark (the largest event time among earlier rows,
minus a delay), every micro-batch computes it with the ordered scan over
the batch and the maximum carried from earlier batches. The carried maximum
is stored per batch id in a small folder, so a replayed batch reads the
same value it read the first time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.scan import Running, ordered_scan


class CarriedMaximum:
    """Largest event value seen by earlier micro-batches, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def before(self, batch_id: int):
        if batch_id == 0:
            return None
        return self.spark.read.parquet(self.path).where(F.col("batch_id") < batch_id) \
            .agg(F.max("max_value")).first()[0]

    def record(self, batch_id: int, value) -> None:
        self.spark.createDataFrame([(value,)], "max_value long") \
            .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def tag_watermark(batch: DataFrame, *, order: str, event: Column, prior, delay: int,
                  name: str = "watermark"):
    """Add ``name`` = max(prior, event of earlier rows in ``order``) - delay.
    Returns (tagged batch, new maximum including this batch)."""
    stats = batch.agg(F.count(F.lit(1)), F.min(order), F.max(order), F.max(event)).first()
    tagged = ordered_scan(batch.withColumn("_ev", event), order=[order],
                          bounds=(stats[0], stats[1], stats[2]),
                          aggs=[Running("_mx", "max", F.col("_ev"), inclusive=False)])
    wm = F.greatest(F.col("_mx"), F.lit(prior).cast("bigint")) - F.lit(delay)
    top = max(v for v in (prior, stats[3]) if v is not None) if (prior is not None or stats[3] is not None) else None
    return tagged.withColumn(name, wm).drop("_mx", "_ev"), top
