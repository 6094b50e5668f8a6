"""Per-buyer running totals whose state expires after an idle gap.

State per buyer: the number of the last run, its last order time and its sum of
non-NULL amounts. An order more than ``idle`` after the buyer's previous one
starts a new run. Each micro-batch finds its runs with ordered scans, so busy
buyers are spread over many tasks, and joins them to the runs stored before. Once the
watermark passes ``last order + idle``, a run's total and last time are dropped and
only its number stays (the buyer's next order starts a new run either way).

Micro-batches must follow each other in order time, as replayed ranges do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillet.plans.orders import idle_expiry_runs
from rillet.session import scratch_path
from rillet.sinks.folded import FoldedTable

OUTPUT_SCHEMA = "order_id long, user_id long, order_ts timestamp, run_no long, running_amount long"
STATE_SCHEMA = "user_id long, run_no long, last_us long, total long"


def idle_expiry_stream(orders: DataFrame, out: str, idle_hours: int, watermark_hours: int) -> DataStreamWriter:
    """Writer of running totals per buyer over a stream of orders; each micro-batch has its own folder below ``out``."""
    idle_us, delay_us = idle_hours * 3_600_000_000, watermark_hours * 3_600_000_000
    watermark = [None]

    def last_runs(shares: DataFrame) -> DataFrame:
        runs = shares.groupBy("user_id", "run_no").agg(F.max("last_us").alias("last_us"), F.sum("total").alias("total"))
        last = runs.groupBy("user_id").agg(F.max_by(F.struct("run_no", "last_us", "total"), "run_no").alias("r")).select("user_id", "r.*")
        if watermark[0] is None:
            return last
        awake = F.col("last_us") + idle_us >= watermark[0]
        return last.select("user_id", "run_no", *[F.when(awake, F.col(c)).alias(c) for c in ("last_us", "total")])

    spark = orders.sparkSession
    states = FoldedTable(spark, scratch_path(spark, "idle-runs"), STATE_SCHEMA, last_runs)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        try:
            first = new.groupBy(F.col("user_id").alias("buyer")).agg(F.unix_micros(F.min("order_ts")).alias("first_us"))
            stored = states.read(batch_id).select(
                F.col("user_id").alias("known"), F.col("run_no").alias("runs"), "last_us", F.col("total").alias("carried"))
            goes_on = F.coalesce(F.col("first_us") - F.col("last_us") <= idle_us, F.lit(False))
            before = first.join(stored, F.col("buyer").eqNullSafe(F.col("known")), "left").select(
                "buyer", (F.coalesce("runs", F.lit(0)) - goes_on.cast("long")).alias("runs"),
                F.when(goes_on, F.col("carried")).alias("carried"))
            runs = idle_expiry_runs(new).join(before, F.col("user_id").eqNullSafe(F.col("buyer")))
            carried = F.when(F.col("run_no") == 1, F.col("carried"))
            total = F.when(carried.isNull(), F.col("running_amount")).otherwise(carried + F.coalesce("running_amount", F.lit(0)))
            path = f"{out}/batch_id={batch_id}"
            runs.select("order_id", "user_id", "order_ts", (F.col("run_no") + F.col("runs")).alias("run_no"),
                        total.alias("running_amount"), "amount").write.mode("overwrite").parquet(path)
            written = spark.read.schema(OUTPUT_SCHEMA + ", amount long").parquet(path)
            states.append(written.groupBy("user_id", "run_no").agg(
                F.max(F.unix_micros("order_ts")).alias("last_us"), F.sum("amount").alias("total")), batch_id)
            reached = new.agg(F.unix_micros(F.max("order_ts"))).first()[0]
            if reached is not None:
                watermark[0] = max(reached - delay_us, watermark[0] or reached - delay_us)
        finally:
            new.unpersist()

    return orders.select("order_id", "user_id", "order_ts", "amount").writeStream.foreachBatch(apply)
