"""Replaying tables as streams in arrival order.

A topic's contents stored as a table are delivered to a stream range by range
of the arrival column. Each range is written as many files, the stream runs
until it has taken them all, and only then does the next range follow; the
stream resumes from its checkpoint. Arrival order between micro-batches so
depends on nothing but the ranges, and one micro-batch is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillet.session import scratch_path

ROWS_PER_RANGE = 50_000_000
LEAST_RANGES = 3


def offset_ranges(df: DataFrame, order_col: str, rows_per_range: int = ROWS_PER_RANGE,
                  least: int = LEAST_RANGES) -> list[tuple[int, int]]:
    """Contiguous [low, high] ranges over the offsets, as many as the number of rows asks for."""
    count, low, high = df.agg(F.count("*"), F.min(order_col), F.max(order_col)).first()
    if low is None:
        return []
    width = max(1, -(-(high - low + 1) // max(least, -(-count // rows_per_range))))
    return [(start, min(high, start + width - 1)) for start in range(low, high + 1, width)]


class Replay:
    """A table that a stream receives in ranges of ``order_col``.

    ``closing``, a table of the same columns, comes after all ranges of all
    replays: a row with a far event time moves the watermark past every other.
    """

    def __init__(self, table: DataFrame, order_col: str, label: str, closing: DataFrame | None = None) -> None:
        self.table, self.order_col, self.closing = table, order_col, closing
        self.path = scratch_path(table.sparkSession, label)
        self.ranges = offset_ranges(table, order_col)
        table.where("false").write.parquet(self.path)

    def stream(self) -> DataFrame:
        """The ranges delivered so far and later, as a stream."""
        return replay_stream(self.table.sparkSession, self.path, self.table.schema)

    def deliver(self, number: int) -> None:
        """Append one range to what the stream reads."""
        if number < len(self.ranges):
            self.table.where(F.col(self.order_col).between(*self.ranges[number])) \
                .write.mode("append").parquet(self.path)


def replay_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stream the files under ``path``; a micro-batch takes all that are new."""
    return spark.readStream.schema(schema).parquet(path)


def run_replays(writer: DataStreamWriter, checkpoint: str, *replays: Replay) -> StreamingQuery:
    """Run a stream over its replayed sources: range by range, stopped and resumed in between.

    Returns the last run, whose progress tells the state that is left.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    for number in range(max([1, *(len(replay.ranges) for replay in replays)])):
        for replay in replays:
            replay.deliver(number)
        query = writer.start()
        run_until_drained(query)
    closing = [replay for replay in replays if replay.closing is not None]
    if closing:
        for replay in closing:
            replay.closing.write.mode("append").parquet(replay.path)
        query = writer.start()
        run_until_drained(query)
    return query


def far_row(table: DataFrame, time_col: str) -> DataFrame:
    """One row like those of ``table``, NULL but for a time after all others (that pandas can hold)."""
    values = [F.lit("2250-01-01").cast("timestamp") if c == time_col else F.lit(None).cast(table.schema[c].dataType)
              for c in table.columns]
    return table.sparkSession.range(1).select(*[value.alias(c) for value, c in zip(values, table.columns)])


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
