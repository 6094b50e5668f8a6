"""Topic records as DataFrames.

A topic record has an offset, a partition, a broker timestamp and a text
payload. Two transports give the same columns:

* a Kafka topic, through Spark's ``kafka`` source (needs the connector on
  the classpath): ``subscribe``, ``startingOffsets`` and every client
  property passed through as ``kafka.<name>``;
* a topic-shaped folder of Parquet files holding the same columns, which
  is what tests and offline replays use.

Columns: ``<offset> bigint, topic_partition int, <time> timestamp, payload string``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST, LATEST = "earliest", "latest"


@dataclass(frozen=True)
class TopicSpec:
    """Where a topic lives and how to consume it."""

    topic: str
    bootstrap_servers: str = ""
    start: str = EARLIEST
    client_properties: dict = field(default_factory=dict)
    offset_col: str = "msg_id"
    time_col: str = "kafka_ts"

    def kafka_options(self) -> dict:
        """Options for ``format("kafka")``; client properties keep their names."""
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}")
        opts = {"subscribe": self.topic, "startingOffsets": self.start,
                "kafka.bootstrap.servers": self.bootstrap_servers}
        for key, value in self.client_properties.items():
            opts[f"kafka.{key}"] = str(value)
        return opts


def read_kafka_topic(spark: SparkSession, spec: TopicSpec, stream: bool = True) -> DataFrame:
    """Read a Kafka topic as records (offset, partition, timestamp, payload)."""
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**spec.kafka_options()).load()
    return raw.select(F.col("offset").alias(spec.offset_col),
                      F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias(spec.time_col),
                      F.col("value").cast("string").alias("payload"))


def read_topic_folder(spark: SparkSession, path: str, spec: TopicSpec,
                      stream: bool = False, schema=None) -> DataFrame:
    """Read a topic-shaped Parquet folder.

    ``earliest`` returns every record. ``latest`` returns only records with an
    offset above the highest one present when the read starts (so a batch
    read of a finished folder is empty). For streams, ``max.poll.records``
    is honoured as a per-trigger file cap when given.
    """
    if stream:
        reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
        cap = spec.client_properties.get("maxFilesPerTrigger")
        if cap:
            reader = reader.option("maxFilesPerTrigger", int(cap))
        df = reader.parquet(path)
    else:
        df = spark.read.parquet(path)
    if spec.start == LATEST:
        top = spark.read.parquet(path).agg(F.max(spec.offset_col)).first()[0]
        if top is not None:
            df = df.where(F.col(spec.offset_col) > F.lit(top))
    return df.select(spec.offset_col, "topic_partition", spec.time_col, "payload")


def write_topic_folder(df: DataFrame, path: str, value_col: str = "value",
                       key_col: str | None = None, mode: str = "append") -> None:
    """Write messages (``key``, ``value`` text) to a topic-shaped folder."""
    cols = ([F.col(key_col).cast("string").alias("key")] if key_col else []) + \
        [F.col(value_col).alias("value")]
    df.select(*cols).write.mode(mode).parquet(path)


def kafka_sink_options(topic: str, bootstrap_servers: str, producer_properties: dict) -> dict:
    """Options for writing ``key``/``value`` rows with ``format("kafka")``."""
    opts = {"topic": topic, "kafka.bootstrap.servers": bootstrap_servers}
    for key, value in producer_properties.items():
        opts[f"kafka.{key}"] = str(value)
    return opts


def to_json_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """One JSON object per row as ``value`` (NULL fields written as null)."""
    cols = [c for c in df.columns]
    out = [F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value")]
    if key_col:
        out.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*out)


def read_json_topic(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from the JSON messages in a topic-shaped folder."""
    messages = spark.read.schema("value string").parquet(path)
    return messages.select(F.from_json("value", schema).alias("message")).select("message.*")
