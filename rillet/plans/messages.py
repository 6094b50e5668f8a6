"""Jobs over the nested JSON department messages (``dept_messages``) and the
department catalog (``departments``).

Payloads are decoded tolerantly (see :mod:`rillet.functions.messages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rillet.functions.messages import decode_messages, undecodable_messages, with_decoded
from rillet.operators.lateness import with_watermark
from rillet.operators.scan import DEFAULT_ROWS_PER_CHUNK, axis_bounds
from rillet.session import scratch_path
from rillet.sinks.fanout import write_many
from rillet.sources.files import read_json_files
from rillet.sources.tables import read_table
from rillet.sources.topic import EARLIEST, TopicSpec, read_json_topic, read_topic_folder, to_json_messages
from rillet.sources.topic_table import read_topic_table
from rillet.streaming.replay import run_until_drained

WINDOW = "10 seconds"
EVENT_WATERMARK_SECONDS = 5
# Consumer settings of the message topic (records per poll).
CLIENT_PROPERTIES = {"max.poll.records": 5000}

# DuckDB: payloads decoded with the declared fields.
DECODED_SQL = """
decoded AS (
  SELECT msg_id, topic_partition, kafka_ts,
         TRY_CAST(payload->>'$.id' AS INTEGER) AS id,
         TRY_CAST(payload->>'$.d_id' AS INTEGER) AS d_id,
         CASE WHEN json_type(payload, '$.department.d_name') = 'VARCHAR'
              THEN payload->>'$.department.d_name' END AS d_name,
         TRY_CAST(payload->>'$.department.d_id' AS BIGINT) AS event_ms,
         CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN payload->>'$.name' END AS name
  FROM dept_messages
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')
"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dept_messages")


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(_messages(spark, data_dir))


# ---------------------------------------------------------------- sources

def topic_json_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message topic read from its earliest offset, every record once,
    undecodable payloads included (the folder of ``dept_messages`` is the
    topic's stand-in)."""
    spec = TopicSpec(topic="dept_messages", start=EARLIEST, client_properties=CLIENT_PROPERTIES)
    return read_topic_folder(spark, f"{data_dir.rstrip('/')}/dept_messages.parquet", spec)


TOPIC_JSON_SOURCE_SQL = "SELECT msg_id, topic_partition, kafka_ts, payload FROM dept_messages"

# Declared schema of the JSON-lines message files.
MESSAGE_FILE_SCHEMA = StructType([
    StructField("msg_id", LongType()),
    StructField("id", IntegerType()),
    StructField("d_id", IntegerType()),
    StructField("department", StructType([StructField("d_name", StringType()),
                                          StructField("d_id", LongType())])),
    StructField("name", StringType()),
])


def message_json_lines(messages: DataFrame) -> DataFrame:
    """Each decodable payload as a JSON-lines text with ``msg_id`` added."""
    obj = with_decoded(messages).where("decodable")
    head = F.concat(F.lit('{"msg_id":'), F.col("msg_id").cast("string"))
    body = F.when(F.col("payload").rlike(r"^\s*\{\s*\}\s*$"), F.concat(head, F.lit("}"))) \
        .otherwise(F.regexp_replace("payload", F.lit(r"^\s*\{"), F.concat(head, F.lit(","))))
    return obj.select(body.alias("value"))


def file_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages as JSON-lines files, then read them with the
    declared nested schema (digit text accepted, wrong types NULL)."""
    path = scratch_path(spark, "message-json")
    lines = message_json_lines(_messages(spark, data_dir))
    lines.write.text(path)
    df = read_json_files(spark, path, MESSAGE_FILE_SCHEMA)
    return df.select("msg_id", "id", "d_id", F.col("department.d_name").alias("d_name"),
                     F.col("department.d_id").alias("event_ms"), "name")


FILE_JSON_SCAN_SQL = "WITH " + DECODED_SQL + "SELECT msg_id, id, d_id, d_name, event_ms, name FROM decoded"


def json_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message topic tolerantly, keep the declared fields and write
    every message as one JSON object (NULL fields as null) to an output topic
    folder; returns the relayed messages."""
    decoded = decoded_messages(spark, data_dir)
    out = scratch_path(spark, "relay-topic")
    nested = decoded.select(
        "msg_id", "id", "d_id",
        F.struct("d_name", F.col("event_ms").alias("d_id")).alias("department"),
        F.struct("message").alias("messageObject"), "name", "personalMessage")
    to_json_messages(nested, key_col="msg_id").write.parquet(out)
    relayed = read_json_topic(spark, out, "msg_id long, id int, d_id int, department struct<d_name: string, d_id: long>, name string")
    return relayed.select("msg_id", "id", "d_id", F.col("department.d_name").alias("d_name"),
                          F.col("department.d_id").alias("event_ms"), "name")


JSON_TOPIC_RELAY_SQL = FILE_JSON_SCAN_SQL


def message_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are not one complete JSON object, written to a dead-letter
    folder and returned."""
    bad = undecodable_messages(_messages(spark, data_dir)).select(
        "msg_id", "topic_partition", "kafka_ts", "payload")
    path = scratch_path(spark, "dead-letter")
    bad.write.parquet(path)
    return spark.read.parquet(path)


MESSAGE_DECODE_QUARANTINE_SQL = """
SELECT msg_id, topic_partition, kafka_ts, payload FROM dept_messages
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
"""


# ---------------------------------------------------------------- windows

def window_sums(decoded: DataFrame, time_col: str) -> DataFrame:
    """Sum of d_id per d_id and 10 s window of ``time_col``."""
    w = F.window(time_col, WINDOW)
    return (decoded.where(F.col("d_id").isNotNull())
            .groupBy("d_id", w.alias("w"))
            .agg(F.sum(F.col("d_id").cast("bigint")).alias("sum_d_id"))
            .select("d_id", F.col("w.start").alias("start_time"),
                    F.col("w.end").alias("end_time"), "sum_d_id"))


def nested_tumble_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department id and 10 s processing-time window (the broker time
    stands in for the clock): the sum of the department id; the window rows
    go to an output topic folder as JSON."""
    result = window_sums(decoded_messages(spark, data_dir), "kafka_ts")
    out = scratch_path(spark, "window-topic")
    to_json_messages(result).write.parquet(out)
    return read_json_topic(spark, out, "d_id int, start_time timestamp, end_time timestamp, sum_d_id long")


NESTED_TUMBLE_SUM_SQL = "WITH " + DECODED_SQL + """
SELECT d_id, time_bucket(INTERVAL 10 SECOND, kafka_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS start_time,
       time_bucket(INTERVAL 10 SECOND, kafka_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 SECOND AS end_time,
       CAST(sum(d_id) AS BIGINT) AS sum_d_id
FROM decoded WHERE d_id IS NOT NULL GROUP BY ALL
"""


def processing_time_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window sums grouped on the wall clock at processing time, even though
    the messages carry an event time: the replayed topic is read as a stream,
    every micro-batch stamps its rows with its own processing time, and the
    10 s window sums are kept in update mode; returns the final windows."""
    from rillet.plans.streams import _versioned_upsert_writer, latest_by_key
    from rillet.streaming.replay import Replay, run_replays
    replay = Replay(_messages(spark, data_dir), "msg_id", "proc-time-replay")
    stamped = decode_messages(replay.stream()) \
        .withColumn("proc_time", F.current_timestamp())
    out = scratch_path(spark, "proc-time-windows")
    run_replays(window_sums(stamped, "proc_time").writeStream.outputMode("update")
                .foreachBatch(_versioned_upsert_writer(out, ["d_id", "start_time"])),
                scratch_path(spark, "proc-time-ckpt"), replay)
    return latest_by_key(out, spark, ["d_id", "start_time"]).select(
        "d_id", "start_time", "end_time", "sum_d_id")


def multi_sink_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One streaming job reads the replayed message topic once and feeds the
    same window rows to two outputs: each micro-batch's updated windows are
    computed once (persisted) and written to both, under the batch id. Returns
    the first output's final rows (latest version per window); the second
    holds the same rows."""
    from rillet.plans.streams import latest_by_key
    from rillet.streaming.replay import Replay, run_replays
    replay = Replay(_messages(spark, data_dir), "msg_id", "multi-sink-replay")
    windows = window_sums(decode_messages(replay.stream()), "kafka_ts")
    first, second = scratch_path(spark, "sink-a"), scratch_path(spark, "sink-b")

    def both(batch: DataFrame, batch_id: int) -> None:
        write_many(batch, [
            lambda df: df.write.mode("overwrite").parquet(f"{first}/batch_id={batch_id}"),
            lambda df: df.write.mode("overwrite").parquet(f"{second}/batch_id={batch_id}")])

    run_replays(windows.writeStream.outputMode("update").foreachBatch(both),
                scratch_path(spark, "multi-sink-ckpt"), replay)
    return latest_by_key(first, spark, ["d_id", "start_time"]).select(
        "d_id", "start_time", "end_time", "sum_d_id")


MULTI_SINK_WINDOWS_SQL = NESTED_TUMBLE_SUM_SQL


def message_event_time_window(spark: SparkSession, data_dir: str,
                              rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Messages per department per 10 s event-time window. Event time is the
    department timestamp cut to whole seconds; a message whose watermark
    (largest earlier event second minus 5 s, in offset order) has reached its
    window end is dropped."""
    d = decoded_messages(spark, data_dir) \
        .where(F.col("d_id").isNotNull() & F.col("event_ms").isNotNull()) \
        .withColumn("_sec", F.floor(F.col("event_ms") / 1000).cast("bigint"))
    d = d.withColumn("_ws", F.col("_sec") - F.pmod("_sec", F.lit(10)))
    d = with_watermark(d, arrival="msg_id", event=F.col("_sec"),
                       delay=F.lit(EVENT_WATERMARK_SECONDS), rows_per_chunk=rows_per_chunk,
                       bounds=axis_bounds(_messages(spark, data_dir), "msg_id"))
    kept = d.where(F.col("watermark").isNull() | (F.col("watermark") < F.col("_ws") + 10))
    return kept.groupBy("d_id", "_ws").agg(F.count(F.lit(1)).alias("messages")).select(
        "d_id", F.timestamp_seconds("_ws").alias("start_time"),
        F.timestamp_seconds(F.col("_ws") + 10).alias("end_time"), "messages")


MESSAGE_EVENT_TIME_WINDOW_SQL = "WITH " + DECODED_SQL + """,
k AS (SELECT *, floor(event_ms / 1000)::BIGINT AS sec FROM decoded
      WHERE d_id IS NOT NULL AND event_ms IS NOT NULL),
w AS (SELECT *, sec - ((sec % 10) + 10) % 10 AS ws,
             max(sec) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS wm
      FROM k)
SELECT d_id, to_timestamp(ws) AS start_time, to_timestamp(ws + 10) AS end_time, count(*) AS messages
FROM w WHERE wm IS NULL OR wm < ws + 10 GROUP BY ALL
"""


# ---------------------------------------------------------------- enrichment

def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    deps = read_table(spark, data_dir, "departments").select(
        F.col("dept_id"), F.rtrim("deptname").alias("dept_name"), "emp_id")
    return deps


def message_department_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with their department's name (trailing blanks removed)
    and head; messages of unknown departments are kept with NULLs."""
    d = decoded_messages(spark, data_dir)
    deps = _departments(spark, data_dir)
    j = d.join(deps, d["d_id"] == deps["dept_id"], "left")
    return j.select("msg_id", "d_id", "event_ms", "dept_name", "emp_id")


MESSAGE_DEPARTMENT_ENRICH_SQL = "WITH " + DECODED_SQL + """
SELECT msg_id, d_id, event_ms, rtrim(deptname) AS dept_name, emp_id
FROM decoded LEFT JOIN departments ON d_id = dept_id
"""


def department_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct employees per department and UTC event day, with
    the department's name."""
    d = decoded_messages(spark, data_dir) \
        .where(F.col("d_id").isNotNull() & F.col("event_ms").isNotNull()) \
        .withColumn("day", F.to_date(F.timestamp_millis("event_ms")))
    agg = d.groupBy("d_id", "day").agg(F.count(F.lit(1)).alias("messages"),
                                       F.countDistinct("id").alias("employees"))
    deps = _departments(spark, data_dir)
    return agg.join(deps, agg["d_id"] == deps["dept_id"], "left").select(
        "d_id", "day", "dept_name", "messages", "employees")


DEPARTMENT_DAILY_ACTIVITY_SQL = "WITH " + DECODED_SQL + """
SELECT d_id, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, any_value(rtrim(deptname)) AS dept_name,
       count(*) AS messages, count(DISTINCT id) AS employees
FROM decoded LEFT JOIN departments ON d_id = dept_id
WHERE d_id IS NOT NULL AND event_ms IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- archive

ARCHIVE_PARTITIONS = ["topic_partition", "day"]
OFFSETS_PER_FILE = 1_000_000


def message_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message topic archived by arrival day, and what the archive then holds.

    The topic is read by offsets. The job is stopped halfway and goes on at the
    stored offset; Spark's file sink lists each finished micro-batch in the archive's
    log, so that readers see no rows of failed or repeated writes. Records of one
    partition and day are brought together first, so the archive has few small files;
    those of a busy day are spread by stretches of offsets.
    """
    topic = f"{data_dir.rstrip('/')}/dept_messages.parquet"
    records = _messages(spark, data_dir)
    schema = records.select("msg_id", "topic_partition", "kafka_ts", "payload").schema
    archive, checkpoint = scratch_path(spark, "message-archive"), scratch_path(spark, "archive-ckpt")
    halfway = records.agg(F.avg("msg_id").cast("long")).first()[0]
    for until in ({} if halfway is None else {"endingOffset": halfway}), {}:
        stream = read_topic_table(spark, topic, "msg_id", schema, **CLIENT_PROPERTIES, **until)
        dated = stream.withColumn("day", F.to_date("kafka_ts")) \
            .repartition(*ARCHIVE_PARTITIONS, F.floor(F.col("msg_id") / OFFSETS_PER_FILE))
        run_until_drained(dated.writeStream.format("parquet")
                          .partitionBy(*ARCHIVE_PARTITIONS).option("checkpointLocation", checkpoint)
                          .trigger(availableNow=True).start(archive))
    stored = spark.read.schema(stream.schema.add("day", "date")).parquet(archive)
    return stored.groupBy(*ARCHIVE_PARTITIONS).agg(
        F.count("*").alias("records"), F.min("msg_id").alias("first_msg_id"), F.max("msg_id").alias("last_msg_id"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"))


MESSAGE_TOPIC_ARCHIVE_SQL = """
SELECT topic_partition, timezone('UTC', kafka_ts)::DATE AS day, count(*) AS records, min(msg_id) AS first_msg_id,
       max(msg_id) AS last_msg_id, count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       coalesce(sum(strlen(payload)), 0) AS payload_bytes
FROM dept_messages GROUP BY ALL
"""
