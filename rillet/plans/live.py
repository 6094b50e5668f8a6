"""Jobs that keep a shop's figures current from several topics at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.messages import with_decoded
from rillet.functions.sensor import sensor_readings
from rillet.operators.scan import Running, ordered_scan
from rillet.session import scratch_path
from rillet.sinks.folded import FoldedTable, newest_by_key
from rillet.sources.tables import read_table
from rillet.streaming.activity import ACTIVITY_SCHEMA, SensorActivity
from rillet.streaming.replay import Replay, far_row, run_replays
from rillet.streaming.state import with_state
from rillet.streaming.temporal_join import temporal_join_stream
from rillet.streaming.windows import closed_windows, with_window_end

DASHBOARD_WINDOW_SECONDS = 10
DASHBOARD_DELAY_SECONDS = 5


def shop_live_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, orders and amount per 10 s of event time; each window is published once, when it is closed.

    A window closes 5 s after its end in the event time of the slower topic.
    Re-delivered orders count once. Closed windows leave the stream's state, and
    what comes later for them is dropped.
    """
    size, delay = DASHBOARD_WINDOW_SECONDS, DASHBOARD_DELAY_SECONDS
    actions = read_table(spark, data_dir, "user_actions").select("action_id", "action_ts")
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "order_ts", "amount")
    replays = (Replay(actions, "action_id", "live-actions", far_row(actions, "action_ts")),
               Replay(orders, "order_id", "live-orders", far_row(orders, "order_ts")))
    a = with_window_end(replays[0].stream(), "action_ts", size, delay).select(
        "window_end", F.lit(1).alias("actions"), F.lit(0).alias("orders"), F.lit(0).cast("long").alias("amount"))
    o = with_window_end(replays[1].stream(), "order_ts", size, delay).dropDuplicates(["order_id", "window_end"]).select(
        "window_end", F.lit(0).alias("actions"), F.lit(1).alias("orders"), F.coalesce("amount", F.lit(0)).alias("amount"))
    windows = closed_windows(a.union(o), [F.sum(c).alias(c) for c in ("actions", "orders", "amount")], size)
    out = scratch_path(spark, "live-windows")
    run_replays(windows.writeStream.outputMode("append").format("parquet").option("path", out),
                scratch_path(spark, "live-windows-ckpt"), *replays)
    return spark.read.schema(windows.schema).parquet(out).select("window_start", "window_end", "actions", "orders", "amount")


def department_head_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per day and department head, by the department record in force when a message was written.

    Messages and records are two streams. A message waits until every record of
    its time has arrived; how late the message itself arrives does not matter.
    """
    messages = read_table(spark, data_dir, "dept_messages").select(
        "msg_id", "payload", "kafka_ts", F.unix_micros("kafka_ts").alias("arrival"))
    records = read_table(spark, data_dir, "department_records").select(
        "record_id", "dept_id", "emp_id", "arrival_ts", F.unix_micros("arrival_ts").alias("arrival"))
    replays = (Replay(messages, "arrival", "workload-messages", far_row(messages, "kafka_ts")),
               Replay(records, "arrival", "workload-records", far_row(records, "arrival_ts")))
    written = with_decoded(replays[0].stream()).select(
        "msg_id", F.col("d_id").cast("long").alias("dept_id"), "kafka_ts", F.timestamp_seconds(F.floor(F.col("event_ms") / 1000)).alias("written"))
    joined = temporal_join_stream(
        written, replays[1].stream(), key="dept_id", probe_time="written", probe_arrival="kafka_ts",
        version_time="arrival_ts", version_arrival="arrival_ts", version_rank="record_id",
        probe_cols=["msg_id", "dept_id", "written"], version_cols=["emp_id"])
    out = scratch_path(spark, "workload")
    run_replays(joined.writeStream.format("parquet").option("path", out), scratch_path(spark, "workload-ckpt"), *replays)
    return spark.read.schema(joined.schema).parquet(out).groupBy(F.to_date("written").alias("day"), "emp_id").agg(
        F.count("*").alias("messages"), F.count_distinct("dept_id").alias("departments"))


DEPARTMENT_HEAD_WORKLOAD_SQL = """
WITH m AS (
  SELECT msg_id,
         CASE WHEN json_type(payload, '$.d_id') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(payload->>'$.d_id', '[+-]?[0-9]+')
              THEN TRY_CAST(payload->>'$.d_id' AS INTEGER) END AS dept_id,
         CASE WHEN json_type(payload, '$.department.d_id') IN ('BIGINT', 'UBIGINT')
                   OR regexp_full_match(payload->>'$.department.d_id', '[+-]?[0-9]+')
              THEN TRY_CAST(payload->>'$.department.d_id' AS BIGINT) END AS ms
  FROM dept_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
t AS (SELECT *, to_timestamp(floor(ms / 1000)) AS written FROM m WHERE ms IS NOT NULL),
f AS (SELECT msg_id, any_value(t.dept_id) AS dept_id, any_value(written) AS written,
             arg_max_null(emp_id, (arrival_ts, record_id)) AS emp_id
      FROM t JOIN department_records r ON t.dept_id = r.dept_id AND r.arrival_ts <= t.written GROUP BY msg_id)
SELECT written::DATE AS day, emp_id, count(*) AS messages, count(DISTINCT dept_id) AS departments FROM f GROUP BY ALL
"""

MEMBER_CHANGE_SCHEMA = "change_id long, id long, name string, age long, rate float, op_ts timestamp"


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every member with the period in which it was valid, from the stream of changes.

    The stream stores changes in a table that is compacted now and then;
    re-delivered changes and repeated batches leave it as it is. A version is valid
    from its time, or that of an older change if that is later, until the member's
    next change.
    """
    changes = read_table(spark, data_dir, "member_updates").select(*(c.split()[0] for c in MEMBER_CHANGE_SCHEMA.split(", ")))
    replay = Replay(changes, "change_id", "history-replay")
    history = FoldedTable(spark, scratch_path(spark, "member-history"), MEMBER_CHANGE_SCHEMA,
                          lambda rows: rows.dropDuplicates(["change_id"]), batches_per_base=2)
    run_replays(replay.stream().writeStream.foreachBatch(history.append), scratch_path(spark, "history-ckpt"), replay)
    return valid_periods(history.read())


def valid_periods(changes: DataFrame) -> DataFrame:
    """Changes (change_id, id, op_ts and others) with valid_from, valid_to and is_current."""
    dated = ordered_scan(changes, keys=["id"], order=["change_id"], aggs=[Running("valid_from", "max", F.col("op_ts"))])
    # the next version, found from the other end of the order
    ahead = ordered_scan(dated.withColumn("_back", -F.col("change_id")), keys=["id"], order=["_back"], aggs=[
        Running("valid_to", "last", F.col("valid_from"), inclusive=False)])
    return ahead.select("change_id", "id", "name", "age", "rate", "valid_from", "valid_to",
                        F.col("valid_to").isNull().alias("is_current"))


MEMBER_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM member_updates),
f AS (SELECT *, max(op_ts) OVER (PARTITION BY id ORDER BY change_id) AS valid_from FROM c)
SELECT change_id, id, name, age, rate, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY change_id) AS valid_to,
       lead(change_id) OVER (PARTITION BY id ORDER BY change_id) IS NULL AS is_current
FROM f
"""


SENSOR_IDLE_HOURS = 48
ACTIVITY_DAYS = 7
LATEST_TEMPERATURES = 5


def sensor_recent_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each sensor has reported since its last pause of more than 48 hours, kept in expiring stream state.

    Its readings, highest and five latest temperatures, and its readings on each of
    the last seven days up to its latest reading, all by arrival.
    """
    readings = sensor_readings(read_table(spark, data_dir, "sensor_lines")).select("rec_id", "id", "arrival_ts", "temperature")
    replay = Replay(readings, "rec_id", "activity-replay")
    activity = with_state(replay.stream().withWatermark("arrival_ts", "1 minute"), ["id"],
                          SensorActivity(SENSOR_IDLE_HOURS, ACTIVITY_DAYS, LATEST_TEMPERATURES),
                          ACTIVITY_SCHEMA, "update", "EventTime")
    table = FoldedTable(spark, scratch_path(spark, "activity"), ACTIVITY_SCHEMA, newest_by_key(["id"], "last_rec_id"))
    run_replays(activity.writeStream.outputMode("update").foreachBatch(table.append), scratch_path(spark, "activity-ckpt"), replay)
    by_day = F.array_sort(F.transform(F.map_entries("readings_by_day"), lambda e: F.concat_ws("=", e["key"], e["value"])))
    return table.read().select("id", "last_rec_id", "readings", "max_temperature", "last_temperatures", by_day.alias("readings_by_day"))


SENSOR_RECENT_ACTIVITY_SQL = f"""
WITH p AS (
  SELECT rec_id, arrival_ts, trim(f[1], ' ') AS id, TRY_CAST(trim(f[3], ' ') AS DOUBLE) AS temperature
  FROM (SELECT *, string_split(line, ',') AS f FROM sensor_lines)
  WHERE len(f) = 3 AND trim(f[1], ' ') <> '' AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
    AND regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')),
g AS (SELECT *, coalesce(arrival_ts - lag(arrival_ts) OVER w > INTERVAL {SENSOR_IDLE_HOURS} HOUR, false) AS pause
      FROM p WINDOW w AS (PARTITION BY id ORDER BY rec_id)),
r AS (SELECT *, sum(pause::INT) OVER (PARTITION BY id ORDER BY rec_id) AS run,
             sum(pause::INT) OVER (PARTITION BY id) AS runs, max(arrival_ts) OVER (PARTITION BY id) AS latest FROM g),
d AS (SELECT id, list(day || '=' || n ORDER BY day) AS readings_by_day
      FROM (SELECT id, strftime(arrival_ts, '%Y-%m-%d') AS day, count(*) AS n FROM r
            WHERE run = runs AND arrival_ts::DATE > latest::DATE - {ACTIVITY_DAYS} GROUP BY ALL) GROUP BY id)
SELECT id, max(rec_id) AS last_rec_id, count(*) AS readings, max(temperature) AS max_temperature,
       list(temperature ORDER BY rec_id)[-{LATEST_TEMPERATURES}:] AS last_temperatures, any_value(readings_by_day) AS readings_by_day
FROM r JOIN d USING (id) WHERE run = runs GROUP BY id
"""

SESSION_GAP_MINUTES = 30
SESSION_COUNTS = ["actions", "orders", "lines", "amount"]
SESSION_SCHEMA = ("user_id long, session_start timestamp, session_end timestamp, "
                  + ", ".join(f"{c} long" for c in SESSION_COUNTS))


def merged_sessions(spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Spans of activity (``SESSION_SCHEMA``) united where no more than the gap lies between them.

    A single activity is a span of no length. Spans of a user are taken in order of
    their start, in ranges of it, so a busy user is spread over many tasks.
    """
    reached = ordered_scan(spans, keys=["user_id"], order=["session_start"], aggs=[
        Running("_reached", "max", F.col("session_end"), inclusive=False)])
    pause = F.col("_reached").isNull() | (F.col("session_start") > F.col("_reached") + F.make_dt_interval(mins=F.lit(gap_minutes)))
    # of spans with equal starts at most one follows a pause; it has to come first
    marked = reached.withColumn("_begins", F.when(pause, F.col("session_start"))).withColumn("_goes_on", F.col("_begins").isNull())
    begun = ordered_scan(marked, keys=["user_id"], order=["session_start", "_goes_on"],
                         aggs=[Running("_session", "max", F.col("_begins"))])
    return begun.groupBy("user_id", F.col("_session").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in SESSION_COUNTS])


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every user over actions, orders and texts: when a visit began and ended and what was done in it.

    Three streams feed a table of sessions. Each micro-batch adds its activities as
    sessions of their own; folding the table extends and unites stored sessions, so
    late activity corrects them and a repeated batch changes nothing. Re-delivered
    orders are dropped by their id.
    """
    none = F.lit(0).cast("long")
    topics = {"user_actions": ("action_ts", ["action_id"]), "shop_orders": ("order_ts", ["order_id", "amount"]),
              "text_lines": ("event_ts", ["line_id"])}
    replays = {name: Replay(read_table(spark, data_dir, name).select("user_id", F.col(time).alias("session_start"), *more),
                            more[0], f"sessions-{name}") for name, (time, more) in topics.items()}
    counted = {name: [F.lit(1).cast("long") if c == kind else none for c in SESSION_COUNTS[:3]]
               for name, kind in zip(topics, SESSION_COUNTS)}
    streams = {name: replay.stream() for name, replay in replays.items()}
    streams["shop_orders"] = streams["shop_orders"].dropDuplicates(["order_id"])
    activities = [streams[name].where("user_id is not null").select(
        "user_id", "session_start", F.col("session_start").alias("session_end"),
        *[value.alias(c) for value, c in zip(
            [*counted[name], F.coalesce("amount", none) if name == "shop_orders" else none], SESSION_COUNTS)]) for name in topics]
    table = FoldedTable(spark, scratch_path(spark, "sessions"), SESSION_SCHEMA, merged_sessions)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.append(merged_sessions(batch), batch_id)

    run_replays(activities[0].union(activities[1]).union(activities[2]).writeStream.foreachBatch(add),
                scratch_path(spark, "sessions-ckpt"), *replays.values())
    return table.read()


USER_SESSIONS_SQL = f"""
WITH a AS (
  SELECT user_id, action_ts AS ts, 1 AS actions, 0 AS orders, 0 AS lines, 0 AS amount FROM user_actions WHERE user_id IS NOT NULL
  UNION ALL
  SELECT user_id, order_ts, 0, 1, 0, coalesce(amount, 0) FROM (SELECT DISTINCT order_id, user_id, order_ts, amount FROM shop_orders)
  WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, event_ts, 0, 0, 1, 0 FROM text_lines WHERE user_id IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL {SESSION_GAP_MINUTES} MINUTE, true) AS begins FROM a),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, sum(actions) AS actions, sum(orders) AS orders,
       sum(lines) AS lines, sum(amount) AS amount
FROM s GROUP BY user_id, session
"""
