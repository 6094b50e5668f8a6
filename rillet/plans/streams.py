"""Jobs that run as Structured Streaming queries over replayed topics.

Each job replays its topic table in arrival order (see
:mod:`rillet.streaming.replay`), runs the stream to the end of the
available input with a checkpoint below ``spark.checkpoint.dir`` and
returns what its sink holds afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.sensor import sensor_readings
from rillet.functions.timefns import window_start_seconds
from rillet.operators.asof import asof_join
from rillet.operators.join_changelog import left_join_changelog
from rillet.operators.lateness import LATE, REFIRE, lateness_class
from rillet.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, axis_bounds, ordered_scan
from rillet.plans.members import MEMBER_COLUMNS, member_dimension_current
from rillet.plans.sensors import (ALLOWED_LATENESS_SECONDS, JUMP_THRESHOLD, SENSOR_WINDOW_REFIRE_SQL,
                                  WATERMARK_DELAY_SECONDS, WINDOW_SECONDS, sensor_window_refire)
from rillet.plans.text import tokens
from rillet.session import scratch_path, ship_package
from rillet.sinks.fanout import write_many
from rillet.sinks.folded import FoldedTable, newest_by_key, totals_by_key
from rillet.sinks.jdbc import append_jdbc, execute_sql, upsert_jdbc
from rillet.sources.tables import read_table
from rillet.sources.topic import read_json_topic, to_json_messages
from rillet.streaming.lookup import RefreshingDimension, lookup_enricher
from rillet.streaming.replay import Replay, run_replays
from rillet.streaming.watermark import CarriedMaximum, tag_watermark

# Text type of the stand-in database's target tables (staged text is a CLOB).
DERBY_TEXT = "VARCHAR(32672)"


# ---------------------------------------------------------------- sensors

def sensor_alert_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts by a stream that is stopped and resumed while the topic
    grows; the output equals one uninterrupted run.

    Each micro-batch compares readings with the ones before them in ranges of
    their order, so a busy sensor is spread over many tasks. A sensor's first
    reading meets the last one of the earlier batches, which a folded table keeps.
    """
    replay = Replay(read_table(spark, data_dir, "sensor_lines"), "rec_id", "sensor-replay")
    out = scratch_path(spark, "alerts-out")
    latest = FoldedTable(spark, scratch_path(spark, "latest-readings"), "id string, rec_id long, temperature double",
                         newest_by_key(["id"], "rec_id"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        readings = batch.select("rec_id", "id", "temperature").persist()
        earlier = latest.read(batch_id).select("id", F.col("temperature").alias("stored"))
        scanned = ordered_scan(readings, keys=["id"], order=["rec_id"], aggs=[
            Running("before", "last", F.col("temperature"), inclusive=False)])
        previous = F.coalesce("before", "stored")
        scanned.join(earlier, "id", "left").where(F.abs(F.col("temperature") - previous) >= JUMP_THRESHOLD).select(
            "rec_id", "id", previous.alias("previous_temperature"), F.col("temperature").alias("current_temperature")) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        latest.append(newest_by_key(["id"], "rec_id")(readings.select("id", "rec_id", "temperature")), batch_id)
        readings.unpersist()

    run_replays(sensor_readings(replay.stream()).writeStream.foreachBatch(alert), scratch_path(spark, "alerts-ckpt"), replay)
    return spark.read.schema("rec_id long, id string, previous_temperature double, "
                             "current_temperature double").parquet(out).drop("batch_id")


def sensor_keyed_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-sensor running profile kept in keyed stream state; every
    micro-batch's updated profiles are kept per batch and the latest per
    sensor is returned (equal to the batch ``sensor_keyed_profile``)."""
    from rillet.streaming.profile import keyed_profile_stream
    ship_package(spark)
    replay = Replay(read_table(spark, data_dir, "sensor_lines"), "rec_id", "profile-replay")
    profiles = keyed_profile_stream(sensor_readings(replay.stream()))
    out = scratch_path(spark, "profile-out")
    run_replays(profiles.writeStream.outputMode("update").foreachBatch(_versioned_upsert_writer(out, ["id"])),
                scratch_path(spark, "profile-ckpt"), replay)
    latest = latest_by_key(out, spark, ["id"])
    return latest.select("id", "readings", "last_temperature", "max_temperature",
                         F.from_json("last_five", "array<double>").alias("last_five"), "first_rec_id")


def sensor_running_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every reading in arrival order (from 1), numbered by a stream.

    The count so far is stored with each micro-batch, so a stream that stops
    and resumes goes on without gaps, and a repeated batch gives the same numbers.
    """
    replay = Replay(read_table(spark, data_dir, "sensor_lines"), "rec_id", "count-replay")
    counted = CarriedMaximum(spark, scratch_path(spark, "count-totals"))
    out = scratch_path(spark, "count-out")

    def number(batch: DataFrame, batch_id: int) -> None:
        before = counted.before(batch_id) or 0
        path = f"{out}/batch_id={batch_id}"
        offsets = batch.select("rec_id").persist()  # the scan reads them three times
        ordered_scan(offsets, order=["rec_id"], aggs=[Running("running_count", "count")]) \
            .select("rec_id", (F.col("running_count") + before).alias("running_count")) \
            .write.mode("overwrite").parquet(path)
        offsets.unpersist()
        counted.record(batch_id, before + spark.read.parquet(path).count())

    run_replays(sensor_readings(replay.stream()).writeStream.foreachBatch(number),
                scratch_path(spark, "count-ckpt"), replay)
    return spark.read.schema("rec_id long, running_count long").parquet(out).drop("batch_id")


WINDOW_SCHEMA = "id string, _ws long, _we long, readings long, best struct<temperature: double, rec_id: long>"


def late_data_stream(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Sensor readings through one stream with three outputs, by micro-batch.

    Each reading gets its exact watermark (2 s delay, carried across batches).
    Readings beyond 60 s lateness go to ``late``. Kept ones go on to their
    15 s window: ``windows`` holds each batch's share of the minimum, and
    ``fired`` the updated minimum for every straggler, from its batch and the
    windows still open before. A repeated batch replaces its own rows.
    Returns the folder of each output.
    """
    replay = Replay(read_table(spark, data_dir, "sensor_lines"), "rec_id", "late-replay")
    carried = CarriedMaximum(spark, scratch_path(spark, "late-marks"))
    kept_out, straggled_out = scratch_path(spark, "kept-readings"), scratch_path(spark, "straggled-windows")
    out = {name: scratch_path(spark, f"sensor-{name}") for name in ("late", "windows", "fired")}
    window = ["id", "_ws", "_we"]
    closed_before = [None]  # windows that end here or earlier take no more readings

    def closed_by(latest: int) -> int:
        return latest - WATERMARK_DELAY_SECONDS - ALLOWED_LATENESS_SECONDS

    def open_minima(shares: DataFrame) -> DataFrame:
        still_open = shares if closed_before[0] is None else shares.where(F.col("_we") > closed_before[0])
        return still_open.groupBy(*window).agg(F.sum("readings").alias("readings"), F.min("best").alias("best"))

    open_windows = FoldedTable(spark, scratch_path(spark, "open-windows"), WINDOW_SCHEMA, open_minima)

    def window_minima(batch_id: int, prior: int | None, top: int | None) -> None:
        kept = spark.read.parquet(f"{kept_out}/batch_id={batch_id}").withColumn("best", F.struct("temperature", "rec_id"))
        shares = kept.groupBy(*window).agg(F.count("*").alias("readings"), F.min("best").alias("best"))
        shares.write.mode("overwrite").parquet(f"{out['windows']}/batch_id={batch_id}")
        if prior is not None:
            closed_before[0] = closed_by(prior)
        written = spark.read.schema(WINDOW_SCHEMA).parquet(f"{out['windows']}/batch_id={batch_id}")
        open_windows.append(written if top is None else written.where(F.col("_we") > closed_by(top)), batch_id)
        # few windows have stragglers; stored, their size is known, so Spark can tell whether to broadcast them
        kept.where(F.col("lateness") == REFIRE).select("id", "_ws").distinct() \
            .write.mode("overwrite").parquet(f"{straggled_out}/batch_id={batch_id}")
        straggled = spark.read.schema("id string, _ws long").parquet(f"{straggled_out}/batch_id={batch_id}")
        refired = kept.join(straggled, ["id", "_ws"], "left_semi").persist()  # the scan reads them three times
        running = ordered_scan(refired, keys=["id", "_ws"], order=["rec_id"],
                               aggs=[Running("lowest", "min", F.col("best")), Running("so_far", "count")])
        fired = running.where(F.col("lateness") == REFIRE).select(
            *window, F.col("rec_id").alias("trigger_rec_id"), F.col("so_far").alias("readings"), F.col("lowest").alias("best"))
        if prior is not None:
            before = open_windows.read(batch_id).select(*window, F.col("readings").alias("more"), F.col("best").alias("earlier"))
            fired = fired.join(before, window, "left").select(
                *window, "trigger_rec_id", (F.col("readings") + F.coalesce("more", F.lit(0))).alias("readings"),
                F.least("best", "earlier").alias("best"))
        fired.write.mode("overwrite").parquet(f"{out['fired']}/batch_id={batch_id}")
        refired.unpersist()

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            prior = carried.before(batch_id)
            tagged, top = tag_watermark(batch, order="rec_id", event=F.col("ts_seconds"), prior=prior,
                                        delay=WATERMARK_DELAY_SECONDS)
            start = window_start_seconds(F.col("ts_seconds"), WINDOW_SECONDS)
            tagged = tagged.withColumn("_ws", start).withColumn("_we", start + WINDOW_SECONDS).withColumn(
                "lateness", lateness_class(F.col("watermark"), F.col("_we"), F.lit(ALLOWED_LATENESS_SECONDS)))
            write_many(tagged, [
                lambda df: df.where(F.col("lateness") != LATE).select(*window, "rec_id", "temperature", "lateness")
                .write.mode("overwrite").parquet(f"{kept_out}/batch_id={batch_id}"),
                lambda df: df.where(F.col("lateness") == LATE).select(
                    "rec_id", "id", "ts_seconds", "temperature",
                    F.timestamp_seconds("_ws").alias("window_start"), F.col("watermark").cast("bigint"))
                .write.mode("overwrite").parquet(f"{out['late']}/batch_id={batch_id}")])
        finally:
            batch.unpersist()
        window_minima(batch_id, prior, top)
        carried.record(batch_id, top)

    run_replays(sensor_readings(replay.stream()).writeStream.foreachBatch(split),
                scratch_path(spark, "late-ckpt"), replay)
    return out


def sensor_late_side_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late readings that a stream routes to a second output, while kept ones
    go on to their windows (see :func:`late_data_stream`)."""
    return spark.read.parquet(late_data_stream(spark, data_dir)["late"]).drop("batch_id")


def sensor_stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window minima by the stream beside those of the batch job, and whether they agree.

    One row per sensor and window that either of them has.
    """
    shares = spark.read.schema(WINDOW_SCHEMA).parquet(late_data_stream(spark, data_dir)["windows"])
    streamed = shares.groupBy("id", "_ws", "_we").agg(F.sum("readings").alias("readings"), F.min("best").alias("best")) \
        .select("id", F.timestamp_seconds("_ws").alias("window_start"), F.timestamp_seconds("_we").alias("window_end"),
                "readings", F.col("best.rec_id").alias("min_rec_id"), F.col("best.temperature").alias("temperature"))
    compared = ["readings", "min_rec_id", "temperature"]
    batch = sensor_window_refire(spark, data_dir).select(
        "id", "window_start", "window_end", *[F.col(c).alias(f"batch_{c}") for c in compared])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"batch_{c}")) for c in compared])
    return streamed.join(batch, ["id", "window_start", "window_end"], "full").withColumn("equal", same)


SENSOR_STREAM_BATCH_PARITY_SQL = f"""
SELECT id, window_start, window_end, readings, min_rec_id, temperature, readings AS batch_readings,
       min_rec_id AS batch_min_rec_id, temperature AS batch_temperature, true AS equal
FROM ({SENSOR_WINDOW_REFIRE_SQL})
"""


# ---------------------------------------------------------------- actions

REREAD_SECONDS = 600
ENRICHED_ACTION_SCHEMA = ("action_id long, gender string, stringtime string, user_id long, age int, version_id long, "
                          "read_ts timestamp")


def action_enrich_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions enriched by a stream from a member dimension that is re-read
    every 10 minutes, and written to an output topic as JSON.

    An action's time stands for the clock. Each micro-batch reads the member
    history anew and gives every action the version that its member had at the
    last full 10 minutes. Members with id and age above 1 stay. Returns what
    the topic holds.
    """
    actions = read_table(spark, data_dir, "user_actions").select(
        "action_id", "gender", "stringtime", "user_id", "action_ts")
    replay = Replay(actions, "action_id", "enrich-replay")
    topic = scratch_path(spark, "enriched-topic")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        reread = F.timestamp_seconds(window_start_seconds(F.unix_seconds("action_ts"), REREAD_SECONDS))
        asked = batch.where("user_id > 1").withColumn("read_ts", reread).drop("action_ts")
        found = asof_join(asked, read_table(spark, data_dir, "member_versions"), key="user_id", probe_time="read_ts",
                          probe_id="action_id", version_time="valid_from", version_tiebreak="version_id",
                          version_cols=["age", "version_id"], how="inner")
        rows = found.where("age > 1").select("action_id", "gender", "stringtime", "user_id", "age", "version_id", "read_ts")
        to_json_messages(rows).write.mode("overwrite").parquet(f"{topic}/batch_id={batch_id}")

    run_replays(replay.stream().writeStream.foreachBatch(enrich), scratch_path(spark, "enrich-ckpt"), replay)
    return read_json_topic(spark, topic, ENRICHED_ACTION_SCHEMA)


def action_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions as they come, with their member's current age, for members with id and age above 1.

    The stream looks members up in a dimension that it loads anew after 10 minutes
    at the latest.
    """
    actions = read_table(spark, data_dir, "user_actions").select("action_id", "gender", "stringtime", "user_id")
    replay = Replay(actions, "action_id", "lookup-replay")
    members = RefreshingDimension(lambda: member_dimension_current(spark, data_dir).select("user_id", "age"), REREAD_SECONDS)
    out = scratch_path(spark, "looked-up")

    def store(rows: DataFrame, batch_id: int) -> None:
        rows.select("action_id", "gender", "stringtime", "user_id", "age").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    enrich = lookup_enricher(members, "user_id", "inner", (F.col("user_id") > 1) & (F.col("age") > 1), store)
    run_replays(replay.stream().writeStream.foreachBatch(enrich), scratch_path(spark, "lookup-ckpt"), replay)
    members.release()
    return spark.read.schema("action_id long, gender string, stringtime string, user_id long, age int").parquet(out).drop("batch_id")


ACTION_ENRICH_TOPIC_STREAM_SQL = """
WITH a AS (SELECT *, to_timestamp(floor(epoch_us(action_ts) / 600000000) * 600) AS read_ts FROM user_actions),
m AS (SELECT action_id, arg_max_null(v.age, (v.valid_from, v.version_id)) AS age,
             arg_max_null(v.version_id, (v.valid_from, v.version_id)) AS version_id
      FROM a JOIN member_versions v ON a.user_id = v.user_id AND v.valid_from <= a.read_ts GROUP BY action_id)
SELECT action_id, gender, stringtime, user_id, age, version_id, read_ts
FROM a JOIN m USING (action_id) WHERE user_id > 1 AND age > 1
"""


# ---------------------------------------------------------------- members

MEMBER_TARGET_DDL = ("(ID BIGINT NOT NULL PRIMARY KEY, NAME VARCHAR(32672), AGE BIGINT, "
                     "RATE REAL, CHANGE_ID BIGINT)")


def member_upsert(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Member changes streamed into a table keyed by id: each micro-batch keeps
    the highest change per id and MERGEs it, replacing whole rows only when
    the stored change is older (so replays change nothing). The stream is
    stopped and resumed from its checkpoint while changes arrive."""
    from rillet.plans.connectors import standin_database
    url = url or standin_database(spark, "member-upsert")
    execute_sql(spark, url, f"CREATE TABLE APP.MEMBERS {MEMBER_TARGET_DDL}")
    changes = read_table(spark, data_dir, "member_updates").select(
        "change_id", "id", *MEMBER_COLUMNS)
    replay = Replay(changes, "change_id", "member-replay")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_jdbc(spark, batch.select("id", *MEMBER_COLUMNS, "change_id"), url,
                    "APP.MEMBERS", "APP.MEMBERS_STAGE", keys=["id"], seq="change_id",
                    string_type=DERBY_TEXT)

    run_replays(replay.stream().writeStream.foreachBatch(upsert), scratch_path(spark, "member-upsert-ckpt"), replay)
    t = spark.read.jdbc(url, "APP.MEMBERS")
    return t.select(F.col("ID").alias("id"), F.col("NAME").alias("name"), F.col("AGE").alias("age"),
                    F.col("RATE").cast("float").alias("rate"), F.col("CHANGE_ID").alias("change_id"))


def member_jdbc_append(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Member changes appended to a database table as they arrive (at least
    once: a batch replayed after a failure may be inserted again)."""
    from rillet.plans.connectors import standin_database
    url = url or standin_database(spark, "member-append")
    cols = ["change_id", "id", "name", "age", "rate", "op_ts"]
    changes = read_table(spark, data_dir, "member_updates").select(*cols)
    replay = Replay(changes, "change_id", "append-replay")

    def append(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, url, "APP.MEMBER_CHANGES")

    run_replays(replay.stream().writeStream.foreachBatch(append), scratch_path(spark, "member-append-ckpt"), replay)
    t = spark.read.jdbc(url, "APP.MEMBER_CHANGES")
    return t.select(*[F.col(c.upper()).alias(c) for c in cols]).withColumn(
        "rate", F.col("rate").cast("float"))


MEMBER_JDBC_APPEND_SQL = "SELECT change_id, id, name, age, rate, op_ts FROM member_updates"


def _newest(rows: DataFrame, keys: list[str], seq: str, value: str) -> DataFrame:
    """Per key the value of the row with the highest ``seq``, NULL values included."""
    best = F.max_by(F.struct(value, seq), seq)
    return rows.groupBy(*keys).agg(best.alias("_b")).select(*keys, f"_b.{value}", f"_b.{seq}")


def member_age_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members have each age, kept current from a stream of changes.

    Each micro-batch compares its newest change per member with the age stored
    for that member. A new age gives a changelog: the old age loses the member
    (-1), the new one gains it (+1). The changelog's sums and the members' current
    ages are tables that are folded now and then, so no batch reads all history,
    and a repeated batch replaces its own rows.
    Late and repeated changes don't count, as only a higher change_id does.
    """
    changes = read_table(spark, data_dir, "member_updates").select("change_id", "id", "age")
    replay = Replay(changes, "change_id", "age-replay")
    members = FoldedTable(spark, scratch_path(spark, "member-ages"), "id long, age long, change_id long",
                          newest_by_key(["id"], "change_id"))
    log = FoldedTable(spark, scratch_path(spark, "age-changelog"), "age long, n long", totals_by_key(["age"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = _newest(batch, ["id"], "change_id", "age").persist()
        try:
            known = members.read(batch_id).join(newest.select("id"), "id", "left_semi").select(
                "id", F.col("age").alias("old_age"), F.col("change_id").alias("old_change"))
            moved = newest.join(known, "id", "left").where(
                F.col("old_change").isNull() | (F.col("change_id") > F.col("old_change"))).persist()
            members.append(moved.select("id", F.col("age").cast("long"), F.col("change_id").cast("long")), batch_id)
            changed = moved.where(F.col("old_change").isNull() | ~F.col("age").eqNullSafe(F.col("old_age")))
            lost = changed.where("old_change is not null").select(F.col("old_age").alias("age"), F.lit(-1).cast("long").alias("n"))
            gained = changed.select(F.col("age").cast("long").alias("age"), F.lit(1).cast("long").alias("n"))
            log.append(lost.unionByName(gained), batch_id)
            moved.unpersist()
        finally:
            newest.unpersist()

    run_replays(replay.stream().writeStream.foreachBatch(apply), scratch_path(spark, "age-ckpt"), replay)
    return log.read().select("age", F.col("n").alias("members")).where("members > 0")


MEMBER_AGE_COUNTS_SQL = """
SELECT age, count(*) AS members
FROM (SELECT id, arg_max_null(age, change_id) AS age FROM member_updates GROUP BY id) GROUP BY age
"""


# ---------------------------------------------------------------- orders

def _versioned_upsert_writer(path: str, keys: list[str]):
    """foreachBatch writer keeping every batch's updated rows under
    ``batch_id=<n>``; rewriting a batch replaces only its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_by_key(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """The current table of a versioned upsert folder: per key the row from the latest batch."""
    df = spark.read.parquet(path)
    others = [c for c in df.columns if c not in keys + ["batch_id"]]
    best = F.max_by(F.struct(*others), "batch_id")
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[f"_b.{c}" for c in others])


def user_totals_idle_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer running totals as a stream whose keyed state expires after
    12 idle hours (orders replayed in order-time order)."""
    from rillet.plans.orders import IDLE_HOURS
    from rillet.streaming.idle import OUTPUT_SCHEMA, idle_expiry_stream
    orders = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "user_id", "order_ts", "amount").withColumn("arrival", F.unix_micros("order_ts"))
    replay = Replay(orders, "arrival", "idle-replay")
    out = scratch_path(spark, "idle-out")
    run_replays(idle_expiry_stream(replay.stream(), out, IDLE_HOURS, 1), scratch_path(spark, "idle-ckpt"), replay)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out).drop("batch_id")


def daily_amount_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwindowed per-day order count and amount as a streaming aggregate in
    update mode; every micro-batch's updated totals are upserted by day, and
    the final table is returned."""
    replay = Replay(read_table(spark, data_dir, "shop_orders"), "order_id", "orders-replay")
    totals = replay.stream().groupBy("day_time").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"))
    out = scratch_path(spark, "daily-totals")
    run_replays(totals.writeStream.outputMode("update").foreachBatch(
        _versioned_upsert_writer(out, ["day_time"])), scratch_path(spark, "daily-totals-ckpt"), replay)
    return latest_by_key(out, spark, ["day_time"]).select("day_time", "orders", "total_amount")


DAILY_AMOUNT_RUNNING_TOTALS_SQL = """
SELECT day_time, count(*) AS orders, sum(amount) AS total_amount FROM shop_orders GROUP BY day_time
"""


def net_amount_by_day_upsert(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Daily net amount kept current in a table keyed by day while orders and
    coupons stream in.

    Spark's stream-stream inner join (state kept per order id) emits every
    order-coupon pair once, when its second side arrives. Each micro-batch
    turns its new pairs into per-day deltas (sum and count of non-NULL
    contributions; new orders add their day with a zero delta), adds them to a
    folded table (a replayed batch overwrites its own deltas), and upserts the
    totals of the touched days.
    """
    from rillet.plans.connectors import standin_database
    url = url or standin_database(spark, "net-upsert")
    execute_sql(spark, url, "CREATE TABLE APP.NET_BY_DAY (DAY_TIME VARCHAR(64), TOTAL_GMV BIGINT, "
                            "BATCH_ID BIGINT)")
    orders = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "day_time", "amount", F.unix_micros("order_ts").alias("arrival"))
    coupons = read_table(spark, data_dir, "order_coupons").select(
        "order_id", "coupon_amount", F.unix_micros("issued_ts").alias("arrival"))
    replays = Replay(orders, "arrival", "net-orders"), Replay(coupons, "arrival", "net-coupons")
    o_stream, c_stream = (replay.stream().drop("arrival") for replay in replays)
    contrib = F.col("amount") - F.col("coupon_amount")
    pairs = o_stream.join(c_stream, "order_id", "inner").select(
        "day_time", contrib.alias("delta"), F.when(contrib.isNotNull(), 1).otherwise(0).alias("n"))
    days = o_stream.select("day_time", F.lit(None).cast("bigint").alias("delta"), F.lit(0).alias("n"))
    deltas = FoldedTable(spark, scratch_path(spark, "net-deltas"), "day_time string, delta long, n long",
                         totals_by_key(["day_time"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("day_time").agg(F.sum("delta").alias("delta"), F.sum("n").alias("n")).persist()
        deltas.append(part, batch_id)
        days = deltas.read(batch_id + 1).withColumnRenamed("day_time", "day")
        totals = part.select("day_time").join(days, F.col("day_time").eqNullSafe(F.col("day"))).select(
            "day_time", F.when(F.col("n") > 0, F.col("delta")).alias("total_gmv"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        upsert_jdbc(spark, totals, url, "APP.NET_BY_DAY", "APP.NET_BY_DAY_STAGE",
                    keys=["day_time"], seq="batch_id", string_type=DERBY_TEXT)
        part.unpersist()

    run_replays(pairs.unionByName(days).writeStream.foreachBatch(apply),
                scratch_path(spark, "net-upsert-ckpt"), *replays)
    t = spark.read.jdbc(url, "APP.NET_BY_DAY")
    return t.select(F.col("DAY_TIME").alias("day_time"), F.col("TOTAL_GMV").alias("total_gmv"))


def order_coupon_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the streaming order-coupon left join in arrival order
    (order time, coupon issue time): padded orders, their retraction when the
    first coupon arrives, and joined rows."""
    o = read_table(spark, data_dir, "shop_orders")
    c = read_table(spark, data_dir, "order_coupons")
    return left_join_changelog(o, c, key="order_id", left_time="order_ts", right_time="issued_ts",
                               left_cols=["order_id", "day_time", "amount"],
                               right_cols=["coupon_id", "coupon_amount"])


def daily_net_amount_changelog_sum(spark: SparkSession, data_dir: str,
                                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Signed running sum of ``amount - coupon_amount`` per day over the
    retracting join changelog; a day's last value equals the batch daily
    net amount. ``total_gmv`` is NULL while no non-NULL contribution is held."""
    log = order_coupon_join_changelog(spark, data_dir)
    # event times are order or coupon times: bound them by both topics' times
    on, olo, ohi = axis_bounds(read_table(spark, data_dir, "shop_orders"), "order_ts")
    cn, clo, chi = axis_bounds(read_table(spark, data_dir, "order_coupons"), "issued_ts")
    lows, highs = [v for v in (olo, clo) if v is not None], [v for v in (ohi, chi) if v is not None]
    bounds = (on + cn, min(lows) if lows else None, max(highs) if highs else None)
    sign = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    delta = sign * (F.col("amount") - F.col("coupon_amount"))
    log = log.withColumn("delta", delta).withColumn(
        "_held", F.when(F.col("delta").isNotNull(), sign).otherwise(F.lit(0)))
    s = ordered_scan(log, keys=["day_time"],
                     order=["event_ts", "event_order", "order_id", "coupon_id", "is_add"],
                     aggs=[Running("_sum", "sum", F.col("delta")),
                           Running("_n", "sum", F.col("_held").cast("bigint"))],
                     rows_per_chunk=rows_per_chunk, bounds=bounds)
    return s.select("event_ts", "day_time", "is_add", "order_id", "coupon_id", "delta",
                    F.when(F.col("_n") > 0, F.col("_sum")).alias("total_gmv"))


def message_department_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the unbounded left join of messages with the departments
    that arrive beside them.

    Both topics are replayed as streams in their common arrival time. Each
    micro-batch stores its messages and records, and writes the changes that
    they cause together with what has arrived before. A
    message without a department is padded; the pad is retracted when the
    first record of its department arrives. The changelog also goes to an
    output topic as JSON.
    """
    from rillet.functions.messages import decode_messages
    messages = read_table(spark, data_dir, "dept_messages").select(
        F.lit("message").alias("kind"), F.unix_micros("kafka_ts").alias("arrival"), "msg_id", "payload",
        *[F.lit(None).cast(t).alias(c) for c, t in DEPARTMENT_RECORD_COLUMNS.items()])
    records = read_table(spark, data_dir, "department_records").select(
        F.lit("record").alias("kind"), F.unix_micros("arrival_ts").alias("arrival"),
        F.lit(None).cast("long").alias("msg_id"), F.lit(None).cast("string").alias("payload"),
        *[F.col(c).cast(t) for c, t in DEPARTMENT_RECORD_COLUMNS.items()])
    replay = Replay(messages.unionByName(records), "arrival", "department-join-replay")
    seen, out, topic = (scratch_path(spark, f"department-join-{x}") for x in ("seen", "out", "topic"))
    decoded = decode_messages(replay.stream().where("kind = 'message'")).select("kind", "arrival", "msg_id", "d_id")
    stream = decoded.unionByName(replay.stream().where("kind = 'record'").drop("payload", "msg_id"),
                                 allowMissingColumns=True)
    seen_schema = stream.schema.simpleString()[7:-1].replace(":", " ") + ", batch_id long"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
        arrived = spark.read.schema(seen_schema).parquet(seen).where(F.col("batch_id") <= batch_id)
        right = arrived.where("kind = 'record'").select(
            F.col("dept_id").cast("int").alias("dept"), "record_id", "deptname", "emp_id",
            F.col("arrival").alias("came"), F.col("batch_id").alias("came_in")).persist()
        # earlier messages matter only to departments that have a new record
        touched = [row.dept for row in right.where(F.col("came_in") == batch_id).select("dept").distinct().limit(MOST_LISTED + 1).collect()]
        messages = arrived.where("kind = 'message'").select("msg_id", "d_id", "arrival", "batch_id")
        earlier = messages.where(F.col("batch_id") < batch_id)
        if len(touched) <= MOST_LISTED:
            earlier = earlier.where(F.col("d_id").isin(touched)) if touched else earlier.limit(0)
        left = messages.where(F.col("batch_id") == batch_id).union(earlier)
        first = right.groupBy("dept").agg(F.min("came").alias("first"), F.min("came_in").alias("first_in"))
        matched = left.join(first, F.col("d_id") == F.col("dept"), "left")
        early = F.col("first").isNull() | (F.col("first") > F.col("arrival"))
        absent = [F.lit(None).cast(t).alias(c) for c, t in DEPARTMENT_RECORD_COLUMNS.items() if c != "dept_id"]
        padded = matched.where(early & (F.col("batch_id") == batch_id)).select(
            "msg_id", F.lit(True).alias("is_add"), "d_id", *absent, F.col("arrival").alias("change"))
        taken_back = matched.where(early & (F.greatest("batch_id", "first_in") == batch_id) & F.col("first").isNotNull()) \
            .select("msg_id", F.lit(False).alias("is_add"), "d_id", *absent, F.col("first").alias("change"))
        pairs = left.join(right, F.col("d_id") == F.col("dept")).where(F.greatest("batch_id", "came_in") == batch_id) \
            .select("msg_id", F.lit(True).alias("is_add"), "d_id", "record_id", "deptname", "emp_id",
                    F.greatest("arrival", "came").alias("change"))
        changes = padded.unionByName(taken_back).unionByName(pairs)
        changes.withColumn("change_ts", F.timestamp_micros("change")).drop("change") \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        right.unpersist()
        written = spark.read.parquet(f"{out}/batch_id={batch_id}")
        to_json_messages(written).write.mode("overwrite").parquet(f"{topic}/batch_id={batch_id}")

    run_replays(stream.writeStream.foreachBatch(apply), scratch_path(spark, "department-join-ckpt"), replay)
    return spark.read.schema("msg_id long, is_add boolean, d_id int, record_id long, deptname string, emp_id long, "
                             "change_ts timestamp").parquet(out).drop("batch_id")


# So many departments are looked for by name in stored messages, more by joining them all.
MOST_LISTED = 1000
DEPARTMENT_RECORD_COLUMNS = {"record_id": "long", "dept_id": "long", "deptname": "string", "emp_id": "long"}

MESSAGE_DEPARTMENT_JOIN_SQL = """
WITH m AS (
  SELECT msg_id, kafka_ts,
         CASE WHEN json_type(payload, '$.d_id') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(payload->>'$.d_id', '[+-]?[0-9]+')
              THEN TRY_CAST(payload->>'$.d_id' AS INTEGER) END AS d_id
  FROM dept_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
f AS (SELECT dept_id, min(arrival_ts) AS first FROM department_records GROUP BY dept_id),
p AS (SELECT * FROM m LEFT JOIN f ON m.d_id = f.dept_id WHERE first IS NULL OR first > kafka_ts)
SELECT msg_id, true AS is_add, d_id, NULL::BIGINT AS record_id, NULL::VARCHAR AS deptname, NULL::BIGINT AS emp_id,
       kafka_ts AS change_ts FROM p
UNION ALL
SELECT msg_id, false, d_id, NULL, NULL, NULL, first FROM p WHERE first IS NOT NULL
UNION ALL
SELECT msg_id, true, d_id, record_id, deptname, emp_id, greatest(kafka_ts, arrival_ts)
FROM m JOIN department_records r ON m.d_id = r.dept_id
"""


# ---------------------------------------------------------------- text

WORD_WATERMARK_SECONDS = 10
WORD_WINDOW_SECONDS = 2


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming word count over 2 s event-time windows with a 10 s watermark
    kept per line: each micro-batch finds every line's watermark (largest
    earlier event time, carried across batches, minus 10 s), drops lines
    whose window has closed, adds its counts and emits the windows that the
    batch closed; the rest are emitted when the input ends."""
    lines = read_table(spark, data_dir, "text_lines").select("line_id", "event_ts", "str")
    replay = Replay(lines, "line_id", "text-replay")
    out = scratch_path(spark, "wc-out")
    emitted_to = [None]  # windows that end here or earlier have been emitted

    def open_counts(counts: DataFrame) -> DataFrame:
        still_open = counts if emitted_to[0] is None else counts.where(F.col("we") > emitted_to[0])
        return still_open.groupBy("ws", "we", "word").agg(F.sum("n").alias("n"))

    partials = FoldedTable(spark, scratch_path(spark, "wc-partials"), "ws long, we long, word string, n long", open_counts)
    carried = CarriedMaximum(spark, scratch_path(spark, "wc-marks"))
    delay_us, size_us = WORD_WATERMARK_SECONDS * 1_000_000, WORD_WINDOW_SECONDS * 1_000_000

    def emit(batch_id: int, lo_wm, hi_wm) -> None:
        emitted_to[0] = lo_wm
        counts = partials.read(batch_id + 1)
        closed = counts.where(F.col("we") <= F.lit(hi_wm)) if hi_wm is not None else counts
        closed.withColumnRenamed("n", "count") \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        prior = carried.before(batch_id)
        batch.persist()
        try:
            b, top = tag_watermark(batch, order="line_id", event=F.unix_micros("event_ts"),
                                   prior=prior, delay=delay_us, name="_wm")
            us = F.unix_micros("event_ts")
            b = b.withColumn("ws", us - F.pmod(us, F.lit(size_us))) \
                .withColumn("we", F.col("ws") + F.lit(size_us))
            kept = b.where(F.col("_wm").isNull() | (F.col("_wm") < F.col("we")))
            emitted_to[0] = None if prior is None else prior - delay_us
            partials.append(tokens(kept).groupBy("ws", "we", F.col("token").alias("word")).agg(
                F.count(F.lit(1)).alias("n")), batch_id)
        finally:
            batch.unpersist()
        carried.record(batch_id, top)
        emit(batch_id, None if prior is None else prior - delay_us,
             None if top is None else top - delay_us)

    run_replays(replay.stream().writeStream.foreachBatch(apply), scratch_path(spark, "wc-ckpt"), replay)
    # end of input: the watermark moves past every window, the rest are emitted
    final_max = spark.read.parquet(carried.path).agg(F.max("max_value"), F.max("batch_id")).first()
    if final_max[1] is not None:
        emit(final_max[1] + 1, final_max[0] - delay_us, None)
    result = spark.read.parquet(out)
    return result.select(F.timestamp_micros("ws").alias("window_start"),
                         F.timestamp_micros("we").alias("window_end"), "word", "count")


WORD_COUNT_STREAM_SQL = """
WITH toks AS (
  SELECT line_id, unnest(arr) AS token
  FROM (SELECT *, CASE WHEN str = '' THEN [''] WHEN rtrim(str, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(str, ' '), ' ') END AS arr
        FROM text_lines WHERE str IS NOT NULL)),
l AS (SELECT line_id, epoch_us(event_ts) AS us,
             max(epoch_us(event_ts)) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 10000000 AS wm
      FROM text_lines),
k AS (SELECT line_id, us - ((us % 2000000) + 2000000) % 2000000 AS ws, wm FROM l)
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 2000000) AS window_end,
       token AS word, count(*) AS count
FROM toks JOIN k USING (line_id) WHERE wm IS NULL OR wm < ws + 2000000 GROUP BY ALL
"""


def order_coupon_join_changelog_stream(spark: SparkSession, data_dir: str,
                                       state_ttl_hours: int | None = None) -> DataFrame:
    """The order-coupon left-join changelog produced by a stream: both topics
    replayed in arrival time, each micro-batch joined with what its orders had before. With
    ``state_ttl_hours`` an order's state is dropped that long after its last
    record in event time (bounded state; coupons later than that no longer
    join)."""
    from rillet.streaming.left_join import changelog_schema, left_join_changelog_stream
    o = read_table(spark, data_dir, "shop_orders").select(
        F.lit("order").alias("kind"), "order_id", F.col("order_ts").alias("ts"), "day_time", "amount",
        F.lit(None).cast("bigint").alias("coupon_id"), F.lit(None).cast("bigint").alias("coupon_amount"))
    c = read_table(spark, data_dir, "order_coupons").select(
        F.lit("coupon").alias("kind"), "order_id", F.col("issued_ts").alias("ts"),
        F.lit(None).cast("string").alias("day_time"), F.lit(None).cast("bigint").alias("amount"),
        "coupon_id", "coupon_amount")
    records = o.unionByName(c).withColumn("arrival", F.unix_micros("ts"))
    replay = Replay(records, "arrival", "join-replay")
    stream, out = replay.stream(), scratch_path(spark, "join-changelog")
    left_cols, right_cols = ["order_id", "day_time", "amount"], ["coupon_id", "coupon_amount"]
    log = left_join_changelog_stream(
        stream.where("kind = 'order'"), stream.where("kind = 'coupon'"), out, key="order_id",
        left_time="ts", right_time="ts", left_cols=left_cols, right_cols=right_cols,
        state_ttl_ms=None if state_ttl_hours is None else state_ttl_hours * 3600 * 1000)
    run_replays(log, scratch_path(spark, "join-ckpt"), replay)
    return spark.read.schema(changelog_schema(stream, stream, left_cols, right_cols)).parquet(out).drop("batch_id")
