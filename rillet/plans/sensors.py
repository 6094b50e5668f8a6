"""Jobs over the raw sensor topic (``sensor_lines``).

Readings are the valid lines (see :mod:`rillet.functions.sensor`); arrival
order is the topic offset ``rec_id``. Each job has, where its result can be
stated in SQL, a DuckDB query of the same result beside it (``*_SQL``).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.functions.sensor import parse_sensor_lines, sensor_readings
from rillet.functions.timefns import window_start_seconds
from rillet.operators.group_apply import apply_per_group
from rillet.operators.lateness import LATE, REFIRE, lateness_class, with_watermark
from rillet.operators.scan import (DEFAULT_ROWS_PER_CHUNK, Running, axis_bounds, in_ranges, ordered_scan, spread,
                                   tasks_beyond)
from rillet.session import scratch_path, ship_package
from rillet.sources.tables import read_table

log = logging.getLogger(__name__)

WINDOW_SECONDS = 15
WATERMARK_DELAY_SECONDS = 2
ALLOWED_LATENESS_SECONDS = 60
JUMP_THRESHOLD = 10.0
PROFILE_TAIL = 5

# DuckDB: the valid readings of sensor_lines, shared by the queries below.
SENSOR_READINGS_SQL = """
readings AS (
  SELECT rec_id, topic_partition, arrival_ts,
         trim(f[1]) AS id,
         TRY_CAST(trim(f[2]) AS BIGINT) AS ts_seconds,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS temperature
  FROM (SELECT *, string_split(line, ',') AS f FROM sensor_lines)
  WHERE line IS NOT NULL AND len(f) = 3 AND length(trim(f[1])) > 0
    AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+')
    AND abs(TRY_CAST(trim(f[2]) AS BIGINT)) <= 9223372036854
    AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)))
"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_readings(read_table(spark, data_dir, "sensor_lines"))


def _offset_bounds(spark: SparkSession, data_dir: str) -> tuple[int, int, int]:
    """Offset bounds from the raw topic (reads only ``rec_id``, no parsing)."""
    return axis_bounds(read_table(spark, data_dir, "sensor_lines"), "rec_id")


def _window_cols(df: DataFrame, sec_col: str = "ts_seconds", size: int = WINDOW_SECONDS) -> DataFrame:
    start = window_start_seconds(F.col(sec_col), size)
    return df.withColumn("_ws", start).withColumn("_we", start + F.lit(size))


# ---------------------------------------------------------------- parsing

PARSED_LINE_SCHEMA = ("rec_id long, topic_partition int, arrival_ts timestamp, line string, id string, ts_seconds long, "
                      "temperature double")


def split_sensor_lines(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, int]]:
    """Parse the topic once into a folder with the readings (``is_valid=true``) and, apart from them,
    the invalid lines (``is_valid=false``). Returns the folder and the number of lines of each kind."""
    counts = Observation("sensor-lines")
    parsed = parse_sensor_lines(read_table(spark, data_dir, "sensor_lines")).observe(
        counts, F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("invalid"))
    path = scratch_path(spark, "parsed-lines")
    parsed.withColumn("line", F.when(~F.col("is_valid"), F.col("line"))).write.partitionBy("is_valid").parquet(path)
    log.info("sensor lines: %s", counts.get)
    return path, counts.get


def _parsed_lines(spark: SparkSession, path: str, valid: bool) -> DataFrame:
    return spark.read.schema(PARSED_LINE_SCHEMA + ", is_valid boolean").parquet(path).where(F.col("is_valid") == valid)


def sensor_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from raw lines, copies included; invalid lines are counted and quarantined beside them."""
    path, _ = split_sensor_lines(spark, data_dir)
    return _parsed_lines(spark, path, True).select(
        "rec_id", "id", "ts_seconds",
        F.timestamp_seconds("ts_seconds").alias("event_time"), "temperature")


def sensor_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid lines with their offset and raw text, as parsing sets them aside."""
    path, _ = split_sensor_lines(spark, data_dir)
    return _parsed_lines(spark, path, False).select("rec_id", "topic_partition", "arrival_ts", "line")


SENSOR_LINE_QUARANTINE_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT rec_id, topic_partition, arrival_ts, line FROM sensor_lines
WHERE rec_id NOT IN (SELECT rec_id FROM readings)
"""

SENSOR_LINE_PARSE_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT rec_id, id, ts_seconds, to_timestamp(ts_seconds) AS event_time, temperature FROM readings
"""


def sensor_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition and UTC arrival day: lines, valid, invalid, repeats.

    A repeat is a valid line whose parsed reading already arrived at a
    lower offset. Instead of joining each line back to its reading's first
    arrival (a join that a hot reading would skew), each distinct reading's
    first arrival is found with a partial aggregate and counted per
    (partition, day); repeats are valid lines minus first arrivals.
    """
    parsed = parse_sensor_lines(read_table(spark, data_dir, "sensor_lines")) \
        .withColumn("day", F.to_date("arrival_ts"))
    totals = parsed.groupBy("topic_partition", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid"))
    firsts = (parsed.where("is_valid")
              .groupBy("id", "ts_seconds", "temperature")
              .agg(F.min_by(F.struct("topic_partition", "day"), "rec_id").alias("first"))
              .groupBy(F.col("first.topic_partition").alias("topic_partition"),
                       F.col("first.day").alias("day"))
              .agg(F.count(F.lit(1)).alias("firsts")))
    return (totals.join(firsts, ["topic_partition", "day"], "left")
            .select("topic_partition", "day", "lines", "valid",
                    (F.col("lines") - F.col("valid")).alias("invalid"),
                    (F.col("valid") - F.coalesce("firsts", F.lit(0))).alias("repeats")))


SENSOR_LINE_QUALITY_SQL = "WITH " + SENSOR_READINGS_SQL + """,
firsts AS (SELECT id, ts_seconds, temperature, min(rec_id) AS first_rec FROM readings GROUP BY ALL),
marked AS (SELECT r.rec_id, (r.rec_id > f.first_rec) AS rep FROM readings r
           JOIN firsts f USING (id, ts_seconds, temperature))
SELECT s.topic_partition, CAST(timezone('UTC', s.arrival_ts) AS DATE) AS day,
       count(*) AS lines, count(m.rec_id) AS valid, count(*) - count(m.rec_id) AS invalid,
       count(*) FILTER (WHERE m.rep) AS repeats
FROM sensor_lines s LEFT JOIN marked m USING (rec_id)
GROUP BY ALL
"""


def sensor_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct parsed reading with its first arrival and copy count."""
    return (_readings(spark, data_dir)
            .groupBy("id", "ts_seconds", "temperature")
            .agg(F.min("rec_id").alias("first_rec_id"), F.count(F.lit(1)).alias("copies"))
            .select("first_rec_id", "id", "ts_seconds", "temperature", "copies"))


SENSOR_READING_DEDUP_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT min(rec_id) AS first_rec_id, id, ts_seconds, temperature, count(*) AS copies
FROM readings GROUP BY id, ts_seconds, temperature
"""


# ---------------------------------------------------------------- keyed state

def sensor_running_count_global(spark: SparkSession, data_dir: str,
                                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Position of every reading among all readings in arrival order (from 1)."""
    r = _readings(spark, data_dir).select("rec_id")
    return ordered_scan(r, order=["rec_id"], aggs=[Running("running_count", "count")],
                        rows_per_chunk=rows_per_chunk, bounds=_offset_bounds(spark, data_dir))


SENSOR_RUNNING_COUNT_GLOBAL_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT rec_id, row_number() OVER (ORDER BY rec_id) AS running_count FROM readings
"""


def sensor_running_count_keyed(spark: SparkSession, data_dir: str,
                               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Ordinal of every reading within its sensor id, in arrival order."""
    r = _readings(spark, data_dir).select("rec_id", "id")
    return ordered_scan(r, keys=["id"], order=["rec_id"],
                        aggs=[Running("running_count", "count")], rows_per_chunk=rows_per_chunk,
                        bounds=_offset_bounds(spark, data_dir))


SENSOR_RUNNING_COUNT_KEYED_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT rec_id, id, row_number() OVER (PARTITION BY id ORDER BY rec_id) AS running_count FROM readings
"""


def jump_alerts(readings: DataFrame, threshold: float = JUMP_THRESHOLD,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, bounds=None) -> DataFrame:
    """Readings whose temperature moved by at least ``threshold`` from the
    sensor's previous reading (compared in doubles, no rounding)."""
    prev = ordered_scan(readings.select("rec_id", "id", "temperature"), keys=["id"],
                        order=["rec_id"],
                        aggs=[Running("previous_temperature", "last", F.col("temperature"),
                                      inclusive=False)],
                        rows_per_chunk=rows_per_chunk, bounds=bounds)
    return (prev.where(F.abs(F.col("temperature") - F.col("previous_temperature")) >= threshold)
            .select("rec_id", "id", "previous_temperature",
                    F.col("temperature").alias("current_temperature")))


def temperature_jump_alert(spark: SparkSession, data_dir: str,
                           rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Jump alerts (threshold 10.0) over all valid readings."""
    return jump_alerts(_readings(spark, data_dir), rows_per_chunk=rows_per_chunk,
                       bounds=_offset_bounds(spark, data_dir))


TEMPERATURE_JUMP_ALERT_SQL = "WITH " + SENSOR_READINGS_SQL + """,
p AS (SELECT rec_id, id, temperature,
             lag(temperature) OVER (PARTITION BY id ORDER BY rec_id) AS prev FROM readings)
SELECT rec_id, id, prev AS previous_temperature, temperature AS current_temperature
FROM p WHERE abs(temperature - prev) >= 10.0
"""


def sensor_keyed_profile(spark: SparkSession, data_dir: str,
                         rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor: readings, latest and maximum temperature, the last five
    temperatures (oldest first) and the first arrival.

    Counts, maxima and latest values are partial aggregates. The last five
    come from a scan in reverse arrival order that numbers each reading from
    the newest, so the final list per sensor holds at most five values.
    """
    r = _readings(spark, data_dir).select("rec_id", "id", "temperature") \
        .withColumn("_rev", -F.col("rec_id"))
    n, lo, hi = _offset_bounds(spark, data_dir)
    ranked = ordered_scan(r, keys=["id"], order=["_rev"],
                          aggs=[Running("_from_newest", "count")], rows_per_chunk=rows_per_chunk,
                          bounds=(n, None if hi is None else -hi, None if lo is None else -lo))
    tail = F.sort_array(F.collect_list(
        F.when(F.col("_from_newest") <= PROFILE_TAIL, F.struct("rec_id", "temperature"))))
    return ranked.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by("temperature", "rec_id").alias("last_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.transform(tail, lambda s: s["temperature"]).alias("last_five"),
        F.min("rec_id").alias("first_rec_id"))


SENSOR_KEYED_PROFILE_SQL = "WITH " + SENSOR_READINGS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rec_id DESC) AS rn FROM readings)
SELECT id, count(*) AS readings, arg_max(temperature, rec_id) AS last_temperature,
       max(temperature) AS max_temperature,
       list(temperature ORDER BY rec_id) FILTER (WHERE rn <= 5) AS last_five,
       min(rec_id) AS first_rec_id
FROM ranked GROUP BY id
"""


# ---------------------------------------------------------------- windows

def _per_window(readings: DataFrame, rows: int, **values: Column) -> DataFrame:
    """Per sensor and window: ``readings``, the smallest ``_best`` and the sums of ``values``.

    ``rows`` is about how many readings there are. Where they are many, each range of
    arrival (``_range``, whose rows lie in one task) is grouped by itself, and its windows
    are dealt to tasks that grow in number with the rows. So no task sorts more as the
    topic grows, and a window with very many readings is small before it is dealt.
    """
    window = ["id", "_ws", "_we"]
    values = {"readings": F.lit(1).cast("long"), **values}
    merged = [F.sum(name).alias(name) for name in values] + [F.min("_best").alias("_best")]
    grouped = readings.withColumns(values)
    if tasks_beyond(readings.sparkSession, rows):
        grouped = spread(grouped.groupBy(*window, "_range").agg(*merged), rows, *window)
    return grouped.groupBy(*window).agg(*merged)


def _with_best(readings: DataFrame) -> DataFrame:
    """Readings as ``_best``, in the order of their temperatures and then of arrival."""
    return readings.withColumn("_best", F.struct("temperature", "rec_id", "ts_seconds"))


def _window_min_result(grouped: DataFrame, extra: list | None = None) -> DataFrame:
    return grouped.select(
        "id", F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds("_we").alias("window_end"), "readings",
        F.col("_best.rec_id").alias("min_rec_id"),
        F.col("_best.ts_seconds").alias("min_ts_seconds"),
        F.col("_best.temperature").alias("temperature"), *(extra or []))


def sensor_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 15 s event-time window: the whole minimum reading
    (earliest arrival on ties) and the window's reading count; every reading
    counts, late or not."""
    bounds = _offset_bounds(spark, data_dir)
    w = in_ranges(_with_best(_window_cols(_readings(spark, data_dir))), "rec_id", "_range", bounds)
    w = w.select("id", "_ws", "_we", "_range", "_best")
    return _window_min_result(_per_window(spread(w, bounds[0], "_range"), bounds[0]))


SENSOR_WINDOW_MIN_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT id, to_timestamp(ts_seconds - (ts_seconds % 15 + 15) % 15) AS window_start,
       to_timestamp(ts_seconds - (ts_seconds % 15 + 15) % 15 + 15) AS window_end,
       count(*) AS readings,
       arg_min(rec_id, (temperature, rec_id)) AS min_rec_id,
       arg_min(ts_seconds, (temperature, rec_id)) AS min_ts_seconds,
       min(temperature) AS temperature
FROM readings GROUP BY ALL
"""


def classified_readings(spark: SparkSession, data_dir: str, *, delay: int, lateness: int,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, bounds=None) -> DataFrame:
    """Readings with their window bounds, watermark (seconds), lateness class and range of arrival (``_range``)."""
    r = _window_cols(_readings(spark, data_dir))
    r = with_watermark(r, arrival="rec_id", event=F.col("ts_seconds"), delay=F.lit(delay),
                       rows_per_chunk=rows_per_chunk, bounds=bounds or _offset_bounds(spark, data_dir),
                       range_name="_range")
    return r.withColumn("lateness", lateness_class(F.col("watermark"), F.col("_we"), F.lit(lateness)))


def sensor_window_min_ascending(spark: SparkSession, data_dir: str,
                                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Window minimum for input assumed in order: watermark is the largest
    earlier event second (no delay, no lateness); out-of-order readings whose
    window has closed are dropped."""
    bounds = _offset_bounds(spark, data_dir)
    r = classified_readings(spark, data_dir, delay=0, lateness=0, rows_per_chunk=rows_per_chunk, bounds=bounds)
    kept = r.where(F.col("lateness") == "on_time")
    return _window_min_result(_per_window(_with_best(kept), bounds[0]))


def _watermarked_sql(delay: int) -> str:
    return "WITH " + SENSOR_READINGS_SQL + f""",
wm AS (SELECT *, ts_seconds - (ts_seconds % 15 + 15) % 15 AS ws,
              max(ts_seconds) OVER (ORDER BY rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - {delay} AS watermark
       FROM readings)
"""


SENSOR_WINDOW_MIN_ASCENDING_SQL = _watermarked_sql(0) + """
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, count(*) AS readings,
       arg_min(rec_id, (temperature, rec_id)) AS min_rec_id,
       arg_min(ts_seconds, (temperature, rec_id)) AS min_ts_seconds,
       min(temperature) AS temperature
FROM wm WHERE watermark IS NULL OR watermark < ws + 15 GROUP BY ALL
"""


def sensor_window_refire(spark: SparkSession, data_dir: str,
                         rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Final per-window minimum with a 2 s watermark delay and 60 s allowed
    lateness. ``fired`` counts emissions: one per kept straggler (a reading
    arriving after the watermark passed the window end), and one when the
    window completes, if it then holds a reading."""
    bounds = _offset_bounds(spark, data_dir)
    r = classified_readings(spark, data_dir, delay=WATERMARK_DELAY_SECONDS, lateness=ALLOWED_LATENESS_SECONDS,
                            rows_per_chunk=rows_per_chunk, bounds=bounds)
    kept = r.where(F.col("lateness") != LATE)
    g = _per_window(_with_best(kept), bounds[0], _stragglers=(F.col("lateness") == REFIRE).cast("long"))
    completed = (F.col("readings") > F.col("_stragglers")).cast("long")
    return _window_min_result(g, [(F.col("_stragglers") + completed).alias("fired")])


SENSOR_WINDOW_REFIRE_SQL = _watermarked_sql(2) + """
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, count(*) AS readings,
       arg_min(rec_id, (temperature, rec_id)) AS min_rec_id,
       arg_min(ts_seconds, (temperature, rec_id)) AS min_ts_seconds,
       min(temperature) AS temperature,
       count(*) FILTER (WHERE watermark >= ws + 15)
         + CAST(bool_or(watermark IS NULL OR watermark < ws + 15) AS BIGINT) AS fired
FROM wm WHERE watermark IS NULL OR watermark < ws + 15 + 60 GROUP BY ALL
"""


def sensor_window_refire_emissions(spark: SparkSession, data_dir: str,
                                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every emission of the re-firing window minimum (2 s delay, 60 s
    lateness): one when the window completes with a reading, holding the minimum
    of its on-time readings, then one per straggler with the minimum of all
    kept readings so far. ``emission`` numbers them from 1;
    ``trigger_rec_id`` is the straggler that caused a re-fire (NULL for the
    completion). The last emission of a window equals its final result."""
    bounds = _offset_bounds(spark, data_dir)
    r = classified_readings(spark, data_dir, delay=WATERMARK_DELAY_SECONDS, lateness=ALLOWED_LATENESS_SECONDS,
                            rows_per_chunk=rows_per_chunk, bounds=bounds)
    kept = _with_best(r.where(F.col("lateness") != LATE))
    on_time = _per_window(kept.where(F.col("lateness") == "on_time"), bounds[0]).select(
        "*", F.lit(None).cast("bigint").alias("trigger_rec_id"), F.lit(1).cast("bigint").alias("_k"))
    running = ordered_scan(
        kept.withColumnRenamed("_best", "_rd").withColumn("_on", (F.col("lateness") == "on_time").cast("int")),
        keys=["id", "_ws"], order=["rec_id"],
        aggs=[Running("_best", "min", F.col("_rd")), Running("readings", "count"),
              Running("_late", "sum", (1 - F.col("_on")).cast("bigint"))],
        rows_per_chunk=rows_per_chunk, bounds=bounds, many_keys=True)
    completed = (F.col("readings") > F.col("_late")).cast("bigint")
    refires = running.where(F.col("lateness") == REFIRE).select(
        "id", "_ws", "_we", "readings", "_best", F.col("rec_id").alias("trigger_rec_id"),
        (F.col("_late") + completed).alias("_k"))
    both = on_time.unionByName(refires)
    return both.select(
        "id", F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds("_we").alias("window_end"),
        F.col("_k").alias("emission"), "trigger_rec_id", "readings",
        F.col("_best.rec_id").alias("min_rec_id"), F.col("_best.ts_seconds").alias("min_ts_seconds"),
        F.col("_best.temperature").alias("temperature"))


def late_readings(spark: SparkSession, data_dir: str,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings beyond watermark delay plus lateness, for a side output."""
    r = classified_readings(spark, data_dir, delay=WATERMARK_DELAY_SECONDS,
                            lateness=ALLOWED_LATENESS_SECONDS, rows_per_chunk=rows_per_chunk)
    return r.where(F.col("lateness") == LATE).select(
        "rec_id", "id", "ts_seconds", "temperature",
        F.timestamp_seconds("_ws").alias("window_start"), F.col("watermark").cast("bigint"))


def sensor_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late readings (side output of :func:`sensor_window_refire`)."""
    return late_readings(spark, data_dir)


SENSOR_LATE_SIDE_OUTPUT_SQL = _watermarked_sql(2) + """
SELECT rec_id, id, ts_seconds, temperature, to_timestamp(ws) AS window_start, watermark
FROM wm WHERE watermark >= ws + 15 + 60
"""


def sensor_late_merge(spark: SparkSession, data_dir: str,
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Window minima corrected by the readings that came too late for them.

    Readings are stored once, late ones in a folder of their own. The window
    result is written from the kept ones alone; late readings are then merged
    into it. ``kept_temperature`` is the minimum before that correction.
    """
    bounds = _offset_bounds(spark, data_dir)
    r = classified_readings(spark, data_dir, delay=WATERMARK_DELAY_SECONDS, lateness=ALLOWED_LATENESS_SECONDS,
                            rows_per_chunk=rows_per_chunk, bounds=bounds)
    readings, windows = scratch_path(spark, "late-merge-readings"), scratch_path(spark, "late-merge-windows")
    r.select("id", "_ws", "_we", "_range", "rec_id", "temperature", (F.col("lateness") == LATE).alias("late")) \
        .write.partitionBy("late").parquet(readings)
    stored = spark.read.schema("id string, _ws long, _we long, _range long, rec_id long, temperature double, "
                               "late boolean").parquet(readings)

    def minima(df: DataFrame) -> DataFrame:
        best = df.select("id", "_ws", "_we", "_range", F.struct("temperature", "rec_id").alias("_best"))
        return _per_window(spread(best, bounds[0], "_range"), bounds[0]).withColumnRenamed("_best", "best")

    minima(stored.where("not late")).write.parquet(windows)
    kept = spark.read.parquet(windows).select(
        "*", F.lit(0).cast("long").alias("late_readings"), F.col("best.temperature").alias("kept_temperature"))
    late = minima(stored.where("late")).select(
        "*", F.col("readings").alias("late_readings"), F.lit(None).cast("double").alias("kept_temperature"))
    both = spread(kept.unionByName(late), bounds[0], "id", "_ws", "_we")
    merged = both.groupBy("id", "_ws", "_we").agg(
        F.sum("readings").alias("readings"), F.sum("late_readings").alias("late_readings"),
        F.max("kept_temperature").alias("kept_temperature"), F.min("best").alias("best"))
    return merged.select("id", F.timestamp_seconds("_ws").alias("window_start"),
                         F.timestamp_seconds("_we").alias("window_end"), "readings", "late_readings",
                         "kept_temperature", F.col("best.rec_id").alias("min_rec_id"),
                         F.col("best.temperature").alias("temperature"))


SENSOR_LATE_MERGE_SQL = _watermarked_sql(2) + """
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, count(*) AS readings,
       count(*) FILTER (WHERE watermark >= ws + 15 + 60) AS late_readings,
       min(temperature) FILTER (WHERE watermark IS NULL OR watermark < ws + 15 + 60) AS kept_temperature,
       arg_min(rec_id, (temperature, rec_id)) AS min_rec_id, min(temperature) AS temperature
FROM wm GROUP BY ALL
"""


def sensor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event hour: readings, min, max and mean temperature."""
    r = _readings(spark, data_dir).withColumn("_h", window_start_seconds(F.col("ts_seconds"), 3600))
    return r.groupBy("id", "_h").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature"),
    ).select("id", F.timestamp_seconds("_h").alias("hour_start"), "readings",
             "min_temperature", "max_temperature", "avg_temperature")


SENSOR_HOURLY_STATS_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT id, to_timestamp(ts_seconds - (ts_seconds % 3600 + 3600) % 3600) AS hour_start,
       count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM readings GROUP BY ALL
"""


def sensor_tumble_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor per 15 s processing-time window (arrival time as the clock)."""
    r = _readings(spark, data_dir)
    return (r.groupBy("id", F.window("arrival_ts", f"{WINDOW_SECONDS} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"))
            .select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings"))


SENSOR_TUMBLE_COUNT_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT id, time_bucket(INTERVAL 15 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 15 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 15 SECOND AS window_end,
       count(*) AS readings
FROM readings GROUP BY ALL
"""


def count_window(window: dict) -> tuple:
    """Window function: key, window end (ms) and number of readings of one window."""
    return window["id"][0], int(window["window_end_ms"][0]), len(window["rec_id"])


def window_apply(readings: DataFrame, time_col: str, size_seconds: int, fn, schema: str) -> DataFrame:
    """Hand all readings of each (id, window) to one call of ``fn``, which returns one row.

    ``fn`` gets the columns id, window_end_ms, rec_id and temperature as arrays.
    """
    w = F.window(time_col, f"{size_seconds} seconds")
    grouped = readings.withColumn("window_end_ms", F.unix_millis(w.end))
    return apply_per_group(grouped.select("id", "window_end_ms", "rec_id", "temperature"),
                           ["id", "window_end_ms"], fn, schema)


def sensor_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 s processing-time windows handed to a counting function."""
    ship_package(spark)
    return window_apply(_readings(spark, data_dir), "arrival_ts", WINDOW_SECONDS, count_window,
                        "id string, window_end_ms long, readings long")


SENSOR_WINDOW_APPLY_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT id, epoch_ms(time_bucket(INTERVAL 15 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')) + 15000
         AS window_end_ms, count(*) AS readings
FROM readings GROUP BY ALL
"""


def plain_decimal(value: Column) -> Column:
    """A double as the shortest decimal that reads back as it, without an exponent; whole numbers end in ``.0``."""
    text = value.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$", i)
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    power = part(4).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(part(1), whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~text.contains("E"), text).when(power > 0, large).otherwise(small)


def late_text_lines(late: DataFrame, label: str = "late") -> DataFrame:
    """``'<label>> id,ts_seconds,temperature'`` per late reading, with rec_id."""
    return late.select("rec_id", F.concat(
        F.lit(f"{label}> "),
        F.concat_ws(",", "id", F.col("ts_seconds").cast("string"),
                    plain_decimal(F.col("temperature")))).alias("line"))
