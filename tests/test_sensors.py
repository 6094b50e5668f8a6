"""Sensor jobs: golden results on small samples and agreement with the
DuckDB statements beside each job."""

import pytest

from rillet.operators import scan
from rillet.plans import sensors
from tests.conftest import assert_same, duck
from tests.helpers import sensor_lines

WINDOW_SAMPLE = [
    "sensor_1,1547718199,35.8", "sensor_6,1547718201,15.4", "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1", "sensor_1,1547718207,36.3", "sensor_1,1547718211,34",
    "sensor_1,1547718212,31.9", "sensor_1,1547718212,31.9", "sensor_1,1547718212,31.9",
]

ALERT_SAMPLE = [
    "sensor_1,1547718199,35.8", "sensor_1,1547718199,32.4", "sensor_1,1547718199,42.4",
    "sensor_10,1547718205,52.6", "sensor_10,1547718205,22.5", "sensor_7,1547718202,6.7",
    "sensor_7,1547718202,9.9", "sensor_1,1547718207,36.3", "sensor_7,1547718202,19.9",
    "sensor_7,1547718202,30",
]


def test_window_min_sample(spark):
    d = sensor_lines(spark, WINDOW_SAMPLE)
    got = {(r["id"], int(r["window_start"].timestamp())): (r["readings"], r["min_ts_seconds"], r["temperature"])
           for r in sensors.sensor_window_min(spark, d).collect()}
    assert got == {
        ("sensor_1", 1547718195): (2, 1547718199, 35.8),
        ("sensor_6", 1547718195): (1, 1547718201, 15.4),
        ("sensor_7", 1547718195): (1, 1547718202, 6.7),
        ("sensor_10", 1547718195): (1, 1547718205, 38.1),
        ("sensor_1", 1547718210): (4, 1547718212, 31.9),
    }


def test_equal_minima_earliest_arrival_wins(spark):
    d = sensor_lines(spark, WINDOW_SAMPLE)
    row = [r for r in sensors.sensor_window_min(spark, d).collect()
           if r["id"] == "sensor_1" and r["readings"] == 4][0]
    assert row["min_rec_id"] == 6


def test_jump_alerts_and_counts_sample(spark):
    d = sensor_lines(spark, ALERT_SAMPLE)
    alerts = sorted((r["id"], r["previous_temperature"], r["current_temperature"])
                    for r in sensors.temperature_jump_alert(spark, d, rows_per_chunk=2).collect())
    # 9.9 -> 19.9 is 9.999999999999998 in doubles and does not alert
    assert alerts == [("sensor_1", 32.4, 42.4), ("sensor_10", 52.6, 22.5), ("sensor_7", 19.9, 30.0)]
    counts = [r["running_count"] for r in
              sensors.sensor_running_count_keyed(spark, d, rows_per_chunk=3).orderBy("rec_id").collect()]
    assert counts == [1, 2, 3, 1, 2, 1, 2, 4, 3, 4]
    glob = [r["running_count"] for r in
            sensors.sensor_running_count_global(spark, d, rows_per_chunk=3).orderBy("rec_id").collect()]
    assert glob == list(range(1, 11))


def test_refire_and_late_sample(spark):
    # the window sample plus stragglers, one per arrival
    lines = WINDOW_SAMPLE + ["sensor_1,1547718200,30.0", "sensor_1,1547718280,33.0",
                             "sensor_1,1547718281,33.5", "sensor_1,1547718201,20.0"]
    d = sensor_lines(spark, lines)
    win = {int(r["window_start"].timestamp()): r for r in sensors.sensor_window_refire(spark, d).collect()
           if r["id"] == "sensor_1"}
    assert win[1547718195]["temperature"] == 30.0
    assert win[1547718195]["fired"] == 2
    late = sensors.sensor_late_side_output(spark, d).collect()
    assert [(r["ts_seconds"], r["watermark"]) for r in late] == [(1547718201, 1547718279)]


def test_invalid_lines_are_set_aside(spark):
    # made-up malformed lines
    lines = ["sensor_1,1709251228,14.2", "", "  ", "sensor_2;1709251228;3.0", "sensor_3,17xx,1.0",
             "sensor_4,1709251228,n/a", "sensor_5,1709251228,", "a,b,c,d", " SENSOR_6 , 1709251228 , 34 ",
             "sensor_7,1709251228,NaN"]
    d = sensor_lines(spark, lines)
    parsed = sensors.sensor_line_parse(spark, d).collect()
    assert sorted((r["id"], r["ts_seconds"], r["temperature"]) for r in parsed) == [
        ("SENSOR_6", 1709251228, 34.0), ("sensor_1", 1709251228, 14.2)]
    assert sensors.sensor_line_quarantine(spark, d).count() == 8


ORACLE_JOBS = [
    "sensor_line_parse", "sensor_line_quarantine", "sensor_line_quality", "sensor_reading_dedup",
    "sensor_running_count_global", "sensor_running_count_keyed", "temperature_jump_alert",
    "sensor_keyed_profile", "sensor_window_min", "sensor_window_min_ascending",
    "sensor_window_refire", "sensor_late_side_output", "sensor_late_merge", "sensor_hourly_stats",
    "sensor_tumble_count", "sensor_window_apply",
]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_matches_sql(spark, small_dir, name):
    assert_same(getattr(sensors, name)(spark, small_dir), duck(small_dir, getattr(sensors, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", ["temperature_jump_alert", "sensor_running_count_keyed",
                                  "sensor_keyed_profile", "sensor_window_refire"])
def test_matches_sql_many_chunks_odd_rows(spark, odd_dir, name):
    fn = getattr(sensors, name)
    assert_same(fn(spark, odd_dir, rows_per_chunk=500), duck(odd_dir, getattr(sensors, name.upper() + "_SQL")))


def test_refire_emissions_end_at_final_result(spark, mid_dir):
    from pyspark.sql import functions as F
    em = sensors.sensor_window_refire_emissions(spark, mid_dir, rows_per_chunk=2000)
    last = em.groupBy("id", "window_start").agg(
        F.max_by(F.struct("readings", "min_rec_id", "temperature"), "emission").alias("l"),
        F.count(F.lit(1)).alias("emissions"))
    final = sensors.sensor_window_refire(spark, mid_dir)
    j = final.join(last, ["id", "window_start"], "full")
    bad = j.where(F.col("l").isNull() | (F.col("l.readings") != F.col("readings"))
                  | (F.col("l.min_rec_id") != F.col("min_rec_id"))
                  | (F.col("emissions") != F.col("fired")))
    assert bad.count() == 0


def test_refire_emissions_sample(spark):
    lines = WINDOW_SAMPLE + ["sensor_1,1547718200,30.0", "sensor_1,1547718280,33.0",
                             "sensor_1,1547718281,33.5", "sensor_1,1547718201,20.0"]
    d = sensor_lines(spark, lines)
    rows = sorted((r["emission"], r["readings"], r["temperature"]) for r in
                  sensors.sensor_window_refire_emissions(spark, d).collect()
                  if r["id"] == "sensor_1" and int(r["window_start"].timestamp()) == 1547718195)
    assert rows == [(1, 2, 35.8), (2, 3, 30.0)]


def test_window_of_stragglers_alone_fires_once_for_each(spark):
    # the watermark (98) has passed the window 60-75 before its first reading comes
    d = sensor_lines(spark, ["s,100,1.0", "s,70,5.0", "s,71,4.0"])
    row = sensors.sensor_window_refire(spark, d).where("readings = 2").first()
    assert (row["fired"], row["temperature"]) == (2, 4.0)
    emissions = sensors.sensor_window_refire_emissions(spark, d).where("trigger_rec_id is not null").collect()
    assert sorted((r["emission"], r["temperature"]) for r in emissions) == [(1, 5.0), (2, 4.0)]


@pytest.mark.parametrize("job", ["sensor_window_min", "sensor_window_min_ascending", "sensor_window_refire",
                                 "sensor_window_refire_emissions", "sensor_late_merge"])
def test_tasks_that_group_windows_grow_with_the_topic(spark, monkeypatch, job):
    """Made-up readings, some of them late; one sensor's clock stands still."""
    lines = [f"sensor_{i % 5},{1_700_000_000 + (i // 4 - i % 7 * 20 if i % 5 else 0)},{i * 37 % 101 / 4}" for i in range(1500)]
    d = sensor_lines(spark, lines)
    few = sorted(map(str, getattr(sensors, job)(spark, d).collect()))
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    many = getattr(sensors, job)(spark, d)
    plan = many._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(id#" in line]
    assert dealt and all(", 15), REPARTITION_BY_NUM" in line for line in dealt)
    assert sorted(map(str, many.collect())) == few
