"""Values that look right but are not of their declared type are set aside.

All payloads and lines here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from rillet.functions.ext_types import spark_type_of
from rillet.functions.sensor import parse_sensor_lines, sensor_readings
from rillet.functions.user_functions import register_weighted_avg
from rillet.plans.streams import member_age_counts_stream, message_department_join_stream

from .helpers import table_dir


def test_sensor_lines_need_plain_decimals_and_real_times(spark):
    good = ["s,10,34.5", "s, 11 ,-3", "s,12,.5", "s,13,7."]
    bad = ["s,10,34.5f", "s,10,34d", "s,10,0x1p3", "s,10,NaN", "s,99999999999999,1.0", "s,1x,1", "s,10", ""]
    lines = spark.createDataFrame([(i, 0, None, x) for i, x in enumerate(good + bad)],
                                  "rec_id long, topic_partition int, arrival_ts timestamp, line string")
    readings = sensor_readings(lines).withColumn("time", F.timestamp_seconds("ts_seconds")).collect()
    assert [r.rec_id for r in readings] == [0, 1, 2, 3]
    assert sorted(r.line for r in parse_sensor_lines(lines).where("not is_valid").collect()) == sorted(bad)


def test_weighted_average_keeps_fractions(spark):
    register_weighted_avg(spark)
    assert spark.sql("SELECT weighted_avg(v, w) FROM VALUES (1.5D, 1), (2.5D, 1), (NULL, 9) AS t(v, w)").first()[0] == 2.0


def test_type_names_are_exact(spark):
    names = spark.createDataFrame([(" Int32 ",), ("Int32",)], "t string")
    assert [r[0] for r in names.select(spark_type_of(F.col("t"))).collect()] == [None, "int"]


def test_padded_rows_are_taken_back_when_their_department_arrives(spark):
    folder = table_dir(spark, {
        "dept_messages": ([(1, 0, "2024-03-01 10:00:00", '{"d_id": 5}'), (2, 0, "2024-03-01 12:00:00", '{"d_id": 5}'),
                           (3, 0, "2024-03-01 12:00:00", '{"d_id": null}'), (4, 0, "2024-03-01 13:00:00", "broken")],
                          "msg_id long, topic_partition int, kafka_ts string, payload string"),
        "department_records": ([(7, "2024-03-01 11:00:00", 5, "Sales", 3), (8, "2024-03-01 12:30:00", 5, "Sales", 4)],
                               "record_id long, arrival_ts string, dept_id long, deptname string, emp_id long")})
    for name, column in (("dept_messages", "kafka_ts"), ("department_records", "arrival_ts")):
        spark.read.parquet(f"{folder}/{name}.parquet").withColumn(column, F.col(column).cast("timestamp")) \
            .write.parquet(f"{folder}/typed/{name}.parquet")
    rows = message_department_join_stream(spark, f"{folder}/typed").select(
        "msg_id", "is_add", "record_id", F.date_format("change_ts", "HH:mm").alias("at")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (1, True, None, "10:00"), (1, False, None, "11:00"), (1, True, 7, "11:00"), (1, True, 8, "12:30"),
        (2, True, 7, "12:00"), (2, True, 8, "12:30"), (3, True, None, "12:00")], key=str)


def test_ages_follow_the_newest_change(spark):
    rows = [(1, 10, 30), (2, 11, 30), (4, 10, 40), (3, 10, 99), (5, 12, None), (5, 12, None), (6, 11, 30)]
    folder = table_dir(spark, {"member_updates": (rows, "change_id long, id long, age long")})
    assert sorted(map(tuple, member_age_counts_stream(spark, folder).collect()), key=str) == [(30, 1), (40, 1), (None, 1)]
