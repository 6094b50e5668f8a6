"""Reading topics by offset, and writers that commit."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.plans import messages, sensors
from rillet.session import scratch_path
from rillet.sources import topic_table
from rillet.sources.files import read_json_files
from rillet.sources.topic_table import TopicReader, read_topic_table
from rillet.streaming.replay import run_until_drained
from tests.conftest import assert_same, duck


def test_archive_equals_sql(spark, odd_dir):
    assert_same(messages.message_topic_archive(spark, odd_dir), duck(odd_dir, messages.MESSAGE_TOPIC_ARCHIVE_SQL))


def test_restart_goes_on_at_the_stored_offset(spark):
    topic, out, checkpoint = (scratch_path(spark, f"topic-{x}") for x in ("in", "out", "ckpt"))
    rows = spark.range(100, 200).select("id", F.col("id").cast("string").alias("payload"))
    rows.where("id < 150").write.parquet(topic)

    def run() -> list[int]:
        run_until_drained(read_topic_table(spark, topic, "id", rows.schema, **{"max.poll.records": 7}).writeStream.format("parquet")
                          .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
        return sorted(r.id for r in spark.read.schema(rows.schema).parquet(out).collect())

    assert run() == list(range(100, 150))
    rows.where("id >= 150").write.mode("append").parquet(topic)
    assert run() == list(range(100, 200))
    assert run() == list(range(100, 200))


def test_offsets_are_dealt_in_whole_polls(spark):
    reader = TopicReader({"path": "", "offset": "id", "max.poll.records": "10", "tasks": "3"}, spark.range(0).schema)
    ranges = [(p.start, p.end) for p in reader.partitions({"next": 5}, {"next": 66})]
    assert ranges == [(5, 35), (35, 65), (65, 66)]
    assert reader.partitions({"next": 5}, {"next": 5}) == []


def test_a_range_is_read_once_in_batches_of_one_poll(spark, monkeypatch):
    topic = scratch_path(spark, "topic-once")
    spark.range(100).coalesce(1).write.parquet(topic)
    reader = TopicReader({"path": topic, "offset": "id", "max.poll.records": "10"}, spark.range(0).schema)
    opened, dataset = [], topic_table.ds.dataset
    monkeypatch.setattr(topic_table.ds, "dataset", lambda path: opened.append(path) or dataset(path))
    batches = [batch.column(0).to_pylist() for part in reader.partitions({"next": 5}, {"next": 15}) for batch in reader.read(part)]
    assert sorted(sum(batches, [])) == list(range(5, 15)) and opened == [topic]
    opened.clear()
    (wide,) = TopicReader({"path": topic, "offset": "id", "max.poll.records": "10", "tasks": "1"}, spark.range(0).schema) \
        .partitions({"next": 0}, {"next": 95})
    batches = [batch.num_rows for batch in reader.read(wide)]
    assert sum(batches) == 95 and max(batches) <= 10 and opened == [topic]


def test_json_files_keep_only_values_of_the_declared_type(spark, tmp_path):
    lines = ['{"name": 123, "id": "7"}', '{"name": {"a": 1}, "id": 7.5}', '{"name": "x", "id": 8}', "[1]", '{"id": 9} x']
    (tmp_path / "lines.json").write_text("\n".join(lines))
    schema = spark.createDataFrame([], "name string, id int").schema
    assert sorted(map(tuple, read_json_files(spark, str(tmp_path), schema).collect()), key=repr) == [
        ("x", 8), (None, 7), (None, None)]


def test_messages_are_parsed_once(spark, small_dir):
    plan = messages.decoded_messages(spark, small_dir).where("d_id > 3")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_decimals_have_no_exponent(spark):
    values = [12345678.0, 0.0005, 1e22, -2.5e-7, 1.5, 10000000.0, -123456789.125, 0.0, 1.25e8]
    plain = spark.createDataFrame([(v,) for v in values], "v double").select(sensors.plain_decimal(F.col("v"))).collect()
    assert [r[0] for r in plain] == ["12345678.0", "0.0005", "1" + "0" * 22 + ".0", "-0.00000025", "1.5", "10000000.0",
                                     "-123456789.125", "0.0", "125000000.0"]


def test_parsing_sets_invalid_lines_aside_and_counts_them(spark, odd_dir):
    path, counts = sensors.split_sensor_lines(spark, odd_dir)
    stored = {r.is_valid: r["count"] for r in spark.read.parquet(path).groupBy("is_valid").count().collect()}
    assert counts == {"valid": stored["true"], "invalid": stored["false"]}
    assert sum(counts.values()) == spark.read.parquet(f"{odd_dir}/sensor_lines.parquet").count()
