"""Files, topics, databases and writers: round trips and delivery rules."""

import json
import os

import pytest

from rillet.functions.ext_types import map_external_columns
from rillet.session import scratch_path
from rillet.sources.files import read_csv, write_csv


def test_csv_keeps_values_exactly(spark):
    # made-up department names with blanks, quotes, commas and a line break
    rows = [(1, "  padded  ", 1), (2, "a,b \"q\"", None), (3, "", 2), (4, None, 3), (5, "林山\nnext", 4)]
    df = spark.createDataFrame(rows, "dept_id long, deptname string, emp_id long")
    path = scratch_path(spark, "csv-test")
    write_csv(df, path)
    back = {r["dept_id"]: (r["deptname"], r["emp_id"]) for r in read_csv(spark, path, df.schema).collect()}
    assert back == {r[0]: (r[1], r[2]) for r in rows}


def test_type_mapping_errors(spark):
    df = spark.createDataFrame(
        [("t", "a", 1, True, "Decimal64(6)"), ("t", "b", 2, True, "UUID"), ("t", "c", 3, False, "Decimal(40,2)"),
         ("t", "d", 4, True, "FixedString(16)"), ("t", "e", 5, True, "IntervalDay")],
        "table_name string, column_name string, ordinal int, is_nullable boolean, ext_type string")
    got = {r["column_name"]: (r["spark_type"], r["error"]) for r in map_external_columns(df).collect()}
    assert got == {"a": ("decimal(18,6)", None), "b": (None, "unsupported type UUID"),
                   "c": (None, "unsupported type Decimal(40,2)"), "d": ("string", None),
                   "e": ("int", None)}


class _FlakyTransport:
    """Refuses every second bulk (made-up failures for the test)."""

    def __init__(self):
        self.n = 0

    def send(self, body):
        self.n += 1
        lines = body.strip().split("\n")
        assert len(lines) <= 20
        return self.n % 2 == 1


def test_topic_spec_passes_client_properties():
    from rillet.sources.topic import TopicSpec
    spec = TopicSpec("t", "broker:9092", "latest", {"max.poll.records": 5000, "group.id": "g"})
    opts = spec.kafka_options()
    assert opts["subscribe"] == "t" and opts["startingOffsets"] == "latest"
    assert opts["kafka.max.poll.records"] == "5000" and opts["kafka.group.id"] == "g"
    with pytest.raises(ValueError):
        TopicSpec("t", start="middle").kafka_options()


def test_latest_start_skips_existing_records(spark, small_dir):
    from rillet.sources.topic import TopicSpec, read_topic_folder
    path = f"{small_dir}/dept_messages.parquet"
    assert read_topic_folder(spark, path, TopicSpec("m", start="latest")).count() == 0
    assert read_topic_folder(spark, path, TopicSpec("m", start="earliest")).count() == \
        spark.read.parquet(path).count()


def test_conform_casts_to_mapped_types(spark):
    from rillet.functions.ext_types import conform
    df = spark.createDataFrame([("7", "18446744073709551615", "2024-03-01")], "a string, b string, c string")
    out = conform(df, [("a", "int"), ("b", "decimal(20,0)"), ("c", "date")])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "decimal(20,0)", "date"]
    assert out.first()["b"] == 18446744073709551615
    with pytest.raises(ValueError, match="b"):
        conform(df, [("a", "int"), ("b", None)])
