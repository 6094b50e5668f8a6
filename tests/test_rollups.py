"""Merging aggregates, sketches, flat columns and the field inventory."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.functions.json_inventory import json_fields
from rillet.operators.flatten import flatten
from rillet.operators.user_aggregate import UserAggregate, aggregate_by_key
from rillet.plans import rollups
from tests.conftest import assert_same, duck


class Longest(UserAggregate):
    """The longest text and the number of rows."""

    accumulator = "longest string, n long"
    returns = "longest string, n long"

    def create(self) -> tuple:
        return "", 0

    def add(self, acc, rows) -> tuple:
        return self.merge(acc, (max(rows.iloc[:, 0].dropna(), key=lambda t: (len(t), t), default=""), len(rows)))

    def merge(self, acc, other) -> tuple:
        return max(acc[0], other[0], key=lambda t: (len(t), t)), int(acc[1] + other[1])

    def result(self, acc) -> tuple:
        return acc


@pytest.mark.parametrize("parts,keys_held", [(1, 100), (7, 100), (7, 1)])
def test_user_aggregate_gives_the_same_for_any_split(spark, parts, keys_held):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 5 + ["a", "b", None]), rng.choice([1, None]), "x" * rng.randrange(9) or None) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, j int, t string").repartition(parts)
    expected = {}
    for k, j, t in rows:
        longest, n = expected.get((k, j), ("", 0))
        expected[k, j] = max(longest, t or "", key=len), n + 1
    found = {(r.k, r.j): (r.longest, r.n) for r in aggregate_by_key(df, ["k", "j"], ["t"], Longest(), keys_held).collect()}
    assert found == expected
    assert aggregate_by_key(df.limit(0), ["k", "j"], ["t"], Longest()).count() == 0


def test_jobs_equal_sql(spark, odd_dir):
    assert_same(rollups.order_amount_spread(spark, odd_dir), duck(odd_dir, rollups.ORDER_AMOUNT_SPREAD_SQL))
    assert_same(rollups.message_flat_fields(spark, odd_dir), duck(odd_dir, rollups.MESSAGE_FLAT_FIELDS_SQL))


def test_percentiles_keep_their_bound(spark, small_dir):
    from rillet.functions.sensor import sensor_readings
    readings = sensor_readings(spark.read.parquet(f"{small_dir}/sensor_lines.parquet")).select(
        "id", F.to_date(F.timestamp_seconds("ts_seconds")).alias("day"), "temperature").toPandas()
    groups = {(*key, ): g.temperature for key, g in readings.groupby(["id", "day"])}
    groups |= {(key, None): g.temperature for key, g in readings.groupby("id")}
    rows = rollups.sensor_percentile_rollup(spark, small_dir).collect()
    assert {(r.id, r.day) for r in rows} == set(groups)
    for row in rows:
        values = groups[row.id, row.day]
        assert (row.readings, row.min_temperature, row.max_temperature) == (len(values), values.min(), values.max())
        for name, share in rollups.PERCENTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).mean() <= share + 0.01 and (values <= row[name]).mean() >= share - 0.01


def test_flatten_names_leaves_by_path(spark):
    schema = "a struct<b: int, c: array<struct<d: array<int>, e: string>>>, `a.b` int, `A.B` int, m map<string,int>"
    rows = [(((1, [([5, 6], "x"), (None, "y")])), 2, 3, {"k": 1}), ((None), None, None, None)]
    df = spark.createDataFrame(rows, schema)
    flat = flatten(df, {"a.c": 3, "a.c[1].d": 2})
    assert flat.columns == ["a.b", "a.c[1].d[1]", "a.c[1].d[2]", "a.c[1].e", "a.c[2].d", "a.c[2].e", "a.c[3].d", "a.c[3].e",
                            "a.b#2", "A.B#3", "m"]
    assert [tuple(r) for r in flat.collect()] == [(1, 5, 6, "x", None, "y", None, None, 2, 3, {"k": 1}), (None,) * 11]
    assert flatten(df).columns == ["a.b", "a.c", "a.b#2", "A.B#3", "m"]


def test_inventory_of_json_texts():
    text = '{"a": {"b": [1, 2.0, "3", null, {"c": true}]}, "n": 1e3, "big": ' + "9" * 5000 + "}"
    assert sorted(json_fields(text)) == sorted([
        ("a", "object"), ("a.b", "array"), ("a.b[]", "integer"), ("a.b[]", "decimal"), ("a.b[]", "string"), ("a.b[]", "null"),
        ("a.b[]", "object"), ("a.b[].c", "boolean"), ("n", "decimal"), ("big", "integer")])
    for other in (None, "", "[1]", "3", '{"a": NaN}', '{"a": 1} x', '{"a": ', "[" * 200_000):
        assert list(json_fields(other)) == []


def test_inventory_counts_messages_and_occurrences(spark, small_dir):
    found = {(r.path, r.json_type): r for r in rollups.message_field_inventory(spark, small_dir).collect()}
    rows = duck(small_dir, """SELECT count(*), min(msg_id), max(msg_id) FROM dept_messages
                              WHERE json_valid(payload) AND json_type(payload, '$.messageObject.message') = 'ARRAY'""").iloc[0]
    lists, elements = found["messageObject.message", "array"], found["messageObject.message[]", "integer"]
    assert (lists.messages, lists.first_msg_id, lists.last_msg_id) == tuple(rows)
    assert lists.occurrences == lists.messages and elements.occurrences == 3 * elements.messages
