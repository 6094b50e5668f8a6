"""Summaries that are stored or computed in parts and merged."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.functions.json_fields import PARSED, parsed_records, typed_field
from rillet.functions.json_inventory import json_fields
from rillet.functions.sensor import sensor_readings
from rillet.operators.flatten import flatten
from rillet.operators.user_aggregate import UserAggregate, aggregate_by_key
from rillet.session import scratch_path, ship_package
from rillet.sources.tables import read_table

# Size of the quantile sketches: their ranks are off by about 0.4 % at most.
SKETCH_SIZE = 800
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def sensor_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and high percentiles of each sensor's temperature per day, and over all days (``day`` is NULL).

    A daily summary (count, extremes and a quantile sketch) is stored for each sensor
    and day; the rows over all days merge the stored summaries, so they don't read
    the lines again.
    """
    readings = sensor_readings(read_table(spark, data_dir, "sensor_lines"))
    path = scratch_path(spark, "daily-temperatures")
    readings.groupBy("id", F.to_date(F.timestamp_seconds("ts_seconds")).alias("day")).agg(
        F.count("*").alias("readings"), F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.kll_sketch_agg_double("temperature", F.lit(SKETCH_SIZE)).alias("sketch")).write.parquet(path)
    daily = spark.read.parquet(path)
    overall = daily.groupBy("id").agg(
        F.lit(None).cast("date").alias("day"), F.sum("readings").alias("readings"), F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return daily.unionByName(overall).select(
        "id", "day", "readings", "min_temperature", "max_temperature",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in PERCENTILES.items()])


class WeightedSpread(UserAggregate):
    """Weighted mean and standard deviation of whole numbers; sums are exact, whatever the split of the rows."""

    accumulator = "weights decimal(38,0), total decimal(38,0), squares decimal(38,0)"
    returns = "weighted_mean double, weighted_deviation double"

    def create(self) -> tuple:
        return Decimal(0), Decimal(0), Decimal(0)

    def add(self, acc: tuple, rows: pd.DataFrame) -> tuple:
        value, weight = (rows.dropna().iloc[:, i].astype("int64").astype(object) for i in (0, 1))
        sums = weight.sum(), (weight * value).sum(), (weight * value * value).sum()
        return self.merge(acc, tuple(Decimal(int(x)) for x in sums))

    def merge(self, acc: tuple, other: tuple) -> tuple:
        return tuple(Decimal(int(a) + int(b)) for a, b in zip(acc, other))

    def result(self, acc: tuple) -> tuple:
        weights, total, squares = map(int, acc)
        if not weights:
            return None, None
        return total / weights, math.sqrt((weights * squares - total * total) / (weights * weights))


def order_amount_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of order amounts per day, weighted by items, through a user aggregate that merges."""
    orders = read_table(spark, data_dir, "shop_orders").select("day_time", "amount", "item_count")
    return aggregate_by_key(orders, ["day_time"], ["amount", "item_count"], WeightedSpread())


ORDER_AMOUNT_SPREAD_SQL = """
WITH s AS (
  SELECT day_time, sum(item_count::HUGEINT) AS w, sum(item_count::HUGEINT * amount) AS t, sum(item_count::HUGEINT * amount * amount) AS q
  FROM (SELECT day_time, CASE WHEN amount IS NOT NULL THEN item_count END AS item_count, amount FROM shop_orders) GROUP BY day_time)
SELECT day_time, t::DOUBLE / w::DOUBLE AS weighted_mean, sqrt((w * q - t * t)::DOUBLE / (w * w)::DOUBLE) AS weighted_deviation FROM s
"""

MESSAGE_SCHEMA = ("id int, d_id int, department struct<d_name: string, d_id: long>, messageObject struct<message: array<long>>, "
                  "name string, personalMessage array<long>")


def message_flat_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested messages as flat columns named by path, such as ``department.d_name`` and ``messageObject.message[1]``."""
    records = parsed_records(read_table(spark, data_dir, "dept_messages").select("msg_id", "payload"), "payload")
    fields = [typed_field(F.col(PARSED), f"$.{f.name}", f.dataType).alias(f.name) for f in StructType.fromDDL(MESSAGE_SCHEMA)]
    return flatten(records.where(F.col(PARSED).isNotNull()).select("msg_id", *fields),
                   {"messageObject.message": 3, "personalMessage": 1})


def message_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path and type that occurs in the messages, declared or not, with how often and where it does.

    Tolerant decoding drops unknown fields and wrong types in silence; here they
    show up by themselves. Each task counts its own messages first.
    """
    ship_package(spark)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        messages, occurrences, ends = Counter(), Counter(), {}
        for batch in batches:
            for msg_id, payload in zip(batch["msg_id"].tolist(), batch["payload"]):
                found = Counter(json_fields(payload))
                occurrences += found
                messages.update(found.keys())
                for field in found:
                    low, high = ends.get(field, (msg_id, msg_id))
                    ends[field] = min(low, msg_id), max(high, msg_id)
        yield pd.DataFrame([(*field, n, occurrences[field], *ends[field]) for field, n in messages.items()],
                           columns=["path", "json_type", "messages", "occurrences", "first_msg_id", "last_msg_id"])

    topic = read_table(spark, data_dir, "dept_messages").select("msg_id", "payload")
    parts = topic.mapInPandas(count, "path string, json_type string, messages long, occurrences long, first_msg_id long, last_msg_id long")
    return parts.groupBy("path", "json_type").agg(
        F.sum("messages").alias("messages"), F.sum("occurrences").alias("occurrences"),
        F.min("first_msg_id").alias("first_msg_id"), F.max("last_msg_id").alias("last_msg_id"))


MESSAGE_FLAT_FIELDS_SQL = """
WITH m AS (SELECT *, payload->'$.messageObject.message' AS list, payload->'$.personalMessage' AS own FROM dept_messages
           WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
SELECT msg_id, TRY_CAST(payload->>'$.id' AS INTEGER) AS id, TRY_CAST(payload->>'$.d_id' AS INTEGER) AS d_id,
       CASE WHEN json_type(payload, '$.department.d_name') = 'VARCHAR' THEN payload->>'$.department.d_name' END AS "department.d_name",
       TRY_CAST(payload->>'$.department.d_id' AS BIGINT) AS "department.d_id",
       TRY_CAST(list->>0 AS BIGINT) AS "messageObject.message[1]", TRY_CAST(list->>1 AS BIGINT) AS "messageObject.message[2]",
       TRY_CAST(list->>2 AS BIGINT) AS "messageObject.message[3]",
       CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN payload->>'$.name' END AS name,
       TRY_CAST(own->>0 AS BIGINT) AS "personalMessage[1]"
FROM m
"""
