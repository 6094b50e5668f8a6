"""Reports over several topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.messages import decode_messages
from rillet.functions.sensor import sensor_readings
from rillet.operators.asof import asof_join
from rillet.operators.scan import Running, ordered_scan
from rillet.plans.members import CURRENT_SQL, member_dimension_current
from rillet.plans.sensors import SENSOR_READINGS_SQL
from rillet.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order once, with the sum of its coupons (NULL if it has none)."""
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "user_id", "order_ts", "day_time", "amount")
    coupons = read_table(spark, data_dir, "order_coupons").groupBy("order_id").agg(F.sum("coupon_amount").alias("discount"))
    return orders.dropDuplicates(["order_id"]).join(coupons, "order_id", "left")


def shop_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales by age group of the buyers: orders, buyers, gross amount, coupon discount and net amount.

    The age is the buyer's at the time of the order, rounded down to tens.
    """
    bought = asof_join(_orders(spark, data_dir), read_table(spark, data_dir, "member_versions"), key="user_id",
                       probe_time="order_ts", probe_id="order_id", version_time="valid_from", version_tiebreak="version_id",
                       version_cols=["age"], how="left")
    group = F.when(F.col("age") > 1, F.floor(F.col("age") / 10) * 10).cast("int")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return bought.groupBy("day_time", group.alias("age_group")).agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), total("amount").alias("gross_amount"),
        total("discount").alias("discount"), (total("amount") - total("discount")).alias("net_amount"))


ORDERS_SQL = """
o AS (SELECT * FROM (SELECT DISTINCT order_id, user_id, order_ts, day_time, amount FROM shop_orders)
      LEFT JOIN (SELECT order_id, sum(coupon_amount) AS discount FROM order_coupons GROUP BY order_id) USING (order_id))
"""

SHOP_REVENUE_DAILY_SQL = "WITH " + ORDERS_SQL + """,
a AS (SELECT order_id, arg_max_null(age, (valid_from, version_id)) AS age
      FROM o JOIN member_versions v ON o.user_id = v.user_id AND v.valid_from <= o.order_ts GROUP BY order_id)
SELECT day_time, CASE WHEN age > 1 THEN (age // 10) * 10 END AS age_group, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(amount), 0)::BIGINT AS gross_amount, coalesce(sum(discount), 0)::BIGINT AS discount,
       (coalesce(sum(amount), 0) - coalesce(sum(discount), 0))::BIGINT AS net_amount
FROM o LEFT JOIN a USING (order_id) GROUP BY ALL
"""


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: current age, actions, orders, money spent, texts, first and last activity.

    All activity is added up in one aggregate, so each user's rows are combined before they are shuffled.
    """
    none = F.lit(0).cast("long")

    def activity(rows: DataFrame, time: str | None, **counts) -> DataFrame:
        seen = F.lit(None).cast("timestamp") if time is None else F.col(time)
        return rows.where("user_id is not null").select(
            "user_id", seen.alias("seen"), *[counts.get(c, none).alias(c) for c in ("actions", "orders", "net_amount", "lines")])

    one = F.lit(1).cast("long")
    members = member_dimension_current(spark, data_dir).select("user_id", "age")
    net = F.coalesce("amount", none) - F.coalesce("discount", none)
    rows = [activity(read_table(spark, data_dir, "user_actions"), "action_ts", actions=one),
            activity(_orders(spark, data_dir), "order_ts", orders=one, net_amount=net),
            activity(read_table(spark, data_dir, "text_lines"), "event_ts", lines=one), activity(members, None)]
    totals = rows[0].union(rows[1]).union(rows[2]).union(rows[3]).groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("actions", "orders", "net_amount", "lines")],
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    return totals.join(members, "user_id", "left").select(
        "user_id", "age", "actions", "orders", "net_amount", "lines", "first_seen", "last_seen")


USER_OVERVIEW_SQL = "WITH " + CURRENT_SQL + "," + ORDERS_SQL + """,
u AS (SELECT user_id, NULL::TIMESTAMPTZ AS seen, 0 AS actions, 0 AS orders, 0 AS net_amount, 0 AS lines FROM cur
      UNION ALL SELECT user_id, action_ts, 1, 0, 0, 0 FROM user_actions
      UNION ALL SELECT user_id, order_ts, 0, 1, coalesce(amount, 0) - coalesce(discount, 0), 0 FROM o
      UNION ALL SELECT user_id, event_ts, 0, 0, 0, 1 FROM text_lines)
SELECT user_id, any_value(cur.age) AS age, sum(actions)::BIGINT AS actions, sum(orders)::BIGINT AS orders,
       sum(net_amount)::BIGINT AS net_amount, sum(lines)::BIGINT AS lines, min(seen) AS first_seen, max(seen) AS last_seen
FROM u LEFT JOIN cur USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
"""

LOST_PER_MILLE = [0, 1, 10, 100]


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a watermark delay the sensor and message topics need to lose no more than a given share of records.

    A record's lateness is how far its time lies behind the latest before it. Only
    the number of records per second of lateness goes on from there.
    """
    sensors = sensor_readings(read_table(spark, data_dir, "sensor_lines")).select(F.col("rec_id").alias("place"), F.col("ts_seconds").alias("at"))
    messages = decode_messages(read_table(spark, data_dir, "dept_messages")).where("event_ms is not null").select(
        F.col("msg_id").alias("place"), F.expr("event_ms div 1000").alias("at"))

    def lateness(topic: DataFrame, name: str) -> DataFrame:
        scanned = ordered_scan(topic, order=["place"], aggs=[Running("latest", "max", F.col("at"), inclusive=False)])
        late = F.greatest(F.col("latest") - F.col("at"), F.lit(0))
        return scanned.groupBy(F.lit(name).alias("topic"), F.coalesce(late, F.lit(0)).alias("late")).agg(F.count("*").alias("n"))

    counts = lateness(sensors, "sensor_lines").union(lateness(messages, "dept_messages"))
    with_zero = counts.union(counts.select("topic", F.lit(0).cast("long"), F.lit(0).cast("long")).distinct()) \
        .groupBy("topic", "late").agg(F.sum("n").alias("n"))
    more = Window.partitionBy("topic").orderBy(F.desc("late")).rowsBetween(Window.unboundedPreceding, -1)
    lost = with_zero.select("topic", "late", F.sum("n").over(Window.partitionBy("topic")).alias("records"),
                            F.coalesce(F.sum("n").over(more), F.lit(0)).alias("lost"))
    return (lost.select("*", F.explode(F.array(*map(F.lit, LOST_PER_MILLE))).alias("lost_per_mille"))
            .where(F.col("lost") * 1000 <= F.col("lost_per_mille") * F.col("records"))
            .groupBy("topic", "lost_per_mille").agg(F.min(F.struct("late", "records", "lost")).alias("best"))
            .select("topic", "lost_per_mille", "best.records", F.col("best.late").alias("delay_seconds"), "best.lost"))


WATERMARK_DELAY_REPORT_SQL = "WITH " + SENSOR_READINGS_SQL + """,
m AS (SELECT msg_id, CASE WHEN json_type(payload, '$.department.d_id') IN ('BIGINT', 'UBIGINT')
                               OR regexp_full_match(payload->>'$.department.d_id', '[+-]?[0-9]+')
                          THEN TRY_CAST(payload->>'$.department.d_id' AS BIGINT) END // 1000 AS sec
      FROM dept_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
t AS (SELECT 'sensor_lines' AS topic, rec_id AS place, ts_seconds AS sec FROM readings
      UNION ALL SELECT 'dept_messages', msg_id, sec FROM m WHERE sec IS NOT NULL),
l AS (SELECT topic, greatest(coalesce(max(sec) OVER (PARTITION BY topic ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - sec, 0), 0) AS late
      FROM t),
d AS (SELECT DISTINCT topic, late FROM l UNION SELECT DISTINCT topic, 0 FROM l),
c AS (SELECT topic, d.late, count(*) AS records, count(*) FILTER (l.late > d.late) AS lost FROM d JOIN l USING (topic) GROUP BY topic, d.late)
SELECT topic, p::INTEGER AS lost_per_mille, any_value(records) AS records, min(late) AS delay_seconds, arg_min(lost, late) AS lost
FROM c, unnest([0, 1, 10, 100]) AS q(p) WHERE lost * 1000 <= p * records GROUP BY topic, p
"""
