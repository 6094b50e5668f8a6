"""Jobs over the order topic (``shop_orders``) and the coupon topic
(``order_coupons``).

Re-delivered orders are exact copies under the same ``order_id``; unless a
job removes them they count like any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.user_functions import register_weighted_avg, weighted_avg
from rillet.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, axis_bounds, ordered_scan
from rillet.session import ship_package
from rillet.sources.tables import read_table

IDLE_HOURS = 12


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_coupons")


def order_coupon_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row joined to every coupon of its order; orders without a
    coupon padded with NULLs; coupons of unknown orders dropped."""
    o = _orders(spark, data_dir).select("order_id", "day_time", "amount")
    c = _coupons(spark, data_dir).select("order_id", "coupon_id", "coupon_amount")
    return o.join(c, "order_id", "left").select(
        "order_id", "day_time", "amount", "coupon_id", "coupon_amount")


ORDER_COUPON_LEFT_JOIN_SQL = """
SELECT o.order_id, o.day_time, o.amount, c.coupon_id, c.coupon_amount
FROM shop_orders o LEFT JOIN order_coupons c ON o.order_id = c.order_id
"""


def net_amount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: the sum of ``amount - coupon_amount`` over the
    order-coupon left join. Unmatched orders and NULL amounts add nothing;
    an order with two coupons counts twice.

    Coupons are first reduced to one row per order (count and sum of
    non-NULL amounts), so the join carries at most one coupon row per order
    and each order row contributes ``n * amount - sum``.
    """
    c = _coupons(spark, data_dir).groupBy("order_id").agg(
        F.count("coupon_amount").alias("_n"), F.sum("coupon_amount").alias("_sum"))
    o = _orders(spark, data_dir).select("order_id", "day_time", "amount")
    j = o.join(c, "order_id", "left")
    contrib = F.when(F.col("amount").isNotNull() & (F.col("_n") > 0),
                     F.col("_n") * F.col("amount") - F.col("_sum"))
    return j.groupBy("day_time").agg(F.sum(contrib).alias("total_gmv"))


NET_AMOUNT_BY_DAY_SQL = """
SELECT o.day_time, CAST(sum(o.amount - c.coupon_amount) AS BIGINT) AS total_gmv
FROM shop_orders o LEFT JOIN order_coupons c ON o.order_id = c.order_id
GROUP BY o.day_time
"""


def coupon_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupons whose order never arrives (anti join on order id)."""
    o = _orders(spark, data_dir).select("order_id")
    return _coupons(spark, data_dir).join(o, "order_id", "left_anti").select(
        "coupon_id", "order_id", "coupon_amount", "issued_ts")


COUPON_ORPHANS_SQL = """
SELECT coupon_id, order_id, coupon_amount, issued_ts FROM order_coupons c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = c.order_id)
"""


def order_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id with its columns and the number of copies."""
    cols = ["day_time", "amount", "item_count", "user_id", "order_ts"]
    return _orders(spark, data_dir).groupBy("order_id").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


ORDER_REDELIVERY_DEDUP_SQL = """
SELECT order_id, any_value(day_time) AS day_time, any_value(amount) AS amount,
       any_value(item_count) AS item_count, any_value(user_id) AS user_id,
       any_value(order_ts) AS order_ts, count(*) AS copies
FROM shop_orders GROUP BY order_id
"""


def weighted_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: amount weighted by item count over rows with both
    values, and the number of such rows. Also registers ``weighted_avg`` for
    SQL callers."""
    ship_package(spark)
    register_weighted_avg(spark)
    o = _orders(spark, data_dir)
    both = F.col("amount").isNotNull() & F.col("item_count").isNotNull()
    return o.groupBy("day_time").agg(
        weighted_avg(F.col("amount"), F.col("item_count")).alias("weighted_avg"),
        F.count(F.when(both, 1)).alias("pairs"))


WEIGHTED_AVG_AMOUNT_SQL = """
SELECT day_time,
       CAST(sum(amount * item_count) FILTER (WHERE amount IS NOT NULL AND item_count IS NOT NULL) AS DOUBLE)
         / NULLIF(sum(item_count) FILTER (WHERE amount IS NOT NULL AND item_count IS NOT NULL), 0) AS weighted_avg,
       count(*) FILTER (WHERE amount IS NOT NULL AND item_count IS NOT NULL) AS pairs
FROM shop_orders GROUP BY day_time
"""


def idle_expiry_runs(orders: DataFrame, idle_hours: int = IDLE_HOURS,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per-user running totals that restart after ``idle_hours`` without orders.

    Two ordered scans, each chunked on order time so that a hot buyer is
    spread over many tasks. The first finds the previous order time and the
    buyer's total so far; the second numbers the runs and carries the total
    from before each run's start, which is then taken off.
    """
    order = ["order_ts", "order_id"]
    # one bounds query for both scans (the second would otherwise re-run the first)
    bounds = axis_bounds(orders, "order_ts")
    s = ordered_scan(orders, keys=["user_id"], order=order,
                     aggs=[Running("_prev_ts", "last", F.col("order_ts"), inclusive=False),
                           Running("_sum", "sum", F.col("amount")), Running("_n", "count", F.col("amount"))],
                     rows_per_chunk=rows_per_chunk, bounds=bounds)
    gap = F.unix_micros("order_ts") - F.unix_micros("_prev_ts")
    starts = F.col("_prev_ts").isNull() | (gap > F.lit(idle_hours * 3600 * 1_000_000))
    # Re-delivered copies tie on the order; only the first of them can start
    # a run, so among ties the starting row goes first and copies share a run.
    s = s.withColumn("_start", starts.cast("bigint")).withColumn("_tie", -F.col("_start"))
    before = F.struct((F.coalesce("_sum", F.lit(0)) - F.coalesce("amount", F.lit(0))).alias("sum"),
                      (F.col("_n") - F.col("amount").isNotNull().cast("bigint")).alias("n"))
    s = ordered_scan(s, keys=["user_id"], order=order + ["_tie"],
                     aggs=[Running("run_no", "sum", F.col("_start")),
                           Running("_before", "last", F.when(F.col("_start") == 1, before))],
                     rows_per_chunk=rows_per_chunk, bounds=bounds)
    return s.withColumn("running_amount", F.when(F.col("_n") > F.col("_before.n"), F.col("_sum") - F.col("_before.sum"))) \
        .drop("_prev_ts", "_sum", "_n", "_start", "_tie", "_before")


def user_totals_idle_expiry(spark: SparkSession, data_dir: str,
                            rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per buyer running order totals whose state expires after 12 idle hours."""
    o = _orders(spark, data_dir).select("order_id", "user_id", "order_ts", "amount")
    return idle_expiry_runs(o, rows_per_chunk=rows_per_chunk).select(
        "order_id", "user_id", "order_ts", "run_no", "running_amount")


USER_TOTALS_IDLE_EXPIRY_SQL = """
WITH p AS (SELECT *, lag(order_ts) OVER (PARTITION BY user_id ORDER BY order_ts, order_id) AS prev
           FROM shop_orders),
f AS (SELECT *, CASE WHEN prev IS NULL OR order_ts - prev > INTERVAL 12 HOUR THEN 1 ELSE 0 END AS st FROM p),
r AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY order_ts, order_id, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM f)
SELECT order_id, user_id, order_ts, CAST(run_no AS BIGINT) AS run_no,
       CAST(sum(amount) OVER (PARTITION BY user_id, run_no ORDER BY order_ts, order_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM r
"""
