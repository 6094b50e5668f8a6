"""Order and coupon jobs: the small join fixture and agreement with SQL."""

import pytest

from rillet.functions.user_functions import register_weighted_avg
from rillet.plans import orders
from tests.conftest import assert_same, duck
from tests.helpers import table_dir

ORDER_SCHEMA = "order_id long, day_time string, amount long, item_count int, user_id long, order_ts timestamp"
COUPON_SCHEMA = "coupon_id long, order_id long, coupon_amount long, issued_ts timestamp"


def test_net_amount_fixture(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1)
    d = table_dir(spark, {
        "shop_orders": ([(1, "d1", 100, 1, 1, t), (2, "d1", 50, 1, 1, t), (3, "d2", 70, 1, 2, t)], ORDER_SCHEMA),
        "order_coupons": ([(1, 1, 10, t), (2, 1, 5, t)], COUPON_SCHEMA),
    })
    got = {r["day_time"]: r["total_gmv"] for r in orders.net_amount_by_day(spark, d).collect()}
    assert got == {"d1": 185, "d2": None}


@pytest.mark.parametrize("name", [
    "order_coupon_left_join", "net_amount_by_day", "coupon_orphans", "order_redelivery_dedup",
    "weighted_avg_amount", "user_totals_idle_expiry"])
def test_matches_sql(spark, small_dir, name):
    assert_same(getattr(orders, name)(spark, small_dir), duck(small_dir, getattr(orders, name.upper() + "_SQL")))


def test_idle_expiry_odd_rows_many_chunks(spark, odd_dir):
    assert_same(orders.user_totals_idle_expiry(spark, odd_dir, rows_per_chunk=200),
                duck(odd_dir, orders.USER_TOTALS_IDLE_EXPIRY_SQL))


def test_sql_aggregate_agrees_with_native(spark, small_dir):
    register_weighted_avg(spark)
    spark.read.parquet(f"{small_dir}/shop_orders.parquet").createOrReplaceTempView("_orders")
    via_sql = {r[0]: r[1] for r in spark.sql(
        "SELECT day_time, weighted_avg(amount, item_count) FROM _orders GROUP BY day_time").collect()}
    native = {r["day_time"]: r["weighted_avg"] for r in orders.weighted_avg_amount(spark, small_dir).collect()}
    assert via_sql.keys() == native.keys()
    for k in native:
        assert (via_sql[k] is None and native[k] is None) or abs(via_sql[k] - native[k]) < 1e-9
