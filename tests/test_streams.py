"""Streaming jobs: resumed streams, upserts and windows equal the batch results."""


from rillet.plans import orders, sensors, streams
from tests.conftest import assert_same, duck


def test_alert_stream_resumed_equals_batch(spark, small_dir):
    assert_same(streams.sensor_alert_stream_resume(spark, small_dir),
                duck(small_dir, sensors.TEMPERATURE_JUMP_ALERT_SQL))


def test_member_append_stream(spark, small_dir):
    assert_same(streams.member_jdbc_append(spark, small_dir), duck(small_dir, streams.MEMBER_JDBC_APPEND_SQL))


def test_daily_totals_stream(spark, small_dir):
    assert_same(streams.daily_amount_running_totals(spark, small_dir),
                duck(small_dir, streams.DAILY_AMOUNT_RUNNING_TOTALS_SQL))


def test_net_amount_upsert_stream(spark, small_dir):
    assert_same(streams.net_amount_by_day_upsert(spark, small_dir), duck(small_dir, orders.NET_AMOUNT_BY_DAY_SQL))


def test_word_count_stream_exact_watermark(spark, small_dir):
    assert_same(streams.word_count_stream(spark, small_dir), duck(small_dir, streams.WORD_COUNT_STREAM_SQL))


def test_changelog_sum_ends_at_batch_total(spark, small_dir):
    from pyspark.sql import functions as F
    s = streams.daily_net_amount_changelog_sum(spark, small_dir, rows_per_chunk=100)
    last = s.groupBy("day_time").agg(
        F.max_by("total_gmv", F.struct("event_ts", "is_add", "order_id", "coupon_id",
                                       F.signum("delta") * F.col("total_gmv"))).alias("total_gmv"))
    final = {r["day_time"]: r["total_gmv"] for r in last.collect()}
    want = {r["day_time"]: r["total_gmv"] for r in orders.net_amount_by_day(spark, small_dir).collect()}
    assert final == want


def test_changelog_sum_equals_a_plain_window(spark, small_dir):
    from pyspark.sql import Window, functions as F
    log = streams.order_coupon_join_changelog(spark, small_dir)
    sign = F.when(F.col("is_add"), 1).otherwise(-1)
    delta = sign * (F.col("amount") - F.col("coupon_amount"))
    so_far = Window.partitionBy("day_time").orderBy("event_ts", "event_order", "order_id", "coupon_id", "is_add") \
        .rowsBetween(Window.unboundedPreceding, 0)
    held = F.sum(F.when(delta.isNotNull(), sign).otherwise(0)).over(so_far)
    want = log.select("event_ts", "day_time", "is_add", "order_id", "coupon_id", delta.alias("delta"),
                      F.when(held > 0, F.sum(delta).over(so_far)).alias("total_gmv"))
    got = streams.daily_net_amount_changelog_sum(spark, small_dir, rows_per_chunk=100)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_join_changelog_retracts_padded_rows(spark, small_dir):
    log = streams.order_coupon_join_changelog(spark, small_dir)
    retracts = log.where("NOT is_add").count()
    padded_adds = log.where("is_add AND coupon_id IS NULL").count()
    plain = orders.order_coupon_left_join(spark, small_dir).where("coupon_id IS NULL").count()
    assert padded_adds - retracts == plain


def test_stateful_join_changelog_equals_batch_form(spark, small_dir):
    cols = ["event_ts", "event_order", "is_add", "order_id", "day_time", "amount", "coupon_id", "coupon_amount"]
    stream = streams.order_coupon_join_changelog_stream(spark, small_dir).select(*cols)
    batch = streams.order_coupon_join_changelog(spark, small_dir).select(*cols)
    assert stream.exceptAll(batch).count() == 0
    assert batch.exceptAll(stream).count() == 0


def test_keyed_profile_stream_equals_batch(spark, small_dir):
    assert_same(streams.sensor_keyed_profile_stream(spark, small_dir),
                duck(small_dir, sensors.SENSOR_KEYED_PROFILE_SQL))


def test_idle_expiry_stream_equals_batch(spark, small_dir):
    assert_same(streams.user_totals_idle_expiry_stream(spark, small_dir),
                duck(small_dir, orders.USER_TOTALS_IDLE_EXPIRY_SQL))


def test_late_side_output_stream_equals_batch(spark, small_dir):
    assert_same(streams.sensor_late_side_output_stream(spark, small_dir),
                duck(small_dir, sensors.SENSOR_LATE_SIDE_OUTPUT_SQL))


def test_join_state_ttl_keeps_result_when_bound_holds(spark, small_dir):
    # coupons arrive at most a few hours after their order, so a 12 h TTL changes nothing
    cols = ["event_ts", "event_order", "is_add", "order_id", "day_time", "amount", "coupon_id", "coupon_amount"]
    stream = streams.order_coupon_join_changelog_stream(spark, small_dir, state_ttl_hours=12).select(*cols)
    batch = streams.order_coupon_join_changelog(spark, small_dir).select(*cols)
    assert stream.exceptAll(batch).count() == 0
    assert batch.exceptAll(stream).count() == 0


def test_running_count_goes_on_after_a_restart(spark, small_dir):
    assert_same(streams.sensor_running_count_stream(spark, small_dir),
                duck(small_dir, sensors.SENSOR_RUNNING_COUNT_GLOBAL_SQL))


def test_streamed_windows_equal_the_batch_result(spark, small_dir):
    assert_same(streams.sensor_stream_batch_parity(spark, small_dir),
                duck(small_dir, streams.SENSOR_STREAM_BATCH_PARITY_SQL))


def test_stragglers_fire_their_window_again(spark, small_dir):
    fired = spark.read.parquet(streams.late_data_stream(spark, small_dir)["fired"])
    got = fired.select("trigger_rec_id", "readings", "best.rec_id", "best.temperature")
    want = sensors.sensor_window_refire_emissions(spark, small_dir).where("trigger_rec_id is not null") \
        .select("trigger_rec_id", "readings", "min_rec_id", "temperature")
    assert not want.isEmpty()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_stream_takes_up_only_open_windows_and_those_with_stragglers(spark, odd_dir, monkeypatch):
    scanned, stored, ordered_scan, append = [], [], streams.ordered_scan, streams.FoldedTable.append
    monkeypatch.setattr(streams, "ordered_scan", lambda rows, **how: scanned.append(rows.count()) or ordered_scan(rows, **how))
    monkeypatch.setattr(streams.FoldedTable, "append", lambda self, rows, n: stored.append(rows.count()) or append(self, rows, n))
    out = streams.late_data_stream(spark, odd_dir)
    windows = spark.read.parquet(out["windows"]).count()
    assert 0 < sum(scanned) < windows / 10 and 0 < sum(stored) < windows / 10
    fired = spark.read.parquet(out["fired"]).select("trigger_rec_id", "readings", "best.rec_id", "best.temperature")
    want = sensors.sensor_window_refire_emissions(spark, odd_dir).where("trigger_rec_id is not null") \
        .select("trigger_rec_id", "readings", "min_rec_id", "temperature")
    assert fired.exceptAll(want).isEmpty() and want.exceptAll(fired).isEmpty()


def test_actions_meet_the_dimension_as_last_read(spark, small_dir):
    assert_same(streams.action_enrich_topic_stream(spark, small_dir),
                duck(small_dir, streams.ACTION_ENRICH_TOPIC_STREAM_SQL))


def _state_operators(spark, monkeypatch, job, data_dir):
    runs, run_replays = [], streams.run_replays
    monkeypatch.setattr(streams, "run_replays", lambda *args: runs.append(run_replays(*args)))
    job(spark, data_dir)
    return [run.lastProgress["stateOperators"] for run in runs]


def test_join_makes_no_call_per_order(spark, small_dir, monkeypatch):
    assert _state_operators(spark, monkeypatch, streams.order_coupon_join_changelog_stream, small_dir) == [[]]


def test_totals_make_no_call_per_buyer(spark, small_dir, monkeypatch):
    assert _state_operators(spark, monkeypatch, streams.user_totals_idle_expiry_stream, small_dir) == [[]]
