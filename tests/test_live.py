"""Streams over several topics, keyed state that expires, and tables folded from micro-batches."""

import datetime as dt
import json
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from tests.helpers import table_dir
from rillet.plans import live
from rillet.session import scratch_path
from rillet.streaming.activity import ACTIVITY_SCHEMA, SensorActivity
from rillet.streaming.replay import Replay, far_row, run_replays, run_until_drained
from rillet.streaming.state import with_state
from rillet.streaming.temporal_join import _Matcher, temporal_join_stream
from rillet.streaming.windows import closed_windows, with_window_end

START = dt.datetime(2024, 3, 1)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def grown(spark, path: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


# What must, and what may, be counted in each window of the dashboard.
LIVE_WINDOW_BOUNDS_SQL = """
WITH a AS (
  SELECT 'a' AS kind, action_ts AS ts, max(action_ts) OVER (ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM user_actions
  UNION ALL
  SELECT 'o', order_ts, max(order_ts) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM (SELECT DISTINCT order_id, order_ts FROM shop_orders)),
w AS (SELECT *, to_timestamp(floor(epoch_us(ts) / 10000000) * 10 + 10) AS window_end FROM a)
SELECT window_end, count(*) FILTER (kind = 'a') AS most_actions, count(*) FILTER (kind = 'o') AS most_orders,
       count(*) FILTER (kind = 'a' AND NOT coalesce(latest - INTERVAL 5 SECOND >= window_end, false)) AS least_actions,
       count(*) FILTER (kind = 'o' AND NOT coalesce(latest - INTERVAL 5 SECOND >= window_end, false)) AS least_orders
FROM w GROUP BY window_end
"""


def test_live_windows_hold_all_that_was_in_time_once(spark, odd_dir):
    found = live.shop_live_windows(spark, odd_dir).toPandas()
    assert not found["window_end"].duplicated().any()
    bounds = duck(odd_dir, LIVE_WINDOW_BOUNDS_SQL)
    bounds["window_end"] = bounds["window_end"].dt.tz_localize(None)
    both = bounds.merge(found, how="outer", on="window_end").fillna(0)
    for kind in ("actions", "orders"):
        assert both[kind].between(both[f"least_{kind}"], both[f"most_{kind}"]).all()


def test_closed_windows_leave_the_state(spark):
    rows = spark.range(5000).select("id", F.timestamp_seconds(F.lit(1_709_251_200) + F.col("id") * 10).alias("ts"))
    replay = Replay(rows, "id", "bounded", far_row(rows, "ts"))
    windows = closed_windows(with_window_end(replay.stream(), "ts", 10, 5), [F.count("*").alias("n")], 10)
    out = scratch_path(spark, "bounded-out")
    last = run_replays(windows.writeStream.format("parquet").option("path", out), scratch_path(spark, "bounded-ckpt"), replay)
    assert spark.read.parquet(out).agg(F.count("*"), F.sum("n")).first()[:] == (5000, 5000)
    assert last.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= 1


@pytest.mark.parametrize("name,sql", [
    ("department_head_workload", live.DEPARTMENT_HEAD_WORKLOAD_SQL), ("member_history", live.MEMBER_HISTORY_SQL),
    ("user_sessions", live.USER_SESSIONS_SQL), ("sensor_recent_activity_stream", live.SENSOR_RECENT_ACTIVITY_SQL)])
def test_equals_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(live, name)(spark, odd_dir), duck(odd_dir, sql))


def test_temporal_join_waits_for_versions_that_arrive_late_but_in_time(spark):
    probes, versions = scratch_path(spark, "probes"), scratch_path(spark, "versions")
    p_schema, v_schema = "id long, key long, ts timestamp, came timestamp", "price long, key long, valid timestamp, came timestamp"
    grown(spark, probes, [(1, 7, at(100), at(100)), (2, 8, at(100), at(101)), (3, None, at(100), at(101))], p_schema)
    grown(spark, versions, [(10, 7, at(0), at(0))], v_schema)
    joined = temporal_join_stream(
        spark.readStream.schema(p_schema).parquet(probes), spark.readStream.schema(v_schema).parquet(versions),
        key="key", probe_time="ts", probe_arrival="came", version_time="valid", version_arrival="came", version_rank="price",
        probe_cols=["id"], version_cols=["price"], delay="60 seconds", spread=2)
    out, checkpoint = scratch_path(spark, "priced"), scratch_path(spark, "priced-ckpt")

    def run() -> list:
        run_until_drained(joined.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                          .trigger(availableNow=True).start())
        return sorted(tuple(r) for r in spark.read.schema("id long, price long").parquet(out).collect())

    assert run() == []
    # valid from second 90, known at second 130; then both streams move on, and an old probe comes
    grown(spark, versions, [(20, 7, at(90), at(130)), (0, None, None, at(900))], v_schema)
    grown(spark, probes, [(4, 7, at(50), at(130)), (0, None, None, at(900))], p_schema)
    assert run() == [(1, 20), (4, 10)]


class KeptList:
    """List state in memory."""

    def __init__(self) -> None:
        self.entries = []

    def appendList(self, entries: list) -> None:
        self.entries += entries

    def get(self) -> list:
        return self.entries

    def clear(self) -> None:
        self.entries = []


def test_waiting_probes_share_entries_of_the_state():
    states, timers = {}, []
    matcher = _Matcher()
    matcher.init(SimpleNamespace(getListState=lambda name, schema: states.setdefault(name, KeptList()), registerTimer=timers.append))
    # times in microseconds; every probe comes twice, and one text holds quotes, a line break and letters beyond ASCII
    probes = [(5_000_000 + i // 2 % 3, json.dumps({"id": i // 2})) for i in range(2400)] + [(9_000_000, '{"name":"Gr\\"ü\\nße 石"}')] * 2
    rows = pd.DataFrame([("probe", at, 0, row) for at, row in probes] + [("version", 4_000_000, 1, "old"), ("version", 5_000_001, 2, "new")],
                        columns=["side", "at", "rank", "row"])

    def watermark(ms: int) -> SimpleNamespace:
        return SimpleNamespace(getCurrentWatermarkInMs=lambda: ms)

    assert list(matcher.handleInputRows(("7", 0), iter([rows]), watermark(0))) == []
    assert 0 < len(states["waiting"].entries) < 10 and timers == [5001]
    found = []
    for ms in (6000, 10_000):
        found += pd.concat(matcher.handleExpiredTimer(("7", 0), watermark(ms), None)).itertuples(index=False, name=None)
    assert sorted(found) == sorted((row, "old" if at < 5_000_001 else "new") for at, row in probes)
    assert timers == [5001, 9001] and states["waiting"].entries == []


def test_activity_state_survives_restarts_and_expires(spark):
    source, out, checkpoint = (scratch_path(spark, f"activity-{x}") for x in ("in", "out", "ckpt"))
    schema = "rec_id long, id string, arrival_ts timestamp, temperature double"
    hour = 3600

    def run(rows: list) -> tuple[dict, int]:
        grown(spark, source, rows, schema)
        stream = spark.readStream.schema(schema).parquet(source).withWatermark("arrival_ts", "1 minute")
        seen = {}

        def keep(batch, batch_id) -> None:
            seen.update({r.id: (r.readings, r.last_temperatures, dict(r.readings_by_day)) for r in batch.collect()})

        query = with_state(stream, ["id"], SensorActivity(idle_hours=30, days_kept=2, latest_kept=2), ACTIVITY_SCHEMA,
                           "update", "EventTime").writeStream.outputMode("update").foreachBatch(keep) \
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        run_until_drained(query)
        return seen, query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"]

    found, before = run([(1, "a", at(0), 1.0), (2, "a", at(5), 2.0), (3, "b", at(0), 9.0)])
    assert found == {"a": (2, [1.0, 2.0], {"2024-03-01": 2}), "b": (1, [9.0], {"2024-03-01": 1})}
    assert run([(4, "a", at(25 * hour), 3.0)])[0] == {"a": (3, [2.0, 3.0], {"2024-03-01": 2, "2024-03-02": 1})}
    # the first day is removed from the map, its readings stay in the total
    assert run([(5, "a", at(49 * hour), 4.0)])[0] == {"a": (4, [3.0, 4.0], {"2024-03-02": 1, "2024-03-03": 1})}
    # after a pause of more than 30 hours a starts anew; b, long silent, has no state any more
    found, after = run([(6, "a", at(90 * hour), 5.0)])
    assert found == {"a": (1, [5.0], {"2024-03-04": 1})}
    assert after < before


def test_sessions_unite_and_keep_ties_together(spark):
    times = [0, 0, 0, 1800, 3601, 3601, 9000]  # a pause of exactly the gap goes on
    spans = spark.createDataFrame([(1, at(t), at(t), 1, 0, 0, 5) for t in times], live.SESSION_SCHEMA)
    once = live.merged_sessions(spans)
    assert sorted((r.session_start, r.session_end, r.actions, r.amount) for r in once.collect()) == [
        (at(0), at(1800), 4, 20), (at(3601), at(3601), 2, 10), (at(9000), at(9000), 1, 5)]
    # a late order joins the first two
    late = live.merged_sessions(spark.createDataFrame([(1, at(2700), at(2700), 0, 1, 0, 0)], live.SESSION_SCHEMA))
    assert sorted((r.session_start, r.session_end, r.actions, r.orders) for r in live.merged_sessions(once.union(late)).collect()) == [
        (at(0), at(3601), 6, 1), (at(9000), at(9000), 1, 0)]


def test_members_history_periods(spark):
    rows = [(1, 5, "a", 30, 1.0, at(10)), (2, 5, "b", None, None, at(5)), (2, 5, "b", None, None, at(5)), (3, 5, None, 31, 2.0, at(20))]
    folder = table_dir(spark, {"member_updates": (rows, live.MEMBER_CHANGE_SCHEMA)})
    found = sorted(live.member_history(spark, folder).collect(), key=lambda r: r.change_id)
    assert [(r.change_id, r.valid_from, r.valid_to, r.is_current) for r in found] == [
        (1, at(10), at(10), False), (2, at(10), at(20), False), (3, at(20), None, True)]
