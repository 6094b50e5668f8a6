"""Message decoding edge cases and message jobs against their SQL."""

import pytest
from rillet.plans import messages
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("name", [
    "topic_json_source", "file_json_scan", "json_topic_relay", "message_decode_quarantine",
    "nested_tumble_sum", "multi_sink_windows", "message_event_time_window",
    "message_department_enrich", "department_daily_activity"])
def test_matches_sql(spark, small_dir, name):
    assert_same(getattr(messages, name)(spark, small_dir), duck(small_dir, getattr(messages, name.upper() + "_SQL")))


def test_event_window_odd_rows_many_chunks(spark, odd_dir):
    assert_same(messages.message_event_time_window(spark, odd_dir, rows_per_chunk=300),
                duck(odd_dir, messages.MESSAGE_EVENT_TIME_WINDOW_SQL))





def test_processing_time_sums_cover_every_message(spark, small_dir):
    from pyspark.sql import functions as F
    out = messages.processing_time_window_sum(spark, small_dir)
    total = out.agg(F.sum("sum_d_id")).first()[0]
    want = duck(small_dir, "SELECT sum(d_id) AS s FROM (" + messages.NESTED_TUMBLE_SUM_SQL + ")")
    assert total == int(want["s"][0])
