"""Member dimension, as-of joins and changelogs."""

import datetime as dt

import pytest

from rillet.operators.asof import asof_join


def test_asof_ties_and_misses(spark):
    t = dt.datetime(2024, 3, 1, 12)
    probe = spark.createDataFrame([(1, 7, t), (2, 7, t - dt.timedelta(days=1)), (3, None, t), (4, 8, t)],
                                  "action_id long, user_id long, action_ts timestamp")
    versions = spark.createDataFrame(
        [(10, 7, 20, t), (11, 7, 30, t), (12, 7, 40, t + dt.timedelta(seconds=1))],
        "version_id long, user_id long, age int, valid_from timestamp")
    got = {r["action_id"]: r["age"] for r in asof_join(
        probe, versions, key="user_id", probe_time="action_ts", probe_id="action_id",
        version_time="valid_from", version_tiebreak="version_id", version_cols=["age"],
        rows_per_chunk=1).collect()}
    # a version at the probe's time applies; equal times go to the higher version id
    assert got == {1: 30, 2: None, 3: None, 4: None}
