"""Builders for small input tables used by the golden tests."""

from __future__ import annotations

import os
import tempfile

import pandas as pd


def table_dir(spark, tables: dict[str, tuple[list, str]]) -> str:
    """Write each (rows, DDL schema) as ``<name>.parquet`` in a new folder."""
    folder = tempfile.mkdtemp(prefix="rillet-fixture-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def sensor_lines(spark, lines: list[str], start_ts: str = "2024-03-01 00:00:00") -> str:
    """A sensor_lines table with one row per line, offsets 0, 1, 2, ..."""
    base = pd.Timestamp(start_ts)
    rows = [(i, 0, (base + pd.Timedelta(seconds=i)).to_pydatetime(), line)
            for i, line in enumerate(lines)]
    return table_dir(spark, {"sensor_lines": (
        rows, "rec_id long, topic_partition int, arrival_ts timestamp, line string")})
