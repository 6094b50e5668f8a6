"""Named Parquet tables under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push down to the scan.

    The tables hold UTC times, so this also sets the session's clock to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
