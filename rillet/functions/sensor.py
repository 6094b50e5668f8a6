"""Parsing of raw sensor lines ``<id>,<epoch seconds>,<temperature>``.

A line is a valid reading when it has exactly three comma-separated
fields which, with surrounding blanks removed, give a non-empty id (case
kept), epoch seconds as an integer that a timestamp can hold, and a finite decimal
temperature. Everything else (``;`` separators, missing or extra fields,
``n/a``, ``17xx`` seconds, empty lines) is invalid and is kept aside by
callers that quarantine it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_COLUMNS = ["id", "ts_seconds", "temperature"]

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)$"
# The last second that a timestamp, counted in microseconds, can hold.
LAST_SECOND = 9_223_372_036_854


def parse_sensor_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``ts_seconds``, ``temperature`` and ``is_valid`` to each line.

    The parsed columns are meaningful only where ``is_valid`` is true (use
    :func:`sensor_readings` for valid readings alone). They are not wrapped in
    per-column conditions: repeating the validity test in every column makes
    the generated code too large to be compiled well.
    """
    # made by a generator of one row, or Spark would split the line again for each field and filter
    parts = df.select("*", F.explode_outer(F.array(F.split(F.col(line_col), ",", -1))).alias("_f"))
    fields = parts.withColumns({
        "_n": F.size("_f"),
        "_id": F.trim(F.get(F.col("_f"), 0)),
        "_sec": F.trim(F.get(F.col("_f"), 1)),
        "_deg": F.trim(F.get(F.col("_f"), 2)),
    }).withColumn("_tmp", F.when(F.col("_deg").rlike(_DECIMAL), F.col("_deg").try_cast("double")))
    fields = fields.withColumn("_secv", F.when(F.col("_sec").rlike(_INTEGER), F.col("_sec").try_cast("bigint")))
    valid = F.coalesce(
        F.col(line_col).isNotNull() & (F.col("_n") == 3) & (F.length("_id") > 0)
        & (F.abs("_secv") <= LAST_SECOND) & F.col("_tmp").isNotNull() & ~F.isnan("_tmp")
        & (F.abs("_tmp") != F.lit(float("inf"))),
        F.lit(False))
    return (fields.withColumn("is_valid", valid)
            .withColumnsRenamed({"_id": "id", "_secv": "ts_seconds", "_tmp": "temperature"})
            .drop("_f", "_n", "_sec", "_deg"))


def sensor_readings(lines: DataFrame) -> DataFrame:
    """Valid readings only: rec_id, topic_partition, arrival_ts, id, ts_seconds, temperature."""
    return (parse_sensor_lines(lines)
            .where("is_valid")
            .select("rec_id", "topic_partition", "arrival_ts", *READING_COLUMNS))
