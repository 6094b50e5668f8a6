"""A declared script run as one streaming job: the message topic feeds a
processing-time window sum and the text topic feeds a token split stamped
in epoch milliseconds, each into its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.messages import decode_messages
from rillet.functions.user_functions import register_epoch_millis
from rillet.session import scratch_path
from rillet.sources.tables import read_table
from rillet.streaming.replay import replay_stream
from rillet.streaming.runner import SinkTable, SourceTable, run_script

# Token split as a SQL function, for scripts: single-space separators,
# trailing empty tokens dropped.
SPLIT_TOKENS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION split_tokens(s STRING) RETURNS ARRAY<STRING> RETURN
  CASE WHEN s IS NULL THEN NULL
       WHEN s <> '' AND regexp_replace(s, ' +$', '') = '' THEN array()
       ELSE split(regexp_replace(s, ' +$', ''), ' ', -1) END
"""

WINDOW_INSERT = """
SELECT d_id, window.start, window.end, sum(CAST(d_id AS BIGINT))
FROM messages WHERE d_id IS NOT NULL
GROUP BY d_id, window(kafka_ts, '10 seconds')
"""

TOKEN_INSERT = """
SELECT line_id, str, pos + 1, token, length(token), epoch_millis(event_ts)
FROM (SELECT *, split_tokens(str) AS toks FROM lines) LATERAL VIEW OUTER posexplode(toks) t AS pos, token
"""


def _replayed(spark: SparkSession, df: DataFrame, label: str):
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return lambda s: replay_stream(s, path, df.schema)


def sql_script_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare two topic sources and two sinks (sinks after the inserts that
    use them), start both inserts as one job and return the token output."""
    register_epoch_millis(spark)
    spark.sql(SPLIT_TOKENS_FUNCTION)
    messages = read_table(spark, data_dir, "dept_messages")
    lines = read_table(spark, data_dir, "text_lines").select("line_id", "event_ts", "str")
    msg_stream = _replayed(spark, messages, "script-messages")
    line_stream = _replayed(spark, lines, "script-lines")
    window_out, token_out = scratch_path(spark, "script-windows"), scratch_path(spark, "script-tokens")
    tables = [
        SourceTable("messages", lambda s: decode_messages(msg_stream(s))),
        SourceTable("lines", line_stream),
        SinkTable("window_sink", window_out,
                  "d_id INT, start_time TIMESTAMP, end_time TIMESTAMP, sum_d_id BIGINT", mode="update"),
        SinkTable("token_sink", token_out,
                  "line_id BIGINT, str STRING, pos INT, newWord STRING, newLength INT, proc_time BIGINT",
                  options={"compression": "zstd"}),  # each token repeats its line's text
    ]
    inserts = [("window_sink", WINDOW_INSERT), ("token_sink", TOKEN_INSERT)]
    paths = run_script(spark, tables, inserts, scratch_path(spark, "script-ckpt"))
    return spark.read.parquet(paths["token_sink"])


def script_window_output(spark: SparkSession, path: str) -> DataFrame:
    """Final window rows of the script's update-mode sink (latest batch per window)."""
    df = spark.read.parquet(path)
    best = F.max_by("sum_d_id", "batch_id")
    return df.groupBy("d_id", "start_time", "end_time").agg(best.alias("sum_d_id"))
