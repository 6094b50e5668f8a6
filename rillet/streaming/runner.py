"""Run a set of declared tables and insert statements as streaming queries.

A script is a list of table declarations and a list of inserts
``(sink_name, select_sql)``. All declarations are registered before any
insert starts, so a sink may be declared after the insert that uses it.
Sources become streaming temporary views; each insert's SELECT runs as its
own streaming query whose columns are matched to the sink by position.
Inserts over a common source share its declaration but keep separate
checkpoints; when several outputs must come from one computed result, use
:func:`rillet.sinks.fanout.write_many` inside one ``foreachBatch`` instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.streaming.replay import run_until_drained


@dataclass
class SourceTable:
    """A streaming source: ``build(spark)`` returns the streaming DataFrame."""

    name: str
    build: Callable[[SparkSession], DataFrame]


@dataclass
class SinkTable:
    """A file sink with a declared schema. ``mode`` is ``append`` (file sink)
    or ``update`` (every micro-batch's changed rows kept per batch, for
    unwindowed or processing-time aggregates)."""

    name: str
    path: str
    schema: str
    format: str = "parquet"
    mode: str = "append"
    options: dict = field(default_factory=dict)


def _positional(df: DataFrame, schema: StructType) -> DataFrame:
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"insert has {len(df.columns)} columns, sink has {len(schema.fields)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, schema.fields)])


def run_script(spark: SparkSession, tables: list, inserts: list[tuple[str, str]],
               checkpoint_root: str) -> dict[str, str]:
    """Declare every table, then start every insert; wait until all drain.
    Returns sink name to output path."""
    sinks = {t.name: t for t in tables if isinstance(t, SinkTable)}
    for t in tables:
        if isinstance(t, SourceTable):
            t.build(spark).createOrReplaceTempView(t.name)
    queries = []
    for i, (sink_name, sql) in enumerate(inserts):
        sink = sinks[sink_name]
        schema = StructType.fromDDL(sink.schema)
        df = _positional(spark.sql(sql), schema)
        writer = df.writeStream.option("checkpointLocation", f"{checkpoint_root}/insert-{i}")
        if sink.mode == "append":
            writer = writer.format(sink.format).options(**sink.options).option("path", sink.path)
        else:
            path = sink.path

            def keep_batch(batch: DataFrame, batch_id: int, _path=path, _fmt=sink.format) -> None:
                batch.write.mode("overwrite").format(_fmt).save(f"{_path}/batch_id={batch_id}")
            writer = writer.outputMode("update").foreachBatch(keep_batch)
        queries.append(writer.trigger(availableNow=True).start())
    for q in queries:
        run_until_drained(q)
    return {name: s.path for name, s in sinks.items()}
