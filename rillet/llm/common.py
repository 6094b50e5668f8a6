"""Helpers that the corpus operations share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rillet.session import scratch_path

# The six ASCII white-space characters: tab, line feed, vertical tab, form
# feed, carriage return and space.
WHITE_SPACE = "\t\n\x0b\f\r "


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Cuts lineage so that a lost executor repeats only the read, and gives the
    optimizer the true size for its choice of join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for NULL."""
    spaced = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE.strip(" "):
        spaced = F.replace(spaced, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def driver_file(path: str) -> bytes:
    """A small file that the submitting process can read, such as a vocabulary."""
    with open(path, "rb") as file:
        return file.read()


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results of whole texts stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def is_empty(df: DataFrame) -> bool:
    return len(df.take(1)) == 0


def small_side(table: DataFrame, most_bytes: int = 16 << 20) -> DataFrame:
    """A written table as a join side: broadcast if its files are small enough, else shuffled."""
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(table) if size <= most_bytes else table
