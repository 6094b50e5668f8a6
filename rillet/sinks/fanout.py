"""One computed result, several outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def write_many(df: DataFrame, writers: list[Callable[[DataFrame], None]]) -> None:
    """Compute ``df`` once (persisted, spilling to disk if needed) and hand it to
    every writer; usable as a batch step or inside ``foreachBatch``."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for write in writers:
            write(df)
    finally:
        df.unpersist()
