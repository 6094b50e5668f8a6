"""Stream-to-table lookups with a refreshed dimension.

Each micro-batch is joined to a dimension DataFrame that is loaded,
persisted and reused until it is older than ``ttl_seconds`` (the lookup
cache); then it is loaded again, so changes in the dimension reach the
stream within one TTL. Spark broadcasts the dimension if it is small enough.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame


DEFAULT_TTL_SECONDS = 600


class RefreshingDimension:
    """A dimension table reloaded at most once per ``ttl_seconds``."""

    def __init__(self, load: Callable[[], DataFrame], ttl_seconds: float = DEFAULT_TTL_SECONDS,
                 clock: Callable[[], float] = time.monotonic):
        self.load = load
        self.ttl = ttl_seconds
        self.clock = clock
        self.loaded_at = None
        self.loads = 0
        self._df = None

    def get(self) -> DataFrame:
        now = self.clock()
        if self._df is None or now - self.loaded_at >= self.ttl:
            if self._df is not None:
                self._df.unpersist()
            self._df = self.load().persist(StorageLevel.MEMORY_AND_DISK)
            self.loaded_at = now
            self.loads += 1
        return self._df

    def release(self) -> None:
        """Free the dimension when the stream has ended; a later :meth:`get` loads it again."""
        if self._df is not None:
            self._df.unpersist()
            self._df = None


def lookup_enricher(dimension: RefreshingDimension, on: str | list[str], how: str,
                    where: Column | None, write: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function: join the batch to the current dimension,
    filter, and hand the result to ``write(df, batch_id)``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        out = batch.join(dimension.get(), on, how)
        if where is not None:
            out = out.where(where)
        write(out, batch_id)
    return run
