"""Hand each group of rows to a function, without one Spark group per call.

``groupBy().applyInPandas`` pays serialization and set-up per group, which
dominates when groups are small and many (one per key and window). Here the
rows are hash-partitioned on the group key and sorted within partitions, so
that each group is contiguous inside one partition. The partition streams
through one Python task, which calls the function once per whole group and
carries the unfinished last group into the next batch. Memory per task is one
batch plus the largest single group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Group = dict[str, np.ndarray]


def _starts(batch: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions where a new group begins; NULL keys equal each other."""
    new = np.zeros(len(batch), bool)
    new[0] = True
    for key in keys:
        column = batch[key]
        before = column.shift()
        new |= (column.ne(before) & ~(column.isna() & before.isna())).to_numpy(bool)
    new[0] = True
    return np.flatnonzero(new)


def _run_groups(keys: list[str], fn: Callable[[Group], tuple], names: list[str]):
    def call(batch: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        rows = [fn({name: values[a:b] for name, values in columns.items()}) for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame(rows, columns=names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            if tail is not None:
                batch = pd.concat([tail, batch], ignore_index=True)
            if len(batch):
                starts = _starts(batch, keys)
                tail = batch.iloc[starts[-1]:]
                if len(starts) > 1:
                    yield call(batch, starts)
        if tail is not None:
            yield call(tail, np.array([0, len(tail)]))
    return run


def apply_per_group(df: DataFrame, keys: list[str], fn: Callable[[Group], tuple], schema: str,
                    num_partitions: int | None = None) -> DataFrame:
    """One row per group of rows sharing ``keys``: what ``fn`` returns for the whole group.

    ``fn`` gets the group's columns as arrays by name, and returns the values
    of one row of ``schema`` (DDL). It must not rely on row order.
    """
    parts = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    names = StructType.fromDDL(schema).names
    return parts.sortWithinPartitions(*keys).mapInPandas(_run_groups(keys, fn, names), schema)
