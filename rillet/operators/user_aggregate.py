"""Aggregates written by users in Python that run in parts, like Spark's own.

A user aggregate says how to begin (``create``), take in rows (``add``), unite two
parts (``merge``) and end (``result``). Every task first reduces its own rows to one
accumulator per key; only accumulators are shuffled and merged. So a key that
holds a third of all rows is spread over all tasks, and no group is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame

from rillet.session import ship_package

KEYS_HELD = 100_000


class UserAggregate:
    """Base of user aggregates. An accumulator is a tuple with the fields of ``accumulator`` (a DDL schema)."""

    accumulator: str
    returns: str

    def create(self) -> tuple:
        raise NotImplementedError

    def add(self, acc: tuple, rows: pd.DataFrame) -> tuple:
        raise NotImplementedError

    def merge(self, acc: tuple, other: tuple) -> tuple:
        raise NotImplementedError

    def result(self, acc: tuple) -> tuple:
        raise NotImplementedError


def _key_of(values: tuple) -> tuple:
    """NULL keys are equal to each other, as in ``groupBy``."""
    return tuple(None if pd.isna(v) else v for v in values)


def aggregate_by_key(df: DataFrame, keys: list[str], inputs: list[str], aggregate: UserAggregate,
                     keys_held: int = KEYS_HELD) -> DataFrame:
    """One row per key with the aggregate's result over the key's rows of ``inputs``.

    NULL keys form a group of their own. A task that meets more than ``keys_held``
    keys passes on what it has and goes on with new accumulators. An empty table
    gives no rows.
    """
    ship_package(df.sparkSession)
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    acc_names = [field.split()[0] for field in aggregate.accumulator.split(", ")]
    result_names = [field.split()[0] for field in aggregate.returns.split(", ")]

    def rows_of(groups: dict[tuple, tuple], names: list[str]) -> pd.DataFrame:
        return pd.DataFrame([(*key, *values) for key, values in groups.items()], columns=[*keys, *names], dtype=object)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: dict[tuple, tuple] = {}
        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False, sort=False):
                key = _key_of(key)
                groups[key] = aggregate.add(groups.get(key) or aggregate.create(), rows[inputs])
            if len(groups) > keys_held:
                yield rows_of(groups, acc_names)
                groups = {}
        yield rows_of(groups, acc_names)

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # sorted by key, so a key is finished when the next one comes
        at, acc, done = None, None, {}
        for row in chain.from_iterable(batch.itertuples(index=False, name=None) for batch in batches):
            key, part = _key_of(row[:len(keys)]), row[len(keys):]
            if acc is not None and key == at:
                acc = aggregate.merge(acc, part)
                continue
            if acc is not None:
                done[at] = aggregate.result(acc)
            at, acc = key, part
            if len(done) > keys_held:
                yield rows_of(done, result_names)
                done = {}
        if acc is not None:
            done[at] = aggregate.result(acc)
        yield rows_of(done, result_names)

    parts = df.select(*keys, *inputs).mapInPandas(reduce, f"{key_schema}, {aggregate.accumulator}")
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(unite, f"{key_schema}, {aggregate.returns}")
