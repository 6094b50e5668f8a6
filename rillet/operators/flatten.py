"""Nested columns as flat ones, named by their path."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def _leaves(value: Column, path: str, kind: DataType, positions: Mapping[str, int], default: int) -> Iterator[tuple[str, Column]]:
    if isinstance(kind, StructType) and kind.fields:
        for field in kind.fields:
            yield from _leaves(value.getField(field.name), f"{path}.{field.name}", field.dataType, positions, default)
    elif isinstance(kind, ArrayType) and positions.get(path, default):
        for i in range(positions.get(path, default)):
            yield from _leaves(F.get(value, i), f"{path}[{i + 1}]", kind.elementType, positions, default)
    else:
        yield path, value


def flatten(df: DataFrame, positions: int | Mapping[str, int] = 0) -> DataFrame:
    """Every leaf of every column as a column of its own: ``a.b`` for fields, ``a.c[1]`` for array elements, counted from 1.

    ``positions`` says how many elements of each array become columns: one number for
    all, or one per path (``{"a.c": 3, "a.c[1].d": 2}``); other arrays, and maps, stay
    whole. Missing elements and fields of a NULL struct are NULL. Where two columns
    would have the same name, such as a column ``a.b`` beside a struct ``a`` with a
    field ``b``, the later one gets ``#2`` after it, and so on; names that differ only
    in case count as the same.
    """
    given, default = (positions, 0) if isinstance(positions, Mapping) else ({}, positions)
    seen: dict[str, int] = {}
    columns = []
    by_place = df.toDF(*[f"c{i}" for i in range(len(df.columns))])  # names may be ambiguous
    for i, field in enumerate(df.schema.fields):
        for path, value in _leaves(F.col(f"c{i}"), field.name, field.dataType, given, default):
            seen[path.lower()] = seen.get(path.lower(), 0) + 1
            columns.append(value.alias(path if seen[path.lower()] == 1 else f"{path}#{seen[path.lower()]}"))
    return by_place.select(*columns)
