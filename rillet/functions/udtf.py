"""``split_fields(text, schema)``: a table function whose output columns come
from a literal schema string such as ``'newWord string,newLength int'``.

For every token of ``text`` (see :mod:`rillet.functions.text`) it emits
``pos`` (from 1) followed by the declared columns: the first takes the
token, the second its length in code points; further columns are NULL.
Type words are case-blind and blanks around names are ignored: INT and
INTEGER give int, STRING string, DATE date, DATETIME timestamp, any other
word string. The schema is fixed at analysis time (``analyze``), so SQL sees
typed columns.

:func:`register_table_splitter` gives a function that does the same for the last
column of a whole table, batch by batch, and keeps the other columns beside the
tokens. Spark wants to know the output of such a function when it is registered, so
the schema string is given there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udtf, udtf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (DateType, IntegerType, StringType, StructField, StructType,
                               TimestampType)
from pyspark.sql.udtf import AnalyzeResult

# Declared type words and the Spark types they produce.
TYPE_WORDS = {"int": IntegerType(), "integer": IntegerType(), "string": StringType(),
              "date": DateType(), "datetime": TimestampType()}


@lru_cache
def parse_schema_literal(literal: str) -> StructType:
    """``'name type,name type'`` to a StructType (unknown type words give string)."""
    fields = []
    for part in literal.split(","):
        words = part.strip().split()
        if not words:
            continue
        name = words[0]
        typ = TYPE_WORDS.get(words[1].lower(), StringType()) if len(words) > 1 else StringType()
        fields.append(StructField(name, typ, True))
    return StructType(fields)


def java_split(text: str | None) -> list[str]:
    """Tokens at single spaces with trailing empty tokens dropped."""
    if text is None:
        return []
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    if not parts and text == "":
        return [""]
    return parts


def _convert(value, dtype):
    if value is None:
        return None
    try:
        if isinstance(dtype, IntegerType):
            return int(value)
        if isinstance(dtype, DateType):
            return dt.date.fromisoformat(str(value))
        if isinstance(dtype, TimestampType):
            return dt.datetime.fromisoformat(str(value))
    except (TypeError, ValueError):
        return None
    return str(value)


@udtf
class SplitFields:
    @staticmethod
    def analyze(text, schema):
        if schema.value is None:
            raise ValueError("split_fields needs a literal schema string")
        declared = parse_schema_literal(schema.value)
        return AnalyzeResult(StructType([StructField("pos", IntegerType(), True)] + declared.fields))

    def eval(self, text, schema):
        declared = parse_schema_literal(schema)
        for i, token in enumerate(java_split(text)):
            values = [token, len(token)]
            row = [_convert(values[j] if j < 2 else None, f.dataType)
                   for j, f in enumerate(declared.fields)]
            yield (i + 1, *row)


def _typed(values: pa.Array, field: StructField) -> pa.Array:
    kind = to_arrow_type(field.dataType)
    if values.type == kind or isinstance(field.dataType, StringType) or pa.types.is_integer(values.type) and pa.types.is_integer(kind):
        return values.cast(kind)
    return pa.array([_convert(value, field.dataType) for value in values.to_pylist()], kind)


def register_table_splitter(spark, name: str, schema: str, kept: StructType) -> None:
    """Register ``name(TABLE(rows))`` for SQL, for rows with the columns ``kept`` and then a text.

    It returns ``kept``, ``pos`` and the columns that the schema string declares.
    """
    fields = parse_schema_literal(schema).fields
    names = [*kept.names, "pos", *[f.name for f in fields]]

    class Splitter:
        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            text = rows.column(rows.num_columns - 1)
            stripped = pc.utf8_rtrim(text, " ")
            # text of nothing but blanks has no token, empty text has an empty one
            some = pc.fill_null(pc.or_(pc.not_equal(stripped, ""), pc.equal(text, "")), False)
            rows, tokens = rows.filter(some), pc.split_pattern(stripped.filter(some), " ")
            counts = pc.list_value_length(tokens).to_numpy(zero_copy_only=False)
            source = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
            words = pc.list_flatten(tokens)
            values = [words, pc.utf8_length(words)]
            columns = [rows.column(i).take(pa.array(source)) for i in range(rows.num_columns - 1)]
            columns.append(pa.array(place, pa.int32()))
            columns += [_typed(values[i], field) if i < 2 else pa.nulls(len(words), to_arrow_type(field.dataType))
                        for i, field in enumerate(fields)]
            yield pa.Table.from_arrays(columns, names)

    returns = StructType([*kept.fields, StructField("pos", IntegerType()), *fields])
    spark.udtf.register(name, arrow_udtf(Splitter, returnType=returns))


def register_split_fields(spark, name: str = "split_fields") -> None:
    """Register the table function under ``name`` for SQL."""
    spark.udtf.register(name, SplitFields)
