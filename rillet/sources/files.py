"""JSON-lines, CSV and text files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rillet.functions.json_fields import PARSED, parsed_records, typed_field

def read_json_files(spark: SparkSession, path: str, schema: StructType,
                    tolerant: bool = True) -> DataFrame:
    """Read JSON lines with a declared schema.

    Tolerant mode skips lines that are not one JSON object, and reads each field by
    itself: a value of another type is NULL without touching the others, but a
    whole number may be written as digit text.
    """
    if not tolerant:
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    records = parsed_records(spark.read.text(path), "value").where(f"{PARSED} is not null")
    return records.select(*[typed_field(F.col(PARSED), f"$.{f.name}", f.dataType).alias(f.name) for f in schema.fields])


# CSV options that keep values exactly: blanks around values kept (Spark
# trims them on write by default), NULL written as an empty field and ''
# as a quoted empty string, multi-line values allowed.
CSV_EXACT = {"header": "true", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header, values kept exactly (see ``CSV_EXACT``)."""
    df.write.mode(mode).options(**CSV_EXACT).csv(path)


# Marker for a quoted empty field while reading: Spark reads both an empty
# field and a quoted empty string as its null marker, so quoted empties are
# read as this character and turned back into ''.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema
    (empty field is NULL, quoted empty string is '')."""
    df = (spark.read.schema(schema).options(**CSV_EXACT).option("emptyValue", _EMPTY_MARK)
          .option("mode", "FAILFAST").csv(path))
    return df.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def write_lines(df: DataFrame, path: str, line_col: str = "line", order_col: str | None = None,
                mode: str = "errorifexists") -> None:
    """Write one text line per row (range-partitioned by ``order_col`` when given,
    so files follow that order)."""
    out = df
    if order_col:
        out = out.repartitionByRange(order_col).sortWithinPartitions(order_col)
    out.select(F.coalesce(F.col(line_col), F.lit(""))).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per text line (column ``line``), as a batch or a stream."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).withColumnRenamed("value", "line")
