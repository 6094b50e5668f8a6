"""Engine types for columns of an external analytic database.

The mapping widens unsigned types so that every value fits, keeps the real
scale of fixed-width decimals, and reports types it cannot represent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact external type names and the engine type each maps to.
SIMPLE_TYPES = {
    "Int32": "int", "Int64": "bigint", "UInt32": "bigint", "UInt64": "decimal(20,0)",
    "Int16": "smallint", "UInt16": "int", "Int8": "tinyint", "UInt8": "smallint",
    "Date": "date", "DateTime": "timestamp_ntz", "String": "string", "Enum8": "string",
    "Enum16": "string", "Float32": "float", "Float64": "double",
}
# Fixed-width decimals: precision for DecimalN(scale).
DECIMAL_WIDTHS = {"Decimal32": 9, "Decimal64": 18, "Decimal128": 38}
MAX_DECIMAL_PRECISION = 38


def spark_type_of(ext_type: Column) -> Column:
    """The engine type name for an external type name, NULL if unsupported."""
    t = ext_type
    expr = F.lit(None).cast("string")
    for name, target in SIMPLE_TYPES.items():
        expr = F.when(t == name, F.lit(target)).otherwise(expr)
    expr = F.when(t.startswith("Interval"), F.lit("int")).otherwise(expr)
    expr = F.when(t.rlike(r"^FixedString\(\s*[0-9]+\s*\)$"), F.lit("string")).otherwise(expr)
    for name, precision in DECIMAL_WIDTHS.items():
        scale = F.regexp_extract(t, rf"^{name}\(\s*([0-9]+)\s*\)$", 1)
        ok = t.rlike(rf"^{name}\(\s*[0-9]+\s*\)$") & (scale.try_cast("int") <= precision)
        expr = F.when(ok, F.format_string(f"decimal({precision},%s)", scale.try_cast("int"))).otherwise(expr)
    p = F.regexp_extract(t, r"^Decimal\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$", 1).try_cast("int")
    s = F.regexp_extract(t, r"^Decimal\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$", 2).try_cast("int")
    ok = t.rlike(r"^Decimal\(\s*[0-9]+\s*,\s*[0-9]+\s*\)$") & (p <= MAX_DECIMAL_PRECISION) & (s <= p)
    return F.when(ok, F.format_string("decimal(%d,%d)", p, s)).otherwise(expr)


def map_external_columns(columns: DataFrame) -> DataFrame:
    """Per external column: engine type, or an error naming the unsupported type."""
    st = spark_type_of(F.col("ext_type"))
    return columns.select(
        "table_name", "column_name", "ordinal", "is_nullable", st.alias("spark_type"),
        F.when(st.isNull(), F.concat(F.lit("unsupported type "), F.col("ext_type"))).alias("error"))


def conform(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Cast ``df``'s columns to engine types, given (column, spark_type) pairs
    collected from :func:`map_external_columns` (a small metadata table).
    Raises when a column's type is unsupported."""
    types = dict(mapping)
    missing = [c for c, t in mapping if t is None]
    if missing:
        raise ValueError(f"unsupported external type for column(s): {', '.join(missing)}")
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])
