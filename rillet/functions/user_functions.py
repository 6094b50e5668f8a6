"""User functions callable by name from SQL.

* ``epoch_millis(ts)``: scalar, a SQL function (inlined by the optimizer,
  so it stays in generated code).
* ``weighted_avg(value, weight)``: aggregate. Spark SQL cannot define an
  aggregate in SQL, so the name is bound to a pandas grouped aggregate for
  ad-hoc SQL; jobs use :func:`weighted_avg` on columns instead, which is a
  native, partially aggregated expression.
* ``split_fields(text, schema)``: table function whose output columns and
  types come from a literal schema string (see :mod:`rillet.functions.udtf`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def register_epoch_millis(spark: SparkSession, name: str = "epoch_millis") -> None:
    """Register ``name(ts)``: whole epoch milliseconds (floor), NULL for NULL."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts TIMESTAMP) "
              "RETURNS BIGINT RETURN unix_millis(ts)")


def weighted_avg(value: Column, weight: Column) -> Column:
    """sum(value * weight) / sum(weight) over rows where both are non-NULL;
    NULL when there is no such row or the weights total zero. Products and
    sums stay exact for integer inputs; the division happens once."""
    both = value.isNotNull() & weight.isNotNull()
    num = F.sum(F.when(both, value * weight))
    den = F.sum(F.when(both, weight))
    return F.try_divide(num.cast("double"), den.cast("double"))


def _weighted_avg_pandas(value: pd.Series, weight: pd.Series) -> float:
    both = value.notna() & weight.notna()
    value, weight = value[both].astype(float), weight[both].astype(float)
    total = weight.sum()
    return float((value * weight).sum() / total) if total else None


def register_weighted_avg(spark: SparkSession, name: str = "weighted_avg") -> None:
    """Register ``name(value, weight)`` as a SQL aggregate (pandas grouped
    aggregate: each group is evaluated in one Python worker)."""
    udaf = F.pandas_udf(_weighted_avg_pandas, "double")
    spark.udf.register(name, udaf)
