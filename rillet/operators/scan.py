"""Ordered running aggregates that stay parallel under skew.

A running count, sum, maximum or "last value" in arrival order is a scan.
Written as one window ``partitionBy(key).orderBy(seq)`` it puts every row
of a key into one task, and a scan over the whole stream (no key) puts
every row into a single task. At scale one hot key may hold a third of all
rows, so :func:`ordered_scan` splits the order axis into ranges (chunks):

1. each row gets the number of its range, with the width chosen from the row
   count so that a chunk holds about ``rows_per_chunk`` rows (and there are at
   least a few chunks per core). Stray values far from the rest, such as one
   wrong timestamp, don't widen the ranges;
2. a window partitioned by (key, chunk) computes the running values inside
   each chunk;
3. each chunk's total is a plain aggregate of its rows, combined before the
   shuffle, and a window over that small chunk table gives each chunk the
   aggregate of all earlier chunks of its key (the carry);
4. the carry is joined to the rows on the same (key, chunk) columns, so
   the rows are not shuffled again for the join.

The input is read twice, but its rows are shuffled once, for the in-chunk
window; totals and carry move only the small chunk table. The number of tasks
grows with the rows, so that a task sorts about ``ROWS_PER_TASK`` of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

DEFAULT_ROWS_PER_CHUNK = 1 << 20
# Rows that one task sorts, and the chunks without keys that it gets: many small ones, as few large ones spread unevenly.
ROWS_PER_TASK = 1 << 19
CHUNKS_PER_TASK = 16
# At least this many chunks per core, so that small inputs still use every core.
MIN_CHUNKS_PER_CORE = 4
# Ranges of equal width cover the axis within this many standard deviations of
# its mean; outside, their width doubles from one to the next.
EVEN_DEVIATIONS = 4

_CHUNK = "_scan_chunk"

KINDS = ("count", "sum", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    name: output column. kind: count, sum, max, min or last (the latest
    non-NULL value in order). value: column expression (``None`` counts
    rows). inclusive: whether the current row takes part.
    """

    name: str
    kind: str
    value: Column | None = None
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")
        if self.kind != "count" and self.value is None:
            raise ValueError(f"{self.kind} needs a value")


def _axis_expr(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(col)).cast("bigint")
    return F.col(col).cast("bigint")


def axis_bounds(df: DataFrame, col: str) -> tuple[int, int, int]:
    """(count, low, high) of an axis column, by scalar aggregates that read only that column.

    Low and high are the extremes, unless these lie more than
    ``EVEN_DEVIATIONS`` standard deviations from the mean. Where leaving such
    strays out halves the range, it is measured again without them. Callers
    may compute the bounds on a cheaper, wider table (e.g. the raw topic
    before parsing) and pass them to :func:`ordered_scan`.
    """
    values = df.select(_axis_expr(df, col).alias("a"))
    measured = [f("a") for f in (F.count, F.min, F.max, F.avg, F.stddev_pop)]
    count, low, high, mean, deviation = values.agg(*measured).first()
    if not count:
        return 0, None, None
    while True:
        reach, before = EVEN_DEVIATIONS * deviation, high - low
        low, high = max(low, math.floor(mean - reach)), min(high, math.ceil(mean + reach))
        if 2 * (high - low) > before or high == low:
            return count, low, high
        _, low, high, mean, deviation = values.where(F.col("a").between(low, high)).agg(*measured).first()


def _chunk_of(ax: Column, lo: int, width: int, chunks: int) -> Column:
    """Number of the range that holds ``ax``: 0 to ``chunks`` - 1 within the bounds, beyond them
    one more for each doubling of the distance."""
    end = lo + width * chunks
    beyond = lambda distance: F.floor(F.log2(distance / F.lit(width) + F.lit(1.0))).cast("bigint")
    return (F.when(ax < lo, -1 - beyond(F.lit(lo) - ax))
            .when(ax >= end, chunks + beyond(ax - F.lit(end)))
            .otherwise(F.floor((ax - F.lit(lo)) / F.lit(width)).cast("bigint")))


def _chunk_width(df: DataFrame, bounds: tuple[int, int, int],
                 rows_per_chunk: int) -> tuple[int, int, int]:
    """(lo, width, chunks) for ``bounds`` = (count, low, high) of the axis."""
    n, lo, hi = bounds
    if not n or lo is None:
        return 0, 1, 1
    cores = df.sparkSession.sparkContext.defaultParallelism
    chunks = max(1, math.ceil(n / max(1, rows_per_chunk)), MIN_CHUNKS_PER_CORE * cores)
    width = max(1, math.ceil((hi - lo + 1) / chunks))
    return lo, width, math.ceil((hi - lo + 1) / width)


def in_ranges(df: DataFrame, axis: str, name: str, bounds: tuple[int, int, int],
              rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``name``, the number of the range of ``axis`` that a row lies in."""
    lo, width, chunks = _chunk_width(df, bounds, rows_per_chunk or ROWS_PER_TASK // CHUNKS_PER_TASK)
    return df.withColumn(name, _chunk_of(_axis_expr(df, axis), lo, width, chunks))


def tasks_beyond(spark: SparkSession, rows: int) -> int:
    """Tasks that sort about ``ROWS_PER_TASK`` of ``rows`` each; 0 where the session's shuffle partitions are enough."""
    tasks = math.ceil(rows / ROWS_PER_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else 0


def spread(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Deal ``df`` by ``cols`` to tasks that grow in number with ``rows``, where the session has too few."""
    tasks = tasks_beyond(df.sparkSession, rows)
    return df.repartition(tasks, *cols) if tasks else df


def _key_default(dtype):
    if isinstance(dtype, StringType):
        return F.lit("")
    if isinstance(dtype, DateType):
        return F.lit("1970-01-01").cast("date")
    return F.lit(0).cast(dtype)


def ordered_scan(df: DataFrame, *, order: list[str], aggs: list[Running],
                 keys: list[str] | tuple = (), axis: str | None = None,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                 bounds: tuple[int, int, int] | None = None,
                 range_name: str | None = None, many_keys: bool = False) -> DataFrame:
    """Add running aggregates over ``order`` within each key (all rows if no key).

    ``order`` must give a total order within a key for deterministic
    output. ``axis`` (default ``order[0]``) is a numeric, date or timestamp
    column that is non-decreasing along ``order``; chunks are ranges of it.
    NULL keys form their own group. Rows whose axis is NULL are not allowed.
    ``bounds`` = (count, low, high) of the axis (see :func:`axis_bounds`);
    computed from ``df`` when not given. Values outside the bounds still
    work (they fall into chunks before the first or after the last).
    ``range_name`` keeps the number of each row's chunk in a column. Without keys
    all rows of a chunk are in one task, so grouping by it as well moves no rows.
    ``many_keys`` says that keys are nearly as many as rows: chunk totals are then
    as many too, and are made and carried in as many tasks as the rows.

    Keys are carried as (value or default, is-NULL) pairs so that the join of
    the carry is a plain equi-join.
    """
    keys = list(keys)
    axis = axis or order[0]
    bounds = bounds or axis_bounds(df, axis)
    if not keys:
        rows_per_chunk = min(rows_per_chunk, ROWS_PER_TASK // CHUNKS_PER_TASK)
    rows = in_ranges(df, axis, _CHUNK, bounds, rows_per_chunk)
    kcols = []
    for i, k in enumerate(keys):
        rows = rows.withColumn(f"_scan_k{i}", F.coalesce(F.col(k), _key_default(df.schema[k].dataType))) \
            .withColumn(f"_scan_n{i}", F.col(k).isNull())
        kcols += [f"_scan_k{i}", f"_scan_n{i}"]
    part = kcols + [_CHUNK]

    inside = Window.partitionBy(*part).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    before_row = inside.rowsBetween(Window.unboundedPreceding, -1)

    def running(a: Running, frame):
        v = a.value if a.value is not None else F.lit(1)
        if a.kind == "count":
            return F.count(v).over(frame)
        if a.kind == "sum":
            return F.sum(v).over(frame)
        if a.kind == "max":
            return F.max(v).over(frame)
        if a.kind == "min":
            return F.min(v).over(frame)
        return F.last(v, ignorenulls=True).over(frame)

    local = spread(rows, bounds[0], *part)
    for i, a in enumerate(aggs):
        local = local.withColumn(f"_scan_i{i}", running(a, upto))
        if not a.inclusive:
            local = local.withColumn(f"_scan_w{i}", running(a, before_row))

    place = F.col(order[0]) if len(order) == 1 else F.struct(*order)

    def total(a: Running):
        v = a.value if a.value is not None else F.lit(1)
        if a.kind == "last":
            return F.max_by(v, F.when(v.isNotNull(), place))
        return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[a.kind](v)

    totals = [total(a).alias(f"_scan_s{i}") for i, a in enumerate(aggs)]
    if keys and many_keys:
        chunk_table = spread(spread(rows, bounds[0], *part).groupBy(*part).agg(*totals), bounds[0], *kcols)
    else:
        chunk_table = rows.groupBy(*part).agg(*totals)

    before = Window.partitionBy(*kcols).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, a in enumerate(aggs):
        s = F.col(f"_scan_s{i}")
        if a.kind == "count":
            c = F.coalesce(F.sum(s).over(before), F.lit(0)).cast("bigint")
        elif a.kind == "sum":
            c = F.sum(s).over(before)
        elif a.kind == "max":
            c = F.max(s).over(before)
        elif a.kind == "min":
            c = F.min(s).over(before)
        else:
            c = F.last(s, ignorenulls=True).over(before)
        carry_cols.append(c.alias(f"_scan_c{i}"))
    carry = chunk_table.select(*part, *carry_cols)

    out = local.join(carry, part, "inner")
    for i, a in enumerate(aggs):
        carry_c = F.col(f"_scan_c{i}")
        w = F.col(f"_scan_i{i}") if a.inclusive else F.col(f"_scan_w{i}")
        if a.kind == "count":
            res = carry_c + F.coalesce(w, F.lit(0))
        elif a.kind == "sum":
            res = F.when(carry_c.isNull() & w.isNull(), F.lit(None)).otherwise(
                F.coalesce(carry_c, F.lit(0)) + F.coalesce(w, F.lit(0)))
        elif a.kind == "max":
            res = F.greatest(carry_c, w)
        elif a.kind == "min":
            res = F.least(carry_c, w)
        else:
            res = F.coalesce(w, carry_c)
        out = out.withColumn(a.name, res)
    if range_name:
        out = out.withColumn(range_name, F.col(_CHUNK))
    internal = part + [f"_scan_{p}{i}" for i in range(len(aggs)) for p in ("i", "w", "c")]
    return out.drop(*internal)
