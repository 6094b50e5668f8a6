"""The chunked ordered scan equals a row-by-row computation, for every
aggregate kind, with many chunks, a hot key and NULL keys and values."""

import random

from pyspark.sql import functions as F

from rillet.operators import scan
from rillet.operators.scan import Running, _chunk_of, _chunk_width, axis_bounds, ordered_scan


def _brute(rows, key_of, kind, inclusive):
    out = {}
    state = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        k = key_of(r)
        seen = state.setdefault(k, [])
        vals = seen + ([r["v"]] if inclusive else [])
        nn = [v for v in vals if v is not None]
        if kind == "count":
            res = len(vals)
        elif kind == "sum":
            res = sum(nn) if nn else None
        elif kind == "max":
            res = max(nn) if nn else None
        elif kind == "min":
            res = min(nn) if nn else None
        else:
            res = nn[-1] if nn else None
        out[r["seq"]] = res
        seen.append(r["v"])
    return out


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else rnd.randint(2, 6))
        v = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append({"seq": i * 3 + rnd.randint(0, 2), "k": key, "v": v})
    return rows


def test_scan_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame([(r["seq"], r["k"], r["v"]) for r in rows], "seq long, k long, v long")
    for kind in ("count", "sum", "max", "min", "last"):
        for inclusive in (True, False):
            for keys in ([], ["k"]):
                value = F.col("v") if kind != "count" else None
                got = ordered_scan(df, order=["seq"], keys=keys, rows_per_chunk=37,
                                   aggs=[Running("r", kind, value, inclusive)]).collect()
                want = _brute(rows, (lambda r: r["k"]) if keys else (lambda r: None), kind, inclusive)
                got_map = {r["seq"]: r["r"] for r in got}
                if kind == "count":
                    # count with no value counts rows
                    want = _brute([dict(r, v=1) for r in rows],
                                  (lambda r: r["k"]) if keys else (lambda r: None), "count", inclusive)
                assert got_map == want, (kind, inclusive, keys)


def test_scan_on_timestamps_and_single_chunk(spark):
    df = spark.createDataFrame(
        [(1, "2024-03-01 00:00:00", 5.0), (1, "2024-03-01 00:00:01", 7.0), (2, "2024-03-01 00:00:02", 1.0)],
        "k int, ts string, v double").withColumn("ts", F.to_timestamp("ts"))
    got = ordered_scan(df, keys=["k"], order=["ts"], aggs=[Running("prev", "last", F.col("v"), False)])
    got_rows = {(r["k"], r["ts"].second, r["prev"]) for r in got.collect()}
    assert got_rows == {(1, 0, None), (1, 1, 5.0), (2, 2, None)}


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, v long")
    assert ordered_scan(df, order=["seq"], aggs=[Running("c", "count")]).count() == 0


def test_one_stray_time_leaves_the_rest_spread(spark):
    """Made-up offsets, one of them far before all others."""
    df = spark.range(1_000_000, 1_020_000).selectExpr("id as seq", "id % 7 as v").union(
        spark.createDataFrame([(-10**9, 3)], "seq long, v long"))
    n, low, high = axis_bounds(df, "seq")
    low, width, chunks = _chunk_width(df, (n, low, high), 500)
    sizes = df.groupBy(_chunk_of(F.col("seq"), low, width, chunks)).count()
    assert sizes.agg(F.max("count")).first()[0] <= 1_000
    got = ordered_scan(df, order=["seq"], aggs=[Running("c", "count")], rows_per_chunk=500)
    assert got.where("seq > 0 and c != seq - 999998 or seq < 0 and c != 1").count() == 0


def test_chunk_numbers_rise_along_the_axis(spark):
    places = [-10**15, -10**6, -101, -100, -1, 0, 5, 9, 10, 39, 40, 41, 50, 10**6, 10**15]
    df = spark.createDataFrame([(p,) for p in places], "p long").select("p", _chunk_of(F.col("p"), 0, 10, 4).alias("c"))
    chunks = [row.c for row in df.orderBy("p").collect()]
    assert chunks == sorted(chunks) and chunks[5:10] == [0, 0, 0, 1, 3]


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).withColumn("v", F.col("id") % 7)
    scanned = ordered_scan(rows, order=["id"], aggs=[Running("n", "count"), Running("top", "max", F.col("v"), inclusive=False)])
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_scan_chunk" in plan and ", 20), REPARTITION_BY_NUM" in plan
    assert [(r.n, r.top) for r in scanned.orderBy("id").collect()] == [
        (i + 1, None if i == 0 else min(i - 1, 6)) for i in range(2000)]
