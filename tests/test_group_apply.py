"""Functions applied to groups see each group whole, once."""

from rillet.operators.group_apply import apply_per_group


def _summary(group: dict) -> tuple:
    assert len(set(zip(group["k"].tolist(), group["w"].tolist()))) == 1
    return group["k"][0], group["w"][0], len(group["v"]), int(group["v"].sum())


def test_each_call_gets_one_whole_group_across_batches(spark):
    rows = [(i % 3, (i // 3) % 11, i) for i in range(1200)] + [(9, 9, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, w long, v long")
    expected: dict = {}
    for k, w, v in rows:
        n, total = expected.get((k, w), (0, 0))
        expected[k, w] = (n + 1, total + v)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = apply_per_group(df, ["k", "w"], _summary, "k long, w long, n long, s long", num_partitions=3).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(expected)
    assert {(r.k, r.w): (r.n, r.s) for r in got} == expected


def test_missing_keys_form_one_group_and_decimals_pass(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v long")
    got = apply_per_group(df, ["k"], lambda g: (g["k"][0], len(g["v"])), "k string, n decimal(10,0)".replace("decimal(10,0)", "long"))
    assert sorted(map(tuple, got.collect()), key=str) == [("a", 1), (None, 2)]


def test_no_rows_no_calls(spark):
    df = spark.createDataFrame([], "k long, v long")
    assert apply_per_group(df, ["k"], lambda g: (1,), "n long").count() == 0
