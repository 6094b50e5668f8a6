"""The filter audit against applying every order of the filters to small document sets."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from rillet.llm.filter_audit import audit_filters, document_filter_audit, share_weights, text_failures, with_repeats


def applied(docs: list[tuple], filters: str) -> set[tuple]:
    """Expected rows for (part, failed, good) by running every order."""
    rows = set()
    for part in {d[0] or "" for d in docs}:
        mine, totals, steps = [d for d in docs if (d[0] or "") == part], Counter(), []
        for order in permutations(range(len(filters))):
            left = list(mine)
            for step, i in enumerate(order, 1):
                out = [d for d in left if d[1] >> i & 1]
                left = [d for d in left if not d[1] >> i & 1]
                totals[i] += len(out)
                steps.append((part, "".join(filters[j] for j in order), step, len(left), len(out),
                              sum(d[1] >> i & 1 for d in mine) - len(out), sum(d[1] == 1 << i for d in mine),
                              sum(d[2] is True for d in out), i))
        rows |= {(*s[:-1], totals[s[-1]]) for s in steps}
    return rows


def test_equals_running_every_order(spark):
    docs = [("en", 0b0011, True), ("en", 0b0001, None), ("en", 0, True), ("en", 0b1111, False), ("en", 0b1000, True),
            (None, 0b0100, True), ("", 0b0110, None), ("de", 0, None), ("en", 0b0011, True)]
    got = audit_filters(spark.createDataFrame(docs, "part string, failed int, good boolean"), "WXYZ", {"lost": F.col("good")})
    assert {tuple(r) for r in got.collect()} == applied(docs, "WXYZ")
    assert got.count() == 3 * 24 * 4


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=32, max_size=32))
def test_shares_are_mean_marginal_removals(removals):
    removals[0] = 0
    for i, weights in enumerate(share_weights(5)):
        others = [j for j in range(5) if j != i]
        mean = sum(Fraction(math.factorial(k) * math.factorial(4 - k), 120)
                   * (removals[sum(1 << j for j in chosen) | 1 << i] - removals[sum(1 << j for j in chosen)])
                   for k in range(5) for chosen in combinations(others, k))
        assert sum(w * x for w, x in zip(weights, removals)) == mean


def test_text_rules_and_repeats(spark):
    words = " ".join(f"w{i}" for i in range(100))
    texts = [(1, None), (2, ""), (3, words), (4, words), (None, words), (5, "w " * 100), (6, f"{words} |"),
             (7, " ".join(["ABCDE"] * 20 + [f"w{i}" for i in range(80)])), (8, words.replace(" ", " ")),
             (9, "long " * 1_000_000), (3, words)]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in texts], "doc_id long, text string, lang string, failed string")
    got = with_repeats(text_failures(docs), 4).select("doc_id", "failed").collect()
    a, b, c, d, e = (1 << i for i in range(5))
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, a), (2, a | e), (3, 0), (3, 0), (4, e), (None, 0), (5, b), (6, d), (7, c), (8, a), (9, b)], key=repr)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    failures = with_repeats(text_failures(none), 4)
    assert audit_filters(failures, "ABCDE", {}).count() == 0


def test_documents_keep_the_books(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    audit = document_filter_audit(spark, odd_dir).toPandas()
    sizes = {r.lang or "": r["count"] for r in docs.groupBy("lang").count().collect()}
    for (part, _), steps in audit.groupby(["part", "filter_order"]):
        steps = steps.sort_values("step")
        assert len(steps) == 5 and (steps.kept + steps.removed.cumsum() == sizes[part]).all()
        assert steps.shapley.sum() == 120 * steps.removed.sum()
