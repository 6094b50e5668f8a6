"""Importance resampling and its radix sort against plain versions."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from rillet.llm.resampling import document_resample, radix_places, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(docs: list[tuple], target: list[str], buckets: int, percent: int, least: int, longest: int) -> list[tuple]:
    def runs(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def log_gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + buckets) / ((s[b] + 1) * (sum(t.values()) + buckets))))

    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([text for _, text in docs], target))
    rows, can = [], []
    for doc_id, text in docs:
        words, found = runs(text)
        weight = sum(map(log_gain, found)) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, score, None])
        if words >= least and doc_id is not None:
            can.append(rows[-1])
    can.sort(key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(can[:len(can) * percent // 100], 1):
        row[4] = place
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_plain_version_with_odd_rows(spark, longest):
    docs = [(i, f"Word{i % 7} café_{i % 3} x-{i % 5}, benchmark" if i % 2 else "the same words") for i in range(-20, 60)]
    docs += [(None, "no id"), (100, None), (101, ""), (102, "..."), (3, docs[23][1]), (2**62, "far off"), (103, "long " * 300_000)]
    target = ["A benchmark word", None, "café"]
    out = resample(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string"),
                   spark.createDataFrame([(t,) for t in target], "text string"),
                   percent=50, least_words=1, buckets=50, longest=longest)
    assert sorted(map(tuple, out.collect()), key=repr) == expected(docs, target, 50, 50, 1, longest)


def test_radix_places_over_many_blocks(spark):
    rows = spark.range(3000).selectExpr("id * 7919 % 1000 as a", "id * 104729 % 5000000007 as b").union(
        spark.createDataFrame([(5, 5), (5, 5)], "a long, b long"))
    placed = radix_places(rows, ["a", "b"], digit_bits=5, block_rows=100).orderBy("place").collect()
    assert [r.place for r in placed] == list(range(3002))
    assert [(r.a, r.b) for r in placed] == sorted((r.a, r.b) for r in rows.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r["rank"] for r in resample(one, none, percent=100, least_words=0).collect()] == [1]


def test_documents_against_plain_version(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    got = document_resample(spark, odd_dir).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs, target, 10_000, 10, 20, 1)
