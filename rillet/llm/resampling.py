"""Drawing the documents that a target collection would hold.

Each document is weighted by how much more often its word runs occur in the
target texts than in the corpus. Runs are hashed into a fixed number of
buckets, so that both distributions, and the gain of each bucket, are small
arrays whatever the vocabulary. Noise derived from the document's id is added
to its weight; taking the highest sums then draws without replacement, in
proportion to the weights and alike in every run.

Ranks come from a radix sort in Spark: one stable counting pass for every
digit of the composite key (score, then id), beginning with the lowest. A pass
counts the digits of each block of rows, and the running totals of these counts
tell every row its next place. No task sorts more than one block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rillet.llm.common import small_side, written
from rillet.session import ship_package
from rillet.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT_DRAWN = 10
SEED = 2024
DIGIT_BITS = 11
BLOCK_ROWS = 1 << 15

# Lower-cases A-Z and turns ASCII characters other than letters and digits into
# spaces; bytes of other characters stay.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def run_counts(text: bytes, longest: int = LONGEST_RUN) -> tuple[int, Counter[bytes]]:
    """The number of words in a UTF-8 text, and its runs of 1 to ``longest`` words with how often they occur."""
    words = text.translate(_TO_WORDS).split()
    runs = Counter(words)
    for length in range(2, longest + 1):
        runs.update(map(b" ".join, zip(*(words[i:] for i in range(length)))))
    return len(words), runs


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many word runs of all ``texts`` (text) fall into each bucket.

    Every task adds up its own texts first, so at most ``buckets`` rows a task are shuffled and as many collected.
    """
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for run, n in run_counts(text.as_py() or b"", longest)[1].items():
                    total[crc32(run) % buckets] += n
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = (texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Per bucket, the logarithm of its smoothed share in the target over that in the corpus, in thousandths."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return [math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
            for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())]


def noise(doc_id: int, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, always the same for an id."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: list[int], longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row of ``docs`` (doc_id, text).

    The weight is the mean gain of the text's runs, 0 if it has none. Rows without a doc_id have no score.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, buckets = shared.value, len(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_words, runs = run_counts(text.as_py() or b"", longest)
                features = runs.total()
                weight = sum(n * gain[crc32(run) % buckets] for run, n in runs.items()) // max(features, 1)
                rows.append((doc_id, n_words, features, weight, None if doc_id is None else weight + noise(doc_id, seed)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long, score long")


def _counting_pass(rows: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """``rows`` with ``_at``, their places, renewed by a stable sort on ``digit``."""
    placed = rows.withColumn("_digit", digit)
    counts = written(placed.groupBy("_digit", "_block").agg(F.count("*").alias("n")), "digit-counts")
    lower = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.groupBy("_digit").agg(F.sum("n").alias("all")).select(
        "_digit", F.coalesce(F.sum("all").over(lower), F.lit(0)).alias("below"))  # one row a digit value
    starts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(
        F.broadcast(below), "_digit").select("_digit", "_block", (F.col("below") + F.col("before")).alias("start"))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at")) - 1
    moved = placed.withColumn("_within", within).join(small_side(written(starts, "digit-starts")), ["_digit", "_block"])
    return written(moved.withColumn("_at", F.col("start") + F.col("_within"))
                   .withColumn("_block", F.floor(F.col("_at") / block_rows)).select(*rows.columns), "radix-pass")


def radix_places(rows: DataFrame, keys: list[str], digit_bits: int = DIGIT_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in ascending order of ``keys`` (long, not NULL, not negative).

    Rows that are equal in all keys get neighbouring places in any order.
    """
    spans = rows.agg(F.count("*"), *[f(F.col(k)) for k in keys for f in (F.min, F.max)]).first()
    if not spans[0]:
        return rows.withColumn("place", F.lit(0).cast("long"))
    blocks = -(-spans[0] // block_rows)
    rows = rows.withColumn("_at", F.xxhash64(*rows.columns)).withColumn("_block", F.pmod("_at", F.lit(blocks)).cast("long"))
    digits = []
    for i in reversed(range(len(keys))):
        # bits above the highest one in which the ends differ are the same in all rows
        bits = (spans[1 + 2 * i] ^ spans[2 + 2 * i]).bit_length()
        passes = max(1, -(-bits // digit_bits))
        width = -(-bits // passes)
        digits += [F.shiftright(F.col(keys[i]), number * width).bitwiseAND(F.lit((1 << width) - 1))
                   for number in range(passes) if bits]
    for digit in digits or [F.lit(0)]:
        rows = _counting_pass(rows, digit, block_rows)
    return rows.withColumnRenamed("_at", "place").drop("_block")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    Of the documents with ``least_words`` words or more, the given percentage
    (rounded down) with the highest scores is drawn and ranked from 1, ties to the
    smaller doc_id; the others have no rank. NULL texts are empty. Rows without a
    doc_id have neither score nor rank. Repeated rows are ranked one after the
    other. An empty ``target`` makes all words alike but for their own frequency.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    rows = written(scored(docs, gains, longest, seed), "scores")
    can_be_drawn = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    count, best, least_id = rows.where(can_be_drawn).agg(F.count("*"), F.max("score"), F.min("doc_id")).first()
    columns = ["doc_id", "n_features", "weight", "score"]
    others = rows.where(~can_be_drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    if not count:
        return others
    keyed = rows.where(can_be_drawn).select(
        *columns, (F.lit(best) - F.col("score")).alias("_below_best"), F.col("doc_id").alias("_id"))
    if least_id < 0:  # the sign bit turned, negative ids come first among unsigned numbers
        keyed = keyed.withColumn("_high", F.when(F.col("doc_id") < 0, 0).otherwise(1).cast("long")).withColumn(
            "_id", F.col("doc_id").bitwiseAND(F.lit((1 << 63) - 1)))
    else:
        keyed = keyed.withColumn("_high", F.lit(0).cast("long"))
    ranked = radix_places(keyed, ["_below_best", "_high", "_id"])
    drawn = F.when(F.col("place") < count * percent // 100, F.col("place") + 1)
    return ranked.select(*columns, drawn.alias("rank")).unionByName(others)


def document_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
