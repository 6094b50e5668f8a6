"""What each filter of a chain removes, in every order of the chain.

A document is removed by a set of filters (a coalition) if it fails any of
them. So the removals of all coalitions, 2**n numbers, say what every order of
the n filters does: the filter at a step removes what its coalition with the
earlier ones removes, less what those remove alone.

The fair share of a filter in all removals (its Shapley value) is the solution
of a least-squares problem over the coalitions: additive shares that fit their
removals best under the Shapley kernel's weights and add up to the removals of
all filters. The normal equations are solved in rational numbers, hence exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_128_hexdigest

from rillet.llm.common import small_side, written
from rillet.session import ship_package
from rillet.sources.tables import read_table

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


@lru_cache
def share_weights(n: int) -> list[list[Fraction]]:
    """By filter and coalition (bit mask): what one removal by the coalition adds to the filter's share.

    Minimises the kernel-weighted squares of removals(S) - sum of the shares in S
    over all coalitions S but none and all, with the shares' sum fixed to
    removals(all). The equations are linear in the removals, so they are solved
    once for every coalition's unit vector.
    """
    full = (1 << n) - 1
    # n normal equations and the constraint, with its multiplier as last unknown
    rows = [[Fraction(0)] * (n + 1) + [Fraction(0)] * (full + 1) for _ in range(n + 1)]
    for coalition in range(1, full):
        size = coalition.bit_count()
        weight = Fraction(n - 1, math.comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            rows[i][n + 1 + coalition] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + full] = Fraction(1)
    for at in range(n + 1):
        pivot = next(r for r in range(at, n + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(n + 1):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at])]
    return [row[n + 1:] for row in rows[:n]]


def _coalition_removals(by_failures: DataFrame, n: int, counts: Sequence[str]) -> DataFrame:
    """Per part the array of each count's removals by coalition, and its total."""
    def removed(count: str) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(count))), F.lit(0))
                         for s in range(1 << n)]).alias(count)

    return by_failures.groupBy("part").agg(F.sum("docs").alias("total"), *[removed(c) for c in counts])


def audit_filters(docs: DataFrame, filters: str, lost: Mapping[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``docs`` has one row per document: ``part`` (NULL counts as the empty text) and
    ``failed``, whose bit i is set if the document fails the filter with the letter
    ``filters[i]``. ``lost`` names conditions on ``docs`` whose documents are
    counted when removed. Columns: part, filter_order, step, kept (after the step),
    removed, redundant (fail the filter, removed before), unique_fails (fail no
    other filter), the names of ``lost``, and shapley (the filter's removals summed
    over all orders). An empty table gives no rows; repeated rows count repeatedly.
    """
    n, names = len(filters), list(lost)
    ship_package(docs.sparkSession)
    by_failures = docs.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.col("failed").cast("int").alias("failed")).agg(
        F.count("*").alias("docs"), *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in lost.items()])
    removals = _coalition_removals(by_failures, n, ["docs", *names])
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *names, "shapley"]

    def orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full, all_orders = (1 << n) - 1, math.factorial(n)
        for batch in batches:
            for part in batch.to_dict("records"):
                removed = [int(x) for x in part["docs"]]
                shares = [int(all_orders * sum(w * x for w, x in zip(weights, removed))) for weights in share_weights(n)]
                rows = []
                for order in permutations(range(n)):
                    before = 0
                    for step, i in enumerate(order, 1):
                        after = before | 1 << i
                        here = removed[after] - removed[before]
                        rows.append((part["part"], "".join(filters[j] for j in order), step, part["total"] - removed[after],
                                     here, removed[1 << i] - here, removed[full] - removed[full ^ 1 << i],
                                     *[part[c][after] - part[c][before] for c in names], shares[i]))
                        before = after
                yield pd.DataFrame(rows, columns=columns)

    return removals.mapInPandas(orders, "part string, filter_order string, step int, " + ", ".join(
        f"`{c}` long" for c in columns[3:]))


def text_failures(docs: DataFrame) -> DataFrame:
    """Each document's id, part (its lang), content hash and failures of four text rules, as bits of ``failed``.

    The rules: under 100 words (A), fewer than 80 distinct words in 100 (B), more
    than 10 capitals A-Z in 100 characters (C), any of # $ % & * | (D). Words are
    runs of characters other than ASCII white space. NULL is the empty text, which
    fails A alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.string())
            lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
            failed, keys = np.zeros(batch.num_rows, np.int32), []
            for i, (text, length) in enumerate(zip(texts.cast(pa.binary()), lengths)):
                text = text.as_py() or b""
                words = text.split()
                capitals = len(text) - len(text.translate(None, _CAPITALS))
                failed[i] = ((len(words) < LEAST_WORDS)
                             | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
                             | (100 * capitals > MOST_CAPITALS_PERCENT * length) << 2
                             | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)
                keys.append(xxh3_128_hexdigest(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(keys), pa.array(failed)],
                ["doc_id", "part", "content", "failed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").alias("part"), "text").mapInArrow(
        run, "doc_id long, part string, content string, failed int")


def with_repeats(failures: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` of ``failed`` for documents whose content also stands under a smaller doc_id.

    Rows without a doc_id neither fail nor make others fail.
    """
    several = (failures.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
               .where("first < last").drop("last"))
    joined = failures.join(small_side(written(several, "repeated-contents")), "content", "left")
    repeat = F.when(F.col("doc_id") > F.col("first"), F.lit(1 << bit)).otherwise(F.lit(0))
    return joined.withColumn("failed", F.col("failed").bitwiseOR(repeat)).drop("first")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filters (the text rules A to D, and E for repeated texts) on all documents, in every order, by language.

    Documents labelled good or toxic are counted where they are lost.
    """
    failures = with_repeats(written(text_failures(read_table(spark, data_dir, "documents")), "failures"), 4)
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return audit_filters(failures.join(labels, "doc_id", "left"), "ABCDE",
                         {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
