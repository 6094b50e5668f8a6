"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; texts that share most word shingles differ in few
of them. Two fingerprints are linked when they differ in at most ``radius``
bits, and linked documents form components.

Links are found in *shards*: fingerprints that agree on a set of bits. Cutting
the bits into ``radius + 1`` bands puts every linked pair into a common shard
of at least one band, so no link is lost. A shard with too many members is cut
again by bands of its remaining bits, for as long as needed, so that no task
ever gets more than ``shard_limit`` fingerprints of one shard. Each shard
becomes one BK-tree: a node's children are keyed by their Hamming distance to
it, and a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from rillet.llm.common import is_empty, written
from rillet.llm.components import component_roots
from rillet.session import ship_package
from rillet.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD_LIMIT = 512
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of UTF-8 text; 0 if it has no word.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    A bit is set if it is set in over half of the shingles' XXH64 values;
    repeated shingles count each time, and a text of fewer words than a
    shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) per row of ``docs``; fp holds the 64 bits as a signed long."""
    ship_package(docs.sparkSession)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), "<u8", len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view("<i8"))],
                                             ["doc_id", "fp"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(prints, "doc_id long, fp long")


class BKTree:
    """A set of 64-bit fingerprints, searched by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, fp: int) -> None:
        if self.root is None:
            self.root = (fp, {})
            return
        node = self.root
        while (distance := (node[0] ^ fp).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (fp, {})

    def within(self, fp: int, radius: int) -> list[int]:
        """The members at most ``radius`` bits from ``fp``."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            value, children = open_nodes.pop()
            distance = (value ^ fp).bit_count()
            if distance <= radius:
                found.append(value)
            if children:
                open_nodes += [children[d] for d in range(max(1, distance - radius), distance + radius + 1)
                               if d in children]
        return found


def shard_links(fps: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the members of one shard as distances within the radius do, one per joined member."""
    tree, head = BKTree(), {fp: fp for fp in fps}

    def top(fp: int) -> int:
        while head[fp] != fp:
            head[fp] = fp = head[head[fp]]
        return fp

    for fp in head:
        for near in tree.within(fp, radius):
            head[top(near)] = top(fp)
        tree.add(fp)
    return [(fp, top(fp)) for fp in head if top(fp) != fp]


def _bands(mask: int, radius: int) -> list[int]:
    """``mask`` with one band more of the bits outside it, for each of radius + 1 bands."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in band) for band in map(np.ndarray.tolist, np.array_split(free, radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, radius: int = MAX_BITS, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all within ``radius`` bits.

    ``prints`` has one row per distinct fp. The links span the same components
    as all close pairs do, with at most one link per member of a shard.
    """
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for fps in batch.column("fps").to_pylist()
                     for link in shard_links([fp & 0xFFFFFFFFFFFFFFFF for fp in fps], radius)]
            ends = np.array(found, "<u8").reshape(-1, 2).view("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    def keyed(rows: DataFrame, masks: list[int]) -> DataFrame:
        return (rows.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
                .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("shared")))

    masks, links = _bands(0, radius), None
    rows = written(keyed(prints, masks), "fingerprint-shards")
    while True:
        large = written(rows.groupBy("mask", "shared").count().where(F.col("count") > shard_limit)
                        .drop("count"), "large-shards")
        split = not is_empty(large)
        small = rows.join(large, ["mask", "shared"], "left_anti") if split else rows
        shards = small.groupBy("mask", "shared").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1")
        found = shards.select("fps").mapInArrow(trees, "a long, b long")
        links = found if links is None else links.unionByName(found)
        if not split:
            return links
        finer = {mask: _bands(mask, radius) for mask in masks}
        by_mask = F.create_map(*[x for mask, more in finer.items()
                                 for x in (F.lit(_signed(mask)), F.array(*[F.lit(_signed(m)) for m in more]))])
        rows = written(rows.join(large, ["mask", "shared"], "left_semi")
                       .select("fp", F.explode(by_mask[F.col("mask")]).alias("mask")).distinct()
                       .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("shared")),
                       "fingerprint-shards")
        masks = sorted({m for more in finer.values() for m in more})


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
                    shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that the row reaches over links of
    at most ``radius`` differing bits, its own included. NULL, empty and blank
    texts have the fingerprint zero and are linked like others. Rows without a
    doc_id are compared but never name a component; one that reaches no doc_id
    has a NULL component. Repeated rows stay repeated. Other columns are
    ignored. An empty table gives an empty result.
    """
    fps = written(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = fps.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(near_links(prints.select("fp"), radius, shard_limit))
    named = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = written(named, "named-fingerprints")
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(first, "root").select("fp", "component_id")
    return fps.join(components, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            radius: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their component, all columns kept.

    One document of each component stays, that with the smallest doc_id. Rows
    that share this doc_id count as one document: one of them stays. Rows
    without a doc_id can't be told apart by it and stay.
    """
    found = written(near_duplicates(docs, shingle_words, radius), "near-duplicates")
    repeated = found.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    repeated = written(repeated.where("n > 1"), "repeated-ids")
    others = found.where("doc_id != component_id").select("doc_id") \
        .unionByName(repeated.select("doc_id")).distinct()
    kept = docs.join(written(others, "not-kept"), "doc_id", "left_anti")
    if not is_empty(repeated):
        once = docs.join(repeated.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
        kept = kept.unionByName(once.dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
