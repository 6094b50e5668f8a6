"""Shards of bounded size by extendible hashing.

Each row has a 64-bit hash. A directory maps the first bits of the hash to a
shard. It starts with one shard for everything; a shard that holds more bytes
than allowed, and no other, is split on the next bit of its hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rillet.llm.common import is_empty, small_side, written
from rillet.session import scratch_path
from rillet.sources.tables import read_table

SHARD_BYTES = 32 << 20
BITS_AT_ONCE = 12
TASKS_PER_SHARD = 2
HASH_BITS = 60


def _prefix(depth: Column) -> Column:
    """The first ``depth`` bits of the hash as text, such as 0110."""
    return F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), F.lit(1), depth)


def split_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """(prefix, depth, bytes) of each shard: the shortest hash prefixes that hold at most ``limit`` bytes.

    ``sizes`` has hash and bytes. Looks at ``BITS_AT_ONCE`` bits in one pass
    and goes on below the prefixes that are still too large. Rows with equal
    hashes can't be parted; a prefix of all bits is final whatever it holds.
    """
    shards, rows, depth = None, sizes, 0
    while True:
        last = min(depth + BITS_AT_ONCE, HASH_BITS)
        finest = rows.groupBy(_prefix(F.lit(last)).alias("finest")).agg(F.sum("bytes").alias("bytes"))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth")
        tree = written(finest.select("finest", "bytes", levels)
                       .groupBy("depth", F.expr("substring(finest, 1, depth)").alias("prefix"))
                       .agg(F.sum("bytes").alias("bytes")), "hash-prefixes")
        fits = (F.col("bytes") <= limit) | (F.col("depth") == HASH_BITS)
        parent = tree.where(~fits).select(F.col("prefix").alias("parent"))
        leaves = tree.where(fits & (F.col("depth") > depth)).join(
            parent, F.expr("substring(prefix, 1, depth - 1) = parent"), "left_semi")
        found = tree.where(fits & (F.col("depth") == depth)).unionByName(leaves) if depth == 0 else leaves
        shards = found if shards is None else shards.unionByName(found)
        large = written(tree.where(~fits & (F.col("depth") == last)).select("prefix"), "large-prefixes")
        if is_empty(large):
            return written(shards.select("prefix", "depth", "bytes"), "shard-directory")
        rows = rows.join(small_side(large), _prefix(F.lit(last)) == F.col("prefix"), "left_semi")
        depth = last


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _text_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def shard_directory(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The directory (see :func:`split_directory`) for ``docs`` (doc_id, text)."""
    return split_directory(written(docs.select(_text_hash().alias("hash"), _text_bytes().alias("bytes")), "hashed-sizes"), limit)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, shards: DataFrame | None = None) -> DataFrame:
    """``docs`` (doc_id, text and more) with the struct column ``shard`` (prefix, part, bytes).

    ``bytes`` is the size of the row's text. All shards hold at most ``limit``
    bytes of text; only a text that is larger by itself has a larger shard.
    Rows that are equal in doc_id and text have equal hashes: where they alone
    exceed the limit, the rows that one task reads fill parts of their own. A NULL text has
    no bytes. An empty table gives an empty result. ``shards`` is the directory, if the caller has it.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    shards = shard_directory(docs, limit) if shards is None else shards
    depths = [r.depth for r in shards.select("depth").distinct().collect()]
    directory = shards.select("prefix", F.col("depth").alias("shard_depth"), F.col("bytes").alias("shard_bytes"))
    candidates = F.explode(F.array(*[F.lit(d) for d in sorted(depths)] or [F.lit(0)])).alias("shard_depth")
    placed = (docs.select(whole, _text_hash().alias("hash"), _text_bytes().alias("bytes"), candidates)
              .withColumn("prefix", _prefix(F.col("shard_depth")))
              .join(small_side(directory), ["shard_depth", "prefix"]))
    if is_empty(shards.where(F.col("bytes") > limit)):
        return placed.select("document.*", F.struct("prefix", F.lit("0").alias("part"), "bytes").alias("shard"))
    together = F.col("shard_bytes") <= limit
    equal = placed.where(~together).withColumn("task", F.spark_partition_id())
    before = F.row_number().over(Window.partitionBy("prefix", "task").orderBy("bytes")) - 1
    part = F.floor(before / F.greatest(F.floor(limit / F.col("bytes")), F.lit(1)))
    return (placed.where(together).select("document", "prefix", F.lit("0").alias("part"), "bytes")
            .unionByName(equal.select("document", "prefix", F.concat_ws(".", "task", part).alias("part"), "bytes"))
            .select("document.*", F.struct("prefix", "part", "bytes").alias("shard")))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as one folder ``shard=<prefix>`` per shard, at ``path``.

    The directory says how many shards there are, and so how many tasks write
    them: a task holds a few shards at most, however large the corpus.
    """
    shards = shard_directory(docs, limit)
    parts = shards.agg(F.sum(F.greatest(F.ceil(F.col("bytes") / limit), F.lit(1)))).first()[0] or 1
    placed = assign_shards(docs, limit, shards)
    named = placed.withColumn("shard", F.concat_ws("-", F.concat(F.lit("s"), "shard.prefix"), "shard.part"))
    named.repartition(TASKS_PER_SHARD * int(parts), "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to its shard and list the documents as read back from the shards."""
    path = scratch_path(spark, "shards")
    write_shards(read_table(spark, data_dir, "documents"), path)
    return spark.read.parquet(path).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("text_bytes"))
