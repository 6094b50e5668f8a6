"""Byte-level BPE: texts to token ids and back, from a file of ranks.

A text is cut into pre-tokens by the split pattern. A pre-token that is itself
in the vocabulary is resolved by a minimal perfect hash; any other is merged
from its bytes, lowest rank first, with a heap over a linked list.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from rillet.llm.common import driver_file, small_batches
from rillet.session import ship_package
from rillet.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
_LONGEST_REMEMBERED = 100
_INNER_SPACE = regex.compile(r"(?:^|\s) (?:\s|$)").search


def read_ranks(data: bytes) -> list[bytes]:
    """Tokens in order of their rank, from lines of a base64 token and its rank."""
    pairs = (line.split() for line in data.splitlines() if line)
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Maps each of n keys to its own slot of n, without storing the keys.

    Keys fall into n buckets. From the largest bucket on, a seed is sought
    that sends all its keys to free slots; a bucket of one key names its slot.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = n = len(keys)
        buckets: dict[int, list[int]] = {}
        for i, key in enumerate(keys):
            buckets.setdefault(xxh64_intdigest(key, 0) % n, []).append(i)
        self.seeds = np.zeros(n, np.int64)
        self.values = np.full(n, -1, np.int64)
        ordered = sorted(buckets.items(), key=lambda x: -len(x[1]))
        for bucket, members in ordered:
            if len(members) == 1:
                break
            seed = 1
            while True:
                slots = {xxh64_intdigest(keys[i], seed) % n for i in members}
                if len(slots) == len(members) and all(self.values[s] < 0 for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for i in members:
                self.values[xxh64_intdigest(keys[i], seed) % n] = i
        free = iter(np.flatnonzero(self.values < 0).tolist())
        for bucket, members in ordered:
            if len(members) == 1:
                slot = next(free)
                self.seeds[bucket] = -slot - 1
                self.values[slot] = members[0]

    def candidate(self, key: bytes) -> int:
        """The index of ``key`` if it is one of the keys; else that of some other key."""
        seed = int(self.seeds[xxh64_intdigest(key, 0) % self.size])
        return int(self.values[-seed - 1 if seed < 0 else xxh64_intdigest(key, seed) % self.size])


class Memo(dict):
    """Results of a function by its argument, forgotten when there are too many."""

    def __init__(self, function: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(key) <= _LONGEST_REMEMBERED:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class ByteBPE:
    """Encodes texts to token ids, packed as little-endian 32-bit integers, and decodes them."""

    def __init__(self, tokens: list[bytes], index: PerfectHash, pattern: str = SPLIT_PATTERN,
                 remember: int = 250_000) -> None:
        self.tokens, self.index = tokens, index
        self.split = regex.compile(pattern).findall
        self.byte_ids = [tokens.index(bytes([b])) for b in range(256)]
        self.pretokens = Memo(self.pretoken, remember)
        self.spaced_parts = Memo(lambda part: self.by_pattern(f" {part}"), remember)

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """The token that each pair of adjacent tokens makes; decoding alone doesn't need it."""
        rank = {token: i for i, token in enumerate(self.tokens)}
        return {(rank[t[:k]], rank[t[k:]]): i for i, t in enumerate(self.tokens)
                for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank}

    def merged(self, piece: bytes) -> list[int]:
        """Ids of a pre-token by merging adjacent parts, lowest rank first, then leftmost."""
        ids = [self.byte_ids[b] for b in piece]
        n, get = len(ids), self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(n - 1)
                if (rank := get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := get((rank, ids[k]))) is not None:
                    heapq.heappush(heap, (new, i, rank, ids[k]))
            h = before[i]
            if h >= 0 and (new := get((ids[h], rank))) is not None:
                heapq.heappush(heap, (new, h, ids[h], rank))
        return [i for i in ids if i >= 0]

    def pretoken(self, pretoken: str) -> bytes:
        piece = pretoken.encode()
        i = self.index.candidate(piece)
        ids = [i] if self.tokens[i] == piece else self.merged(piece)
        return np.array(ids, "<u4").tobytes()

    def by_pattern(self, text: str) -> bytes:
        return b"".join(map(self.pretokens.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a text. A match of the split pattern has a space at its start or in a run of
        white space only, so a text can be cut before each space that has white space on one
        side at most; equal parts are then coded once."""
        if _INNER_SPACE(text):
            return self.by_pattern(text)
        first, *parts = text.split(" ")
        return self.by_pattern(first) + b"".join(map(self.spaced_parts.__getitem__, parts))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_LOADED: dict[str, ByteBPE] = {}


def _coder(shared) -> ByteBPE:
    """One coder per Python worker, built from the broadcast vocabulary."""
    key, data, index = shared.value
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBPE(read_ranks(data), index)
    return _LOADED[key]


def _share(spark: SparkSession, ranks_path: str):
    """The vocabulary (a file of about a megabyte) and its perfect hash, built once and broadcast."""
    data = driver_file(ranks_path)
    return spark.sparkContext.broadcast(
        (hashlib.sha1(data).hexdigest(), data, PerfectHash(read_ranks(data))))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) per row of ``docs`` (doc_id, text).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    without special tokens. NULL and empty texts have none. Other columns are
    ignored, repeated rows stay, and each row is coded by itself.
    """
    ship_package(docs.sparkSession)
    shared = _share(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in small_batches(batches):
            ids = pa.array((coder.encode(t.as_py() or "") for t in batch.column("text")), pa.large_binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``decoded``: the bytes that the ids stand for."""
    ship_package(encoded.sparkSession)
    shared = _share(encoded.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in small_batches(batches):
            texts = pa.array((coder.decode(i.as_py() or b"") for i in batch.column("ids")), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def token_round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    both = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_round_trip(spark: SparkSession, data_dir: str,
                              tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both directions."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_round_trip(read_table(spark, data_dir, "documents"), os.path.join(folder, RANKS_FILE))
