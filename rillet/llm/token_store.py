"""Token ids of a corpus in compact blocks with random access.

Documents are sorted by id, encoded, and stored in blocks. Each block is
compressed by Re-Pair: the most frequent pairs of adjacent ids are replaced by
new symbols, again and again, and the rules and the length that each symbol
expands to are stored beside the symbols. A document's symbols begin and end
within the block at known places, so one document, or a range of its ids, is
read without expanding the rest.

A store is a folder of Parquet files with one row per block:

* ``part``, ``block``: position of the block; blocks in this order hold the
  documents in ascending doc_id (those without one first);
* ``n_docs``, ``n_tokens``: what it holds;
* ``doc_ids`` (64-bit, with ``has_id`` bytes), ``doc_tokens`` and
  ``doc_symbols`` (64-bit counts per document);
* ``rules``: pairs of 32-bit symbols; rule i makes symbol ``terminals`` + i;
* ``lengths``: how many ids each rule expands to, 64-bit;
* ``symbols``: the compressed ids, 32-bit. All integers are little-endian.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from rillet.llm.common import driver_file, written
from rillet.session import scratch_path, ship_package
from rillet.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 20
LEAST_COUNT = 32
_CHUNK_BYTES = 16 << 20
_PIECES_A_CALL, _HASH_BITS, _SHORT_RULE = 2000, 18, 16

STORE_SCHEMA = ("part int, block int, n_docs int, n_tokens long, terminals int, doc_ids binary, has_id binary, "
                "doc_tokens binary, doc_symbols binary, rules binary, lengths binary, symbols binary")


def _gathered(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` that begin at ``starts`` and hold ``counts``, one after the other."""
    places = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    places += np.arange(len(places))
    return ids[places]


def _hashed(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _apart(pairs: np.ndarray, counts: np.ndarray, barred: int) -> np.ndarray:
    """Pairs, most frequent first, of which none can overlap another in a text."""
    lefts, rights, chosen = set(), set(), []
    for pair in pairs[np.lexsort((pairs, -counts))].tolist():
        left, right = pair >> 32, pair & 0xFFFFFFFF
        if left in rights or right in lefts or barred in (left, right):
            continue
        lefts.add(left)
        rights.add(right)
        chosen.append(pair)
    return np.array(chosen, np.uint64)


def compress(ids: np.ndarray, terminals: int, end_id: int,
             least_count: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (symbols, rules, lengths) for ids below ``terminals``.

    Each round replaces, all at once, the frequent pairs that can't overlap, until
    no pair is found ``least_count`` times. In a run of one symbol every second pair is replaced.
    ``end_id`` takes part in no rule, so a document always ends with a symbol
    of its own.
    """
    symbols, rules, lengths = ids.astype(np.uint32), [], np.ones(terminals, np.int64)
    # where a pair begins that may be frequent; a rare one stays rare unless a new symbol joins it
    open_places = np.ones(len(symbols), bool)
    while len(symbols) > 1:
        at = np.flatnonzero(open_places[:-1])
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        # the count of a hash is at least that of each pair with it, so no frequent pair is lost
        hashed = _hashed(pairs)
        frequent = np.flatnonzero((np.bincount(hashed, minlength=1 << _HASH_BITS) >= least_count)[hashed])
        at, pairs, hashed = at[frequent], pairs[frequent], hashed[frequent]
        found, counts = np.unique(pairs, return_counts=True)
        chosen = np.sort(_apart(found[counts >= least_count], counts[counts >= least_count], end_id))
        if not len(chosen):
            break
        # of pairs with one hash the first is replaced now, the others in later rounds
        chosen = chosen[np.sort(np.unique(_hashed(chosen), return_index=True)[1])]
        rule_of_hash = np.zeros(1 << _HASH_BITS, np.int32)
        rule_of_hash[_hashed(chosen)] = np.arange(len(chosen))
        rule = rule_of_hash[hashed]
        same = np.flatnonzero(chosen[rule] == pairs)
        places, rule = at[same], rule[same]
        run_starts = np.flatnonzero(np.diff(places, prepend=-2) > 1)
        in_run = np.arange(len(places)) - np.repeat(run_starts, np.diff(run_starts, append=len(places)))
        places, rule = places[in_run % 2 == 0], rule[in_run % 2 == 0]
        symbols[places] = len(lengths) + rule
        open_places[:] = False
        open_places[at] = open_places[places] = open_places[np.maximum(places - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols, open_places = symbols[kept], open_places[kept]
        left, right = (chosen >> np.uint64(32)).astype(np.int64), (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rules.append(np.stack([left, right], 1))
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
    table = np.concatenate(rules) if rules else np.empty((0, 2), np.int64)
    return symbols, table.astype("<u4"), lengths[terminals:]


def _unrolled(symbols: np.ndarray, rules: np.ndarray, unrolls: np.ndarray) -> np.ndarray:
    """Symbols with the pairs of their rules in place of those that ``unrolls`` marks, until none is left."""
    terminals = len(unrolls) - len(rules)
    while len(new := np.flatnonzero(unrolls[symbols])):
        pairs = rules[symbols[new] - terminals]
        counts = np.ones(len(symbols), np.int64)
        counts[new] = 2
        at = np.cumsum(counts)[new] - 2
        symbols = np.repeat(symbols, counts)
        symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, terminals: int) -> np.ndarray:
    """The ids that symbols stand for. Short rules are expanded once each, not wherever they stand."""
    sizes = np.concatenate([np.ones(terminals, np.int64), lengths])
    is_rule = np.arange(len(sizes)) >= terminals
    symbols = _unrolled(symbols.astype(np.int64), rules, is_rule & (sizes > _SHORT_RULE))
    sizes[sizes > _SHORT_RULE] = 0
    table = _unrolled(np.flatnonzero(sizes), rules, is_rule)
    return _gathered(table.astype("<u4"), (np.cumsum(sizes) - sizes)[symbols], sizes[symbols])


def read_range(block: dict, doc: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the block's document number ``doc``, expanding only the symbols that hold them."""
    terminals = block["terminals"]
    first = int(np.frombuffer(block["doc_symbols"], "<i8")[:doc].sum())
    count = int(np.frombuffer(block["doc_symbols"], "<i8")[doc])
    symbols = np.frombuffer(block["symbols"], "<u4")[first:first + count].astype(np.int64)
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    lengths = np.frombuffer(block["lengths"], "<i8")
    ends = np.cumsum(np.concatenate([np.ones(terminals, np.int64), lengths])[symbols])
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, lengths, terminals)[start - before:stop - before]


class WordCoder:
    """Ids of many texts at once, from a lower-casing tokenizer of the tokenizers library that drops white space.

    No token spans white space, so texts are cut there and each distinct part
    is encoded once.

    The tokenizer cuts a part between letters and other characters, and codes
    the pieces one by one. So words of common letters and the marks that close them
    go to its merge model, many in one call, without the steps that prepare and cut
    text; the last token of each piece is known by its suffix. All other parts take
    the library's whole way.
    """

    _LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
    # not the apostrophe, which begins pieces such as 's
    _MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, data: bytes) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(data)
        self.terminals = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = Tokenizer(self.tokenizer.model)
        self.pieces.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.is_last = np.zeros(self.terminals, bool)
        self.is_last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # the characters that stand for the bytes of non-ASCII small letters; none of them is such a letter itself
        to_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.symbols = {c: to_symbols(c)[0][0] for c in self._LETTERS if c.islower() and not c.isascii()}

    def encode(self, text: str) -> bytes:
        """Packed little-endian 32-bit ids of the whole text."""
        return self.encode_all(pa.array([text], pa.string()))[0].astype("<u4").tobytes()

    def encode_all(self, texts: pa.Array, end: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, each followed by those of ``end``, and how many each text has. NULL is an empty text."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        cuts = parts.offsets.to_numpy().astype(np.int64)
        coded = parts.values.slice(cuts[0], cuts[-1] - cuts[0]).dictionary_encode()
        ids, counts = self._parts(coded.dictionary)
        # the end is one more part, which follows the last of each text
        ids, counts = np.append(ids, np.array(end, np.uint32)), np.append(counts, len(end))
        order = np.insert(coded.indices.to_numpy(), cuts[1:] - cuts[0], len(counts) - 1)
        sizes = counts[order]
        totals = np.append(0, np.cumsum(sizes))[cuts - cuts[0] + np.arange(len(cuts))]
        return _gathered(ids, (np.cumsum(counts) - counts)[order], sizes), np.diff(totals)

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct parts, and how many each has."""
        words = pc.utf8_rtrim(parts, self._MARKS)
        simple = pc.equal(pc.binary_length(pc.utf8_ltrim(words, self._LETTERS)), 0)
        others = parts.filter(pc.invert(simple)).to_pylist()
        pieces = pa.concat_arrays([pc.if_else(simple, pc.utf8_lower(words), ""),
                                   pc.if_else(simple, pc.utf8_ltrim(parts, self._LETTERS), "")]).dictionary_encode()
        ids, counts = self._merged(pieces.dictionary)
        # one by one, as such a part may be a whole text in a script without spaces
        coded = [np.array(self.tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids, np.uint32)
                 for part in others]
        ids = np.concatenate([ids, *coded])
        counts = np.concatenate([counts, np.array([len(i) for i in coded], np.int64)])
        # a part is a word and its marks, or something else and nothing
        pairs = pieces.indices.to_numpy().astype(np.int64).reshape(2, -1).T.copy()
        pairs[~simple.to_numpy(zero_copy_only=False), 0] = len(pieces.dictionary) + np.arange(len(others))
        sizes = counts[pairs]
        return _gathered(ids, (np.cumsum(counts) - counts)[pairs.ravel()], sizes.ravel()), sizes.sum(axis=1)

    def _merged(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces, each of lower-case letters or marks alone, and how many each has."""
        coded = [np.empty(0, np.uint32)]
        for at in range(0, len(pieces), _PIECES_A_CALL):
            text = " ".join(pieces.slice(at, _PIECES_A_CALL).to_numpy(zero_copy_only=False))
            if not text.isascii():
                for letter, symbols in self.symbols.items():
                    text = text.replace(letter, symbols)
            coded.append(np.array(self.pieces.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(coded)
        counts = np.zeros(len(pieces), np.int64)
        filled = pc.binary_length(pieces).to_numpy() > 0
        counts[filled] = np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1)
        return ids, counts


_LOADED: dict[int, WordCoder] = {}


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``_CHUNK_BYTES`` of text; a longer text is not cut."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES, prepend=-1))
    for start, size in zip(starts.tolist(), np.diff(starts, append=batch.num_rows).tolist()):
        yield batch.slice(start, size)


def _pack(part: int, block: int, docs: list[tuple[int | None, np.ndarray]], terminals: int, end_id: int) -> tuple:
    counts = np.array([len(ids) for _, ids in docs], "<i8")
    symbols, rules, lengths = compress(np.concatenate([ids for _, ids in docs]), terminals, end_id)
    sizes = np.concatenate([np.ones(terminals, np.int64), lengths])
    at = np.searchsorted(np.cumsum(sizes[symbols]), np.cumsum(counts), "left") + 1
    return (part, block, len(docs), int(counts.sum()), terminals,
            np.array([i or 0 for i, _ in docs], "<i8").tobytes(), bytes(i is not None for i, _ in docs),
            counts.tobytes(), np.diff(at, prepend=0).astype("<i8").tobytes(),
            rules.tobytes(), lengths.astype("<i8").tobytes(), symbols.astype("<u4").tobytes())


def write_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each document and write a store at ``path``.

    A block is closed when it holds ``block_tokens`` ids; a longer document
    has one of its own. NULL and empty texts hold the end id alone. Rows
    without a doc_id come first; those with equal ids follow each other in
    the order of their texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(driver_file(tokenizer_path))
    schema = StructType.fromDDL(STORE_SCHEMA)
    names = schema.names

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value)
        coder = _LOADED.get(key) or _LOADED.setdefault(key, WordCoder(shared.value))
        part, block, held, size = TaskContext.get().partitionId(), 0, [], 0

        def row() -> pa.RecordBatch:
            values = _pack(part, block, held, coder.terminals, end_id)
            return pa.RecordBatch.from_pylist([dict(zip(names, values))], schema=arrow)

        for chunk in (chunk for batch in batches for chunk in _chunks(batch)):
            coded, counts = coder.encode_all(chunk.column("text"), (end_id,))
            for doc_id, ids in zip(chunk.column("doc_id").to_pylist(), np.split(coded, np.cumsum(counts)[:-1])):
                if held and size + len(ids) > block_tokens:
                    yield row()
                    block, held, size = block + 1, [], 0
                held.append((doc_id, ids))
                size += len(ids)
        if held:
            yield row()

    kinds = {"integer": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(f.name, kinds[f.dataType.typeName()]) for f in schema])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, schema).write.parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in a store.

    ``start`` counts the ids of all documents before it, ``ids`` are packed as
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    in_order = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(store.select(
        "part", "block", F.coalesce(F.sum("n_tokens").over(in_order), F.lit(0)).alias("before")), "block-starts")
    arrow = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_id", pa.int64()),
                       ("offset", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                ids = expand(np.frombuffer(b["symbols"], "<u4"), np.frombuffer(b["rules"], "<u4").reshape(-1, 2),
                             np.frombuffer(b["lengths"], "<i8"), b["terminals"])
                counts, n = np.frombuffer(b["doc_tokens"], "<i8"), b["n_docs"]
                ends = np.cumsum(counts)
                data = [ids[e - c:e].tobytes() for e, c in zip(ends.tolist(), counts.tolist())]
                absent = np.frombuffer(b["has_id"], np.uint8) == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, b["part"], np.int32)), pa.array(np.full(n, b["block"], np.int32)),
                     pa.array(np.frombuffer(b["doc_ids"], "<i8"), mask=absent), pa.array(ends - counts),
                     pa.array(counts), pa.array(data, pa.binary())], schema=arrow)

    rows = store.mapInArrow(documents, "part int, block int, doc_id long, offset long, n_tokens long, ids binary")
    return rows.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def document_token_store(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document to a store and list the documents as read back from it."""
    path = scratch_path(spark, "token-store")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_store(read_table(spark, data_dir, "documents"), path, os.path.join(folder, TOKENIZER_FILE))
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
