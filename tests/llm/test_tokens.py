"""Byte-level BPE and the token store against the public libraries, and exact round trips."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from rillet.llm import byte_bpe, token_store
from rillet.llm.common import driver_file

ODD_TEXTS = ["", " ", "a", "  two  spaces   and more ", "tab\tand\n\n lines \n x", "don't they've I'LL", "aaaaaaaaaaaaaaaa" * 50,
             "x" * 20_000, "<|endoftext|> is text", "é é 漢字 ١٢٣ ½ ²  wide", "\x1c\x85\xa0", "🙂🙂 emoji", "#,$ 2 ##"]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def coder(folder) -> byte_bpe.ByteBPE:
    tokens = byte_bpe.read_ranks(driver_file(os.path.join(folder, byte_bpe.RANKS_FILE)))
    return byte_bpe.ByteBPE(tokens, byte_bpe.PerfectHash(tokens), remember=50)


@pytest.fixture(scope="module")
def library(coder) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={token: i for i, token in enumerate(coder.tokens)})


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_perfect_hash_gives_each_key_its_own_index():
    keys = [f"key {i}".encode() for i in range(2000)]
    index = byte_bpe.PerfectHash(keys)
    assert [index.candidate(key) for key in keys] == list(range(2000))


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_ids_are_those_of_the_library(coder, library, text):
    assert coder.encode(text) == packed(library.encode_ordinary(text))
    assert coder.decode(coder.encode(text)) == text.encode()


def test_random_texts_code_as_in_the_library(coder, library):
    rng = random.Random(3)
    parts = [" ", " ", " ", "\n", "\t", "a", "b1", "'s", "!", "é", "the", "\x1c", "²", "　"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(10)))
        assert coder.encode(text) == packed(library.encode_ordinary(text)), repr(text)


def test_round_trip_of_odd_documents(spark, folder, library):
    rows = [(i, text, -1) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", 0), (1, None, 0), (1, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    found = byte_bpe.token_round_trip(docs, os.path.join(folder, byte_bpe.RANKS_FILE)).collect()
    wanted = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        wanted.append((doc_id, len(ids), hashlib.sha256(packed(ids)).hexdigest(),
                       hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(found, key=str) == sorted(wanted, key=str)


def plain_expansion(symbol: int, rules: np.ndarray, terminals: int) -> list[int]:
    if symbol < terminals:
        return [symbol]
    left, right = rules[symbol - terminals].tolist()
    return plain_expansion(left, rules, terminals) + plain_expansion(right, rules, terminals)


def test_compression_is_exact_and_shortens_repeats():
    rng = np.random.default_rng(4)
    phrases = [rng.integers(3, 90, 12) for _ in range(5)]
    ids = np.concatenate([np.append(phrases[i], 2) for i in rng.integers(0, 5, 400)] + [np.full(500, 7)])
    symbols, rules, lengths = token_store.compress(ids, 100, 2, least_count=4)
    assert len(symbols) < len(ids) / 2
    assert (token_store.expand(symbols, rules, lengths, 100) == ids).all()
    assert [len(plain_expansion(100 + i, rules, 100)) for i in range(len(rules))] == lengths.tolist()
    assert not (rules == 2).any()


@pytest.mark.parametrize("ids", [[], [5], [5, 5], [2, 2, 2]])
def test_short_sequences_compress_to_themselves(ids):
    symbols, rules, lengths = token_store.compress(np.array(ids, np.uint32), 10, 2)
    assert token_store.expand(symbols, rules, lengths, 10).tolist() == ids


def test_store_reads_back_what_the_library_gives(spark, folder, tmp_path):
    rng = random.Random(5)
    rows = [(100 - i, text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(i + 200, " ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=60))) for i in range(80)]
    rows += [(None, "no id"), (300, None), (301, "twice"), (301, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path, tokenizer = str(tmp_path / "store"), os.path.join(folder, token_store.TOKENIZER_FILE)
    token_store.write_store(docs, path, tokenizer, block_tokens=700)
    library, start = Tokenizer.from_file(tokenizer), 0
    found = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for row, (doc_id, text) in zip(found, ordered, strict=True):
        ids = packed(library.encode(text or "", add_special_tokens=False).ids + [2])
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_part_of_a_document_is_read_without_the_rest(spark, folder, tmp_path):
    docs = spark.createDataFrame([(i, f"start {i} " + "again and again " * 200) for i in range(4)], "doc_id long, text string")
    path = str(tmp_path / "store")
    token_store.write_store(docs.coalesce(1), path, os.path.join(folder, token_store.TOKENIZER_FILE))
    whole = {r.doc_id: np.frombuffer(r.ids, "<u4") for r in token_store.read_store(spark, path).collect()}
    for row in spark.read.schema(token_store.STORE_SCHEMA).parquet(path).collect():
        for doc, doc_id in enumerate(np.frombuffer(row.doc_ids, "<i8").tolist()):
            for a, b in ((0, 1), (3, 300), (10, 10), (len(whole[doc_id]) - 2, len(whole[doc_id]))):
                part = token_store.read_range(row.asDict(), doc, a, b)
                assert part.tolist() == whole[doc_id][a:b].tolist()


def test_empty_tables(spark, folder, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.token_round_trip(docs, os.path.join(folder, byte_bpe.RANKS_FILE)).count() == 0
    path = str(tmp_path / "store")
    token_store.write_store(docs, path, os.path.join(folder, token_store.TOKENIZER_FILE))
    assert token_store.read_store(spark, path).count() == 0


def test_repeated_passages_and_runs_become_few_symbols():
    rng = np.random.default_rng(5)
    passage = rng.integers(3, 40_000, 5000)
    ids = np.concatenate([np.concatenate([passage, rng.integers(3, 40_000, 50), [2]]) for _ in range(60)]
                         + [np.full(10_001, 7), [2]]).astype(np.uint32)
    symbols, rules, lengths = token_store.compress(ids, 40_000, 2)
    assert (token_store.expand(symbols, rules, lengths, 40_000) == ids).all()
    assert len(symbols) < 60 * 100 + 100 and lengths.max() > 1000


def test_words_code_as_in_the_library(folder):
    data = driver_file(os.path.join(folder, token_store.TOKENIZER_FILE))
    coder, plain = token_store.WordCoder(data), Tokenizer.from_buffer(data)
    rng = random.Random(4)
    parts = [" ", " ", "\n", "a", "B", "é", "É", "ß", "ÿ", "Ÿ", "×", "'", "'s", "'LL", ",", "!?", "$", "1", "Σ", "İ", "ſ", "the",
             "\u0301", "\u200b", "\xa0", "漢", "<|endoftext|>", "<|", "_", "~"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert coder.encode(text) == packed(plain.encode(text, add_special_tokens=False).ids), repr(text)


def test_texts_code_together_as_one_by_one(folder):
    data = driver_file(os.path.join(folder, token_store.TOKENIZER_FILE))
    coder, plain = token_store.WordCoder(data), Tokenizer.from_buffer(data)
    texts = ["cut off", *ODD_TEXTS, None, "", "Été, ÇA (va)?", "\r\x0b\x0c", "cut off"]
    for kind in (pa.string(), pa.large_string()):
        ids, counts = coder.encode_all(pa.array(texts, kind)[1:-1], (2,))
        wanted = [plain.encode(text or "", add_special_tokens=False).ids + [2] for text in texts[1:-1]]
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == wanted


def test_new_words_share_calls_of_the_library(folder):
    coder, calls = token_store.WordCoder(driver_file(os.path.join(folder, token_store.TOKENIZER_FILE))), []

    class Counted:
        def __init__(self, tokenizer: Tokenizer) -> None:
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts: list[str], **options) -> list:
            calls.append(len(texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    coder.pieces, coder.tokenizer = Counted(coder.pieces), Counted(coder.tokenizer)
    rng = random.Random(6)
    words = {"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)}
    coder.encode_all(pa.array([f"{word.title()}, {word}" for word in words]))
    assert 0 < len(calls) < 10


def test_chunks_hold_every_row_and_little_text(monkeypatch):
    monkeypatch.setattr(token_store, "_CHUNK_BYTES", 10)
    texts = ["", None, "abcd", "efgh", "x" * 35, "", "ij", None]
    chunks = list(token_store._chunks(pa.RecordBatch.from_pydict({"text": pa.array(texts)})))
    assert [text for chunk in chunks for text in chunk.column("text").to_pylist()] == texts
    assert len(chunks) > 1
    assert not list(token_store._chunks(pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})))
